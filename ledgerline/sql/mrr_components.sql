-- Monthly sums of the five MRR movement amounts and total MRR.
select revenue_month, cast(sum(cast(new_mrr as decimal(28, 6))) as double) as new_mrr,
       cast(sum(cast(expansion_mrr as decimal(28, 6))) as double) as expansion_mrr,
       cast(sum(cast(retained_mrr as decimal(28, 6))) as double) as retained_mrr,
       cast(sum(cast(contraction_mrr as decimal(28, 6))) as double) as contraction_mrr,
       cast(sum(cast(churned_mrr as decimal(28, 6))) as double) as churned_mrr,
       cast(sum(cast(monthly_revenue as decimal(28, 6))) as double) as total_mrr
from rpt_mrr group by all
