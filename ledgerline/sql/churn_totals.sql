-- Company-wide monthly churn summed over segments; revenue churn and NRR against the current month's MRR.
with g as (
    select cohort_month, coalesce(sum(active_subscribers), 0) as a, coalesce(sum(new_subscribers), 0) as n,
           coalesce(sum(churned_subscribers), 0) as c, coalesce(sum(prior_active_subscribers), 0) as pa,
           coalesce(sum(cast(total_mrr as decimal(28, 6))), 0) as t, coalesce(sum(cast(new_mrr as decimal(28, 6))), 0) as nm,
           coalesce(sum(cast(churned_mrr as decimal(28, 6))), 0) as cm, coalesce(sum(cast(retained_mrr as decimal(28, 6))), 0) as rm,
           coalesce(sum(cast(expansion_mrr as decimal(28, 6))), 0) as em, coalesce(sum(cast(contraction_mrr as decimal(28, 6))), 0) as km
    from rpt_churn group by all
)
select cohort_month, cast(a as bigint) as active_subscribers, cast(n as bigint) as new_subscribers,
       cast(c as bigint) as churned_subscribers, cast(pa as bigint) as prior_active_subscribers,
       cast(t as double) as total_mrr, cast(nm as double) as new_mrr, cast(cm as double) as churned_mrr,
       cast(rm as double) as retained_mrr, cast(em as double) as expansion_mrr, cast(km as double) as contraction_mrr,
       case when pa = 0 then null else c / pa end as subscriber_churn_rate,
       case when t = 0 then null else cast(abs(cm) as double) / cast(t as double) end as revenue_churn_rate,
       case when t = 0 then null else cast(rm + em as double) / cast(t as double) end as net_revenue_retention_rate,
       cast(n - c as bigint) as net_subscriber_change
from g
