-- Per month and value segment: subscriber counts, movement sums, churn rates against the prior month, NRR.
with s as (
    select revenue_month, customer_segment,
           count(*) filter (where mrr_movement_type <> 'churned') as active,
           count(*) filter (where mrr_movement_type = 'new') as new_subs,
           count(*) filter (where mrr_movement_type = 'churned') as churned_subs,
           sum(cast(monthly_revenue as decimal(28, 6))) as total, sum(cast(new_mrr as decimal(28, 6))) as new_m,
           sum(cast(churned_mrr as decimal(28, 6))) as churned_m, sum(cast(retained_mrr as decimal(28, 6))) as retained_m,
           sum(cast(expansion_mrr as decimal(28, 6))) as expansion_m,
           sum(cast(contraction_mrr as decimal(28, 6))) as contraction_m
    from rpt_mrr group by all
), p as (
    select *, lag(active) over (partition by customer_segment order by revenue_month) as prior_active,
           lag(total) over (partition by customer_segment order by revenue_month) as prior_total
    from s
)
select revenue_month as cohort_month, customer_segment, cast(active as bigint) as active_subscribers,
       cast(new_subs as bigint) as new_subscribers, cast(churned_subs as bigint) as churned_subscribers,
       cast(prior_active as bigint) as prior_active_subscribers, cast(total as double) as total_mrr,
       cast(new_m as double) as new_mrr, cast(churned_m as double) as churned_mrr, cast(retained_m as double) as retained_mrr,
       cast(expansion_m as double) as expansion_mrr, cast(contraction_m as double) as contraction_mrr,
       case when prior_active = 0 or prior_active is null then null else churned_subs / prior_active end as subscriber_churn_rate,
       case when prior_total = 0 or prior_total is null then null else cast(abs(churned_m) as double) / cast(prior_total as double) end as revenue_churn_rate,
       case when prior_total = 0 or prior_total is null then null else cast(retained_m + expansion_m as double) / cast(prior_total as double) end as net_revenue_retention_rate,
       cast(new_subs - churned_subs as bigint) as net_subscriber_change
from p
