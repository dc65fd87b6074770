-- One row per revenue month for the whole business, with the previous month's figures and the web funnel.
with s as (
    select revenue_month,
           count(*) filter (where mrr_movement_type <> 'churned') as active,
           count(*) filter (where mrr_movement_type = 'new') as new_subs,
           count(*) filter (where mrr_movement_type = 'churned') as churned_subs,
           sum(cast(monthly_revenue as decimal(28, 6))) as total, sum(cast(new_mrr as decimal(28, 6))) as new_m,
           sum(cast(churned_mrr as decimal(28, 6))) as churned_m, sum(cast(retained_mrr as decimal(28, 6))) as retained_m,
           sum(cast(expansion_mrr as decimal(28, 6))) as expansion_m,
           sum(cast(contraction_mrr as decimal(28, 6))) as contraction_m
    from rpt_mrr group by all
), p as (
    select *, lag(total) over (order by revenue_month) as prior_total, lag(active) over (order by revenue_month) as prior_active
    from s
)
select p.revenue_month, cast(total as double) as total_mrr, cast(total * 12 as double) as arr,
       cast(new_m as double) as new_mrr, cast(expansion_m as double) as expansion_mrr,
       cast(contraction_m as double) as contraction_mrr, cast(churned_m as double) as churned_mrr,
       cast(retained_m as double) as retained_mrr, cast(total - coalesce(prior_total, 0) as double) as net_new_mrr,
       cast(active as bigint) as active_subscribers, cast(new_subs as bigint) as new_subscribers,
       cast(churned_subs as bigint) as churned_subscribers,
       cast(active - coalesce(prior_active, 0) as bigint) as net_subscriber_change,
       case when prior_active = 0 or prior_active is null then null else churned_subs / prior_active end as subscriber_churn_rate,
       case when prior_total = 0 or prior_total is null then null else cast(abs(churned_m) as double) / cast(prior_total as double) end as revenue_churn_rate,
       case when prior_total = 0 or prior_total is null then null else cast(retained_m + expansion_m as double) / cast(prior_total as double) end as net_revenue_retention_rate,
       case when active = 0 then null else cast(total as double) / active end as arpu,
       coalesce(f.total_sessions, 0) as total_sessions, coalesce(f.unique_visitors, 0) as unique_visitors,
       coalesce(f.converting_sessions, 0) as converting_sessions, coalesce(f.session_conversion_rate, 0) as session_conversion_rate,
       case when prior_total = 0 or prior_total is null then null else cast(total - prior_total as double) / cast(prior_total as double) end as mrr_growth_rate
from p left join session_funnel_monthly f on p.revenue_month = f.activity_month
