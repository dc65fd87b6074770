-- Share of each registration cohort and segment buying in each month from registration on.
with c as (
    select cohort_month, customer_segment, count(*) as cohort_size from dim_users group by all
), a as (
    select distinct o.user_id, o.billing_month, u.cohort_month, u.customer_segment
    from fct_orders o join dim_users u on o.user_id = u.user_id
    where o.is_completed and o.billing_month >= u.cohort_month
), p as (
    select cohort_month, customer_segment,
           (year(billing_month) - year(cohort_month)) * 12 + month(billing_month) - month(cohort_month) as period_number,
           count(distinct user_id) as active_users
    from a group by all
)
select p.cohort_month, p.customer_segment, cast(c.cohort_size as bigint) as cohort_size,
       cast(p.period_number as bigint) as period_number, cast(p.active_users as bigint) as active_users,
       p.active_users / c.cohort_size as retention_rate,
       cast(p.cohort_month + to_months(cast(p.period_number as integer)) as date) as activity_month
from p join c on p.cohort_month = c.cohort_month and p.customer_segment is not distinct from c.customer_segment
