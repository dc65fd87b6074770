-- Cohort retention up to period 12 within each value segment, with the cohort's size at acquisition.
with r as (
    select customer_segment as segment, strftime(cohort_month, '%Y-%m') as cohort, period_number, avg(retention_rate) as retention_rate,
           cast(sum(cohort_size) as bigint) as cohort_size, cast(sum(active_users) as bigint) as active_users
    from rpt_cohort_retention where period_number <= 12 and customer_segment is not null group by all
)
select segment, cohort, period_number, retention_rate, round_even(retention_rate * 100, 1) as retention_pct, cohort_size, active_users,
       max(cohort_size) filter (where period_number = 0) over (partition by segment, cohort) as size_at_acquisition
from r
