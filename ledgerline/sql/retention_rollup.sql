-- Retention per yyyy-MM cohort and period up to 12: mean rate, summed cohort size and active users.
select strftime(cohort_month, '%Y-%m') as cohort, period_number, avg(retention_rate) as retention_rate,
       cast(sum(cohort_size) as bigint) as cohort_size, cast(sum(active_users) as bigint) as active_users
from rpt_cohort_retention where period_number <= 12 group by all
