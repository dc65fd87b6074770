-- Retention percent (1 dp) per period for the twelve newest cohorts.
select cohort, period_number, round_even(100 * retention_rate, 1) as retention_pct
from retention_rollup where cohort in (select distinct cohort from retention_rollup order by cohort desc limit 12)
