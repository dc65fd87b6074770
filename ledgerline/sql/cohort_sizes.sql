-- Cohort size from the period-0 rollup rows.
select cohort, cohort_size from retention_rollup where period_number = 0
