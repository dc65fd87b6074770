-- Churn percent (2 dp) per segment for the six latest months.
select cohort_month, customer_segment, round_even(100 * subscriber_churn_rate, 2) as churn_pct
from rpt_churn
where cohort_month in (select distinct cohort_month from rpt_churn order by cohort_month desc limit 6)
