-- Mean observed LTV (2 dp) per registration month among buyers.
select cohort_month, round_even(cast(sum(cast(observed_ltv as decimal(28, 6))) as double) / count(*), 2) as avg_ltv
from rpt_customer_ltv where completed_orders > 0 and cohort_month is not null group by all
