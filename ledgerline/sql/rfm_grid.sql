-- Users and mean observed LTV (2 dp, half to even) per RFM score combination and segment.
select rfm_recency_score, rfm_frequency_score, rfm_monetary_score, customer_segment, cast(count(*) as bigint) as users,
       round_even(cast(sum(cast(observed_ltv as decimal(28, 6))) as double) / count(*), 2) as avg_ltv
from rpt_customer_ltv where completed_orders > 0 group by all
