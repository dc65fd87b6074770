-- Mean predicted 12-month LTV (2 dp) per channel and segment among buyers.
select acquisition_channel, customer_segment, round_even(avg(predicted_12m_ltv), 2) as avg_predicted
from rpt_customer_ltv
where completed_orders > 0 and acquisition_channel is not null and customer_segment is not null group by all
