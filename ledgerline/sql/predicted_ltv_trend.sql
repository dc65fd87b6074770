-- Mean predicted 12-month LTV (2 dp) per first-order cohort and channel.
select cohort_month, acquisition_channel, round_even(avg(avg_predicted_12m_ltv), 2) as avg_predicted_12m_ltv
from rpt_cac_and_payback where cohort_month is not null and acquisition_channel is not null group by all
