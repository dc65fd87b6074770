-- Mean composite RFM score (2 dp) per channel and cohort cell that has data.
select acquisition_channel, cohort_month, round_even(avg(rfm_composite_score), 2) as avg_rfm_composite
from rpt_cac_and_payback
where acquisition_channel is not null and cohort_month is not null and rfm_composite_score is not null group by all
