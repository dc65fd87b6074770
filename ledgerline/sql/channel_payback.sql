-- Per channel: buyers, mean payback (1 dp) with band, LTV ratio, predicted LTV and RFM (2 dp).
with g as (
    select acquisition_channel, sum(new_subscribers) as n, round_even(avg(estimated_payback_months), 1) as payback,
           round_even(avg(ltv_to_first_order_ratio), 2) as ratio, round_even(avg(avg_predicted_12m_ltv), 2) as pred,
           round_even(avg(rfm_composite_score), 2) as rfm
    from rpt_cac_and_payback where acquisition_channel is not null group by all
)
select acquisition_channel, cast(n as bigint) as new_subscribers, payback as avg_payback, ratio as avg_ltv_cac,
       pred as avg_predicted_ltv, rfm as avg_rfm,
       case when payback <= 6 then 'up_to_6' when payback <= 12 then 'up_to_12' else 'over_12' end as payback_band
from g
