-- Per first-order month, channel and segment: buyers, value means, LTV ratio, payback months, weighted RFM.
with g as (
    select first_order_month as cohort_month, acquisition_channel, customer_segment, count(*) as new_subscribers,
           avg(avg_order_value) as fov, avg(predicted_12m_ltv) as pred, avg(observed_ltv) as obs,
           avg(avg_monthly_revenue) as mon, avg(tenure_months) as ten,
           avg(rfm_recency_score) as r, avg(rfm_frequency_score) as f, avg(rfm_monetary_score) as mm
    from rpt_customer_ltv where first_order_month is not null group by all
)
select cohort_month, acquisition_channel, customer_segment, cast(new_subscribers as bigint) as new_subscribers,
       fov as avg_first_order_value, pred as avg_predicted_12m_ltv, obs as avg_observed_ltv,
       mon as avg_monthly_revenue_per_user, ten as avg_tenure_months, r as avg_rfm_recency, f as avg_rfm_frequency,
       mm as avg_rfm_monetary,
       case when fov = 0 or fov is null then null else pred / fov end as ltv_to_first_order_ratio,
       case when mon = 0 or mon is null then null else fov / mon end as estimated_payback_months,
       0.30 * r + 0.35 * f + 0.35 * mm as rfm_composite_score
from g
