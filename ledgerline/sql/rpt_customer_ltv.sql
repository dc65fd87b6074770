-- Per user: observed and predicted 12-month value, tenure, frequency, cadence and RFM scores.
with m as (
    select user_id, count(distinct revenue_month) as months,
           cast(sum(cast(monthly_revenue as decimal(28, 6))) as double) / count(monthly_revenue) as avg_month,
           max(monthly_revenue) as peak_month
    from rpt_mrr where mrr_movement_type <> 'churned' group by user_id
), g as (
    select user_id, min(order_date) as first_d, max(order_date) as last_d, count(*) as n
    from fct_orders where is_completed group by user_id
), b as (
    select d.*,
           (year(cast(timezone('UTC', last_order_at) as date)) - year(cast(timezone('UTC', first_order_at) as date))) * 12
           + month(cast(timezone('UTC', last_order_at) as date)) - month(cast(timezone('UTC', first_order_at) as date)) as tenure,
           case when completed_orders = 0 then null else lifetime_revenue / completed_orders end as aov,
           m.months, m.avg_month, m.peak_month,
           case when g.n >= 2 then date_diff('day', g.first_d, g.last_d) / (g.n - 1) end as cadence
    from dim_users d left join m on d.user_id = m.user_id left join g on d.user_id = g.user_id
)
select user_id, user_sk, cohort_month, customer_segment, acquisition_channel, is_subscriber, subscriber_status,
       registered_at, total_orders, completed_orders, first_order_at, last_order_at, first_order_month,
       last_order_month, days_since_last_order, lifetime_revenue as observed_ltv,
       lifetime_gross_margin as observed_ltv_gross_margin, avg_order_item_price,
       cast(tenure as bigint) as tenure_months, aov as avg_order_value,
       case when tenure is null then null else completed_orders / greatest(tenure, 1) end as orders_per_month,
       aov * (case when tenure is null then null else completed_orders / greatest(tenure, 1) end) * 12 as predicted_12m_ltv,
       cast(coalesce(months, 0) as bigint) as active_revenue_months,
       coalesce(avg_month, 0) as avg_monthly_revenue, coalesce(peak_month, 0) as peak_monthly_revenue,
       cast(case when days_since_last_order <= 30 then 5 when days_since_last_order <= 60 then 4
                 when days_since_last_order <= 90 then 3 when days_since_last_order <= 180 then 2 else 1 end as bigint) as rfm_recency_score,
       cast(case when completed_orders >= 10 then 5 when completed_orders >= 6 then 4 when completed_orders >= 4 then 3
                 when completed_orders >= 2 then 2 else 1 end as bigint) as rfm_frequency_score,
       cast(case when lifetime_revenue >= 1000 then 5 when lifetime_revenue >= 500 then 4 when lifetime_revenue >= 250 then 3
                 when lifetime_revenue >= 100 then 2 else 1 end as bigint) as rfm_monetary_score,
       coalesce(cadence, 0) as avg_days_between_orders
from b
