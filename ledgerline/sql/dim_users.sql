-- Current users with lifetime order and revenue figures, subscriber flag, status and value segment (as of 2025-01-01).
with o as (
    select user_id, count(*) as total_orders, count(*) filter (where is_completed) as completed_orders,
           min(created_at) as first_order_at, max(created_at) as last_order_at
    from slv_orders group by user_id
), r as (
    select user_id, sum(cast(sale_price as decimal(28, 6))) as revenue,
           sum(cast(gross_margin as decimal(28, 6))) as margin,
           cast(sum(cast(sale_price as decimal(28, 6))) as double) / count(sale_price) as avg_price
    from slv_order_items where status = 'complete' group by user_id
), j as (
    select u.*, coalesce(o.total_orders, 0) as n_orders, coalesce(o.completed_orders, 0) as n_completed,
           o.first_order_at, o.last_order_at,
           coalesce(date_diff('day', cast(timezone('UTC', o.last_order_at) as date), date '2025-01-01'), 9999) as days,
           coalesce(r.revenue, 0) as revenue, coalesce(r.margin, 0) as margin, coalesce(r.avg_price, 0) as avg_price
    from slv_users u left join o using (user_id) left join r using (user_id)
)
select
    md5(cast(user_id as varchar)) as user_sk, user_id, email, first_name, last_name, city, state, country,
    acquisition_channel, age_band, cohort_month, created_at as registered_at,
    cast(n_orders as bigint) as total_orders, cast(n_completed as bigint) as completed_orders,
    first_order_at, last_order_at,
    cast(date_trunc('month', cast(timezone('UTC', first_order_at) as date)) as date) as first_order_month,
    cast(date_trunc('month', cast(timezone('UTC', last_order_at) as date)) as date) as last_order_month,
    cast(days as bigint) as days_since_last_order,
    cast(revenue as double) as lifetime_revenue, cast(margin as double) as lifetime_gross_margin,
    cast(avg_price as double) as avg_order_item_price,
    n_orders >= 2 as is_subscriber,
    case when days <= 90 then 'active' when n_orders = 0 then 'never_ordered' else 'churned' end as subscriber_status,
    case when revenue >= 500 then 'high_value' when revenue >= 150 then 'standard' else 'low_value' end as customer_segment
from j
