-- Completed-order revenue over seven dimensions; whole-order revenue counts in each category it spans.
with o as (
    select order_id, user_id, billing_month, customer_segment, is_subscriber, order_revenue, order_gross_margin
    from fct_orders where is_completed
), c as (
    select distinct order_id, category, department from fct_order_items where status = 'complete'
), j as (
    select o.*, u.acquisition_channel, u.age_band, u.country, c.category, c.department
    from o left join dim_users u on o.user_id = u.user_id left join c on o.order_id = c.order_id
), g as (
    select billing_month, customer_segment, acquisition_channel, age_band, country, category, department,
           count(*) filter (where is_subscriber) as sub_orders, count(*) filter (where not is_subscriber) as non_sub_orders,
           count(distinct user_id) as buyers, count(distinct order_id) as orders,
           sum(cast(order_revenue as decimal(28, 6))) as revenue, sum(cast(order_gross_margin as decimal(28, 6))) as margin,
           coalesce(sum(cast(order_revenue as decimal(28, 6))) filter (where is_subscriber), 0) as sub_revenue
    from j group by all
)
select billing_month, customer_segment, acquisition_channel, age_band, country, category, department,
       cast(sub_orders as bigint) as subscriber_orders, cast(non_sub_orders as bigint) as non_subscriber_orders,
       cast(buyers as bigint) as unique_buyers, cast(orders as bigint) as total_orders,
       cast(revenue as double) as total_revenue, cast(margin as double) as total_gross_margin,
       case when revenue = 0 or revenue is null then null else cast(margin as double) / cast(revenue as double) end as gross_margin_pct,
       case when revenue = 0 or revenue is null then null else cast(sub_revenue as double) / cast(revenue as double) end as subscriber_revenue_share
from g
