-- One row per order with line totals over lines of every status and the buyer's dimension context.
with t as (
    select order_id, sum(cast(sale_price as decimal(28, 6))) as revenue, sum(cast(gross_margin as decimal(28, 6))) as margin,
           count(*) as lines, count(*) filter (where is_returned) as returned
    from slv_order_items group by order_id
)
select
    md5(cast(o.order_id as varchar)) as order_sk, o.order_id, o.user_id, u.user_sk, o.status, o.is_completed,
    o.is_refunded, o.created_at, o.shipped_at, o.delivered_at, o.returned_at, o.created_date as order_date,
    o.order_month, o.num_of_item, o.hours_to_ship, o.hours_to_deliver,
    coalesce(cast(t.revenue as double), 0) as order_revenue, coalesce(cast(t.margin as double), 0) as order_gross_margin,
    cast(coalesce(t.lines, 0) as bigint) as num_line_items, cast(coalesce(t.returned, 0) as bigint) as num_returned_items,
    u.is_subscriber, u.customer_segment, u.cohort_month, o.order_month as billing_month
from slv_orders o
left join t on o.order_id = t.order_id
left join dim_users u on o.user_id = u.user_id
