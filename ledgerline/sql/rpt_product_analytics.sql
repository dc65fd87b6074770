-- Per product: completed sales, buyers, margin and returns, with competition ranks in category and overall.
with g as (
    select product_id, product_name, category, brand, department, count(*) as units,
           count(distinct order_id) as orders, count(distinct user_id) as buyers,
           sum(cast(sale_price as decimal(28, 6))) as revenue,
           cast(sum(cast(sale_price as decimal(28, 6))) as double) / count(sale_price) as avg_price,
           sum(cast(gross_margin as decimal(28, 6))) as margin, avg(gross_margin_pct) as avg_pct,
           count(*) filter (where is_returned) as returns, min(created_at) as first_sold_at, max(created_at) as last_sold_at
    from fct_order_items where status = 'complete' group by all
)
select product_id, product_name, category, brand, department, cast(units as bigint) as total_units_sold,
       cast(orders as bigint) as total_orders, cast(buyers as bigint) as unique_buyers,
       cast(revenue as double) as total_revenue, avg_price as avg_sale_price, cast(margin as double) as total_gross_margin,
       avg_pct as avg_gross_margin_pct, cast(returns as bigint) as total_returns, returns / units as return_rate,
       first_sold_at, last_sold_at,
       cast(rank() over (partition by category order by revenue desc) as bigint) as revenue_rank_in_category,
       cast(rank() over (partition by category order by units desc) as bigint) as units_rank_in_category,
       cast(rank() over (order by revenue desc) as bigint) as overall_revenue_rank
from g
