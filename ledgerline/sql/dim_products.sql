-- Current products with sales, margin and return figures over lines of every status (0 by default).
with s as (
    select product_id, count(distinct order_id) as total_orders, count(*) as units,
           sum(cast(sale_price as decimal(28, 6))) as revenue,
           cast(sum(cast(sale_price as decimal(28, 6))) as double) / count(sale_price) as avg_price,
           sum(cast(gross_margin as decimal(28, 6))) as margin, avg(gross_margin_pct) as avg_pct,
           count(*) filter (where is_returned) as returns
    from slv_order_items group by product_id
)
select
    md5(cast(p.product_id as varchar)) as product_sk, p.product_id, p.product_name, p.category, p.brand,
    p.department, p.sku, p.cost, p.retail_price, p.standard_margin, p.standard_margin_pct,
    p.distribution_center_id, p.distribution_center_name,
    cast(coalesce(s.total_orders, 0) as bigint) as total_orders,
    cast(coalesce(s.units, 0) as bigint) as total_units_sold,
    coalesce(cast(s.revenue as double), 0) as total_revenue,
    coalesce(s.avg_price, 0) as avg_sale_price,
    coalesce(cast(s.margin as double), 0) as total_gross_margin,
    coalesce(s.avg_pct, 0) as avg_gross_margin_pct,
    cast(coalesce(s.returns, 0) as bigint) as total_returns,
    case when coalesce(s.units, 0) = 0 then 0.0 else s.returns / s.units end as return_rate
from slv_products p left join s using (product_id)
