-- Order lines with raw product attributes, unit cost (stock unit, else catalogue), margin and return flag.
select
    i.id as order_item_id, i.order_id, i.user_id, i.product_id, i.inventory_item_id,
    lower(regexp_replace(i.status, '^\s+|\s+$', '', 'g')) as status,
    i.sale_price, i.created_at, i.shipped_at, i.delivered_at, i.returned_at,
    cast(timezone('UTC', i.created_at) as date) as created_date,
    p.name as product_name, p.category, p.brand, p.department, p.retail_price,
    coalesce(v.cost, p.cost) as unit_cost,
    i.sale_price - coalesce(v.cost, p.cost) as gross_margin,
    case when i.sale_price = 0 or i.sale_price is null then null
         else (i.sale_price - coalesce(v.cost, p.cost)) / i.sale_price end as gross_margin_pct,
    i.returned_at is not null as is_returned
from order_items i
left join products p on i.product_id = p.id
left join inventory_items v on i.inventory_item_id = v.id
