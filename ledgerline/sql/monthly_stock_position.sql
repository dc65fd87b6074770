-- Units received, sold and on hand per distribution centre, category and month, counted afresh for each month.
with units as (
    select product_distribution_center_id as distribution_center_id,
           nullif(lower(trim(product_category, E' \t\n\r\x0b\x0c')), '') as product_category,
           created_at, sold_at, coalesce(cost, 0)::decimal(28, 6) as cost
    from inventory_items where created_at is not null
), months as (
    select m::date as month, m::timestamptz as starts, (m + interval 1 month)::timestamptz as ends
    from generate_series(timestamp '2021-01-01', timestamp '2024-12-01', interval 1 month) t(m)
)
select distribution_center_id, product_category, month,
       count(*) filter (created_at >= starts and created_at < ends) as units_received,
       count(*) filter (sold_at >= starts and sold_at < ends) as units_sold,
       count(*) filter (created_at < ends and (sold_at is null or sold_at >= ends)) as units_on_hand,
       coalesce(sum(cost) filter (created_at < ends and (sold_at is null or sold_at >= ends)), 0)::double as stock_cost
from units, months group by all
