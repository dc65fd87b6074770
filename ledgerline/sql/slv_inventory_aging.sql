-- Stock units with cleaned product text, a sold flag and days held as of 2025-01-01.
select
    id as inventory_item_id, product_id,
    nullif(lower(regexp_replace(product_category, '^\s+|\s+$', '', 'g')), '') as product_category,
    nullif(lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')), '') as product_name,
    nullif(lower(regexp_replace(product_brand, '^\s+|\s+$', '', 'g')), '') as product_brand,
    nullif(lower(regexp_replace(product_department, '^\s+|\s+$', '', 'g')), '') as product_department,
    product_sku, product_retail_price, product_distribution_center_id, cost, created_at, sold_at,
    cast(timezone('UTC', created_at) as date) as created_date,
    sold_at is not null as is_sold,
    case when created_at is null then null
         else date_diff('day', cast(timezone('UTC', created_at) as date),
                        coalesce(cast(timezone('UTC', sold_at) as date), date '2025-01-01')) end as days_in_inventory
from inventory_items
