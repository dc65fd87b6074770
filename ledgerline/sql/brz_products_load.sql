-- Bronze products as delivered, keys renamed, stamped by run 'manual' at 2025-01-01.
select id as product_id, name as product_name, category, brand, department, sku, cost, retail_price,
       distribution_center_id, timestamptz '2025-01-01 00:00:00+00' as _loaded_at, 'manual' as _run_id,
       'brz_products' as _source_model
from products
