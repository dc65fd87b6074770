-- Cleaned catalogue with distribution-centre name and list-price margin.
select
    p.id as product_id,
    nullif(lower(regexp_replace(p.name, '^\s+|\s+$', '', 'g')), '') as product_name,
    nullif(lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')), '') as category,
    nullif(lower(regexp_replace(p.brand, '^\s+|\s+$', '', 'g')), '') as brand,
    nullif(lower(regexp_replace(p.department, '^\s+|\s+$', '', 'g')), '') as department,
    p.sku, p.cost, p.retail_price, p.distribution_center_id,
    d.name as distribution_center_name,
    p.retail_price - p.cost as standard_margin,
    case when p.retail_price = 0 or p.retail_price is null then null
         else (p.retail_price - p.cost) / p.retail_price end as standard_margin_pct
from products p
left join distribution_centers d on p.distribution_center_id = d.id
