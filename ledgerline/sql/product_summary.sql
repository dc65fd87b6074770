-- Product count, mean margin, mean return rate and units over selling products.
select cast(count(*) as bigint) as total_products, avg(avg_gross_margin_pct) as avg_gross_margin_pct,
       avg(return_rate) as avg_return_rate, cast(sum(total_units_sold) as bigint) as total_units_sold
from rpt_product_analytics where total_units_sold > 0
