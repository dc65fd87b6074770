-- The twenty selling products with the best overall revenue rank (ties by id).
select product_id, product_name, category, department, brand, total_units_sold, total_revenue, avg_sale_price,
       avg_gross_margin_pct, return_rate, revenue_rank_in_category, overall_revenue_rank
from rpt_product_analytics where total_units_sold > 0 order by overall_revenue_rank, product_id limit 20
