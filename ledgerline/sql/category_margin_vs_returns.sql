-- Per category: mean margin and return percent (1 dp), revenue and units.
select category, round_even(100 * avg(avg_gross_margin_pct), 1) as margin_pct, round_even(100 * avg(return_rate), 1) as return_pct,
       cast(sum(cast(total_revenue as decimal(28, 6))) as double) as total_revenue, cast(sum(total_units_sold) as bigint) as total_units
from rpt_product_analytics where total_units_sold > 0 and category is not null group by all
