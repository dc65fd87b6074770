-- Revenue, units and mean margin (4 dp) per category and department, with the median margin on every row.
with g as (
    select category, department, cast(sum(cast(total_revenue as decimal(28, 6))) as double) as total_revenue,
           cast(sum(total_units_sold) as bigint) as total_units, round_even(avg(avg_gross_margin_pct), 4) as avg_margin
    from rpt_product_analytics where total_units_sold > 0 and category is not null and department is not null group by all
)
select g.*, (select median(avg_margin) from g) as margin_midpoint from g
