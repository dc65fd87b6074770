-- Gross-margin percent (1 dp) per category with a band.
with g as (
    select category, sum(cast(total_revenue as decimal(28, 6))) as r, sum(cast(total_gross_margin as decimal(28, 6))) as m
    from rpt_revenue_by_segment where category is not null group by all
), p as (select *, case when r = 0 then null else round_even(100 * cast(m as double) / cast(r as double), 1) end as gm from g)
select category, cast(r as double) as total_revenue, cast(m as double) as total_gross_margin, gm as gm_pct,
       case when gm > 40 then 'high' when gm > 25 then 'medium' else 'low' end as margin_band
from p
