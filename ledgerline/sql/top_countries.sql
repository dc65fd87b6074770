-- The forty countries with the most revenue.
select country, cast(sum(cast(total_revenue as decimal(28, 6))) as double) as total_revenue
from rpt_revenue_by_segment where country is not null group by all
order by sum(cast(total_revenue as decimal(28, 6))) desc, country limit 40
