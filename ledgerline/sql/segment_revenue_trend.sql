-- Revenue per month and segment.
select billing_month, customer_segment, cast(sum(cast(total_revenue as decimal(28, 6))) as double) as total_revenue
from rpt_revenue_by_segment where billing_month is not null and customer_segment is not null group by all
