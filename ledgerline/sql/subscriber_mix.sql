-- Monthly subscriber and non-subscriber orders and mean subscriber revenue share in percent (1 dp).
select billing_month, cast(sum(subscriber_orders) as bigint) as subscriber_orders,
       cast(sum(non_subscriber_orders) as bigint) as non_subscriber_orders,
       round_even(100 * avg(subscriber_revenue_share), 1) as sub_share_pct
from rpt_revenue_by_segment where billing_month is not null group by all
