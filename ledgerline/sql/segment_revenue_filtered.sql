-- The revenue page's five charts within each segment and category that occur together.
with r as (
    select *, cast(total_revenue as decimal(28, 6)) as rev, cast(total_gross_margin as decimal(28, 6)) as gm
    from rpt_revenue_by_segment where customer_segment is not null and category is not null
), margin as (
    select customer_segment, category, sum(rev) as rev, sum(gm) as gm,
           case when sum(rev) = 0 then null else round_even(100 * cast(sum(gm) as double) / cast(sum(rev) as double), 1) end as pct
    from r group by all
), countries as (
    select customer_segment, category, country, sum(rev) as rev from r where country is not null
    group by customer_segment, category, country
    qualify row_number() over (partition by customer_segment, category order by sum(rev) desc, country) <= 40
), c as (select * from r where billing_month is not null and acquisition_channel is not null),
grid as (
    select * from (select distinct customer_segment, category, acquisition_channel from c)
    join (select distinct customer_segment, category, billing_month from c) using (customer_segment, category)
), cells as (select customer_segment, category, acquisition_channel, billing_month, sum(rev) as rev from c group by all)
select customer_segment as segment, category, 'segment_revenue_trend' as chart, billing_month, cast(null as varchar) as label,
       cast(sum(rev) as double) as total_revenue, cast(null as double) as total_gross_margin, cast(null as double) as gm_pct,
       cast(null as varchar) as margin_band, cast(null as bigint) as subscriber_orders, cast(null as bigint) as non_subscriber_orders,
       cast(null as double) as sub_share_pct
from r where billing_month is not null group by customer_segment, category, billing_month
union all
select customer_segment, category, 'category_margin', null, null, cast(rev as double), cast(gm as double), pct,
       case when pct > 40 then 'high' when pct > 25 then 'medium' else 'low' end, null, null, null
from margin
union all
select customer_segment, category, 'top_countries', null, country, cast(rev as double), null, null, null, null, null, null from countries
union all
select customer_segment, category, 'subscriber_mix', billing_month, null, null, null, null, null,
       cast(sum(subscriber_orders) as bigint), cast(sum(non_subscriber_orders) as bigint), round_even(100 * avg(subscriber_revenue_share), 1)
from r where billing_month is not null group by customer_segment, category, billing_month
union all
select customer_segment, category, 'channel_revenue_matrix', billing_month, acquisition_channel, coalesce(cast(rev as double), 0),
       null, null, null, null, null, null
from grid left join cells using (customer_segment, category, acquisition_channel, billing_month)
