-- Channel by month revenue over every channel and month that occur, zero-filled.
with r as (select * from rpt_revenue_by_segment where billing_month is not null and acquisition_channel is not null),
ch as (select distinct acquisition_channel from r), mo as (select distinct billing_month from r),
s as (select acquisition_channel, billing_month, sum(cast(total_revenue as decimal(28, 6))) as v from r group by all)
select ch.acquisition_channel, mo.billing_month, coalesce(cast(s.v as double), 0) as total_revenue
from ch cross join mo left join s on s.acquisition_channel = ch.acquisition_channel and s.billing_month = mo.billing_month
