-- Users per equal-width observed-LTV bin (60 bins up to the 99th percentile) and segment.
with pop as (select observed_ltv, customer_segment from rpt_customer_ltv where completed_orders > 0),
cap as (select quantile_cont(observed_ltv, 0.99) as cap from pop),
kept as (select p.* from pop p, cap where p.observed_ltv <= cap.cap),
b as (select min(observed_ltv) as lo, (select cap from cap) as cap from kept),
w as (select lo, (cap - lo) / 60.0 as width from b),
x as (
    select k.customer_segment, w.lo, w.width,
           case when w.width = 0 then 1 else least(cast(floor((k.observed_ltv - w.lo) / w.width) as bigint) + 1, 60) end as bin_number
    from kept k, w
)
select cast(bin_number as bigint) as bin_number, lo + (bin_number - 1) * width as bin_low,
       lo + (bin_number - 1) * width + width as bin_high, customer_segment, cast(count(*) as bigint) as users
from x group by bin_number, lo, width, customer_segment
