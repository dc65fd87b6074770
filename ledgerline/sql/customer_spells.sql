-- Runs of a customer's orders without a gap longer than the value segment's limit.
with d as (
    select o.user_id, u.customer_segment, coalesce(t.churn_days, 90) as lim, o.order_date, count(*) as n,
           sum(cast(o.order_revenue as decimal(28, 6))) as revenue
    from fct_orders o join dim_users u on u.user_id = o.user_id left join churn_thresholds t on t.segment = u.customer_segment
    where o.order_date is not null group by all
), g as (select *, order_date - lag(order_date) over (partition by user_id order by order_date) as gap from d),
s as (select *, sum(case when gap is null or gap > lim then 1 else 0 end) over (partition by user_id order by order_date) as spell from g),
e as (
    select user_id, spell, customer_segment, lim, min(order_date) as started_on, max(order_date) as ended_on,
           sum(n) as orders, sum(revenue) as revenue, arg_min(coalesce(gap, -1), order_date) as gap
    from s group by all
)
select user_id, cast(spell as bigint) as spell_number, customer_segment, started_on, ended_on, cast(orders as bigint) as orders,
       cast(revenue as double) as revenue, cast(nullif(gap, -1) as bigint) as gap_days,
       case when spell < max(spell) over (partition by user_id) then 'won_back'
            when date '2025-01-01' - ended_on <= lim then 'active' else 'lapsed' end as outcome
from e
