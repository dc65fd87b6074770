-- Every order with its customer's first and last session up to then, by joining it with all of them.
with t as (
    select o.order_id, s.session_start, s.session_id, s.acquisition_channel,
           row_number() over (partition by o.order_id order by s.session_start, s.session_id) as k,
           count(*) over (partition by o.order_id) as n
    from fct_orders o join fct_user_sessions s on s.user_id = o.user_id and s.session_start <= o.created_at
)
select o.order_id, o.user_id, o.order_revenue, cast(coalesce(f.n, 0) as bigint) as touches,
       f.session_start as first_touch_at, f.acquisition_channel as first_touch_channel,
       l.session_start as last_touch_at, l.acquisition_channel as last_touch_channel
from fct_orders o left join t f on f.order_id = o.order_id and f.k = 1 left join t l on l.order_id = o.order_id and l.k = l.n
