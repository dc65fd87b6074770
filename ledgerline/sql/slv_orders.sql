-- Cleaned orders: normalised status, flags, whole fulfilment hours (truncated), UTC date and month.
select
    order_id, user_id, num_of_item, created_at, shipped_at, delivered_at, returned_at,
    cast(timezone('UTC', created_at) as date) as created_date,
    lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) as status,
    coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'complete', false) as is_completed,
    coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) in ('returned', 'cancelled'), false) as is_refunded,
    cast(trunc((epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0) as bigint) as hours_to_ship,
    cast(trunc((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0) as bigint) as hours_to_deliver,
    cast(date_trunc('month', cast(timezone('UTC', created_at) as date)) as date) as order_month
from shop_orders
