-- Age in hours of each timed source's newest record at 2025-01-01, graded against its limits.
with m as (
    select 'shop_users' as table_name, max(created_at) as mx, 48 as w, 168 as e from shop_users
    union all select 'shop_orders', max(created_at), 24, 72 from shop_orders
    union all select 'order_items', max(created_at), 24, 72 from order_items
    union all select 'web_events', max(created_at), 6, 24 from web_events
    union all select 'inventory_items', max(created_at), 48, 168 from inventory_items
), a as (select *, (epoch_us(timestamptz '2025-01-01 00:00:00+00') - epoch_us(mx)) / 3600000000.0 as age from m)
select table_name, mx as max_created_at, age as age_hours,
       case when age > e then 'error' when age > w then 'warn' else 'pass' end as status
from a
