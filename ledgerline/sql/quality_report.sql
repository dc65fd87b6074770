-- Failures of every declared source rule, with pass or the rule's severity.
with f as (
    select 'shop_users' as table_name, 'id' as column_name, 'unique' as test_name, 'error' as severity, cast((select count(*) from (select id from shop_users where id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'shop_users' as table_name, 'id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from shop_users where id is null) as bigint) as failures
    union all
    select 'shop_users' as table_name, 'email' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from shop_users where email is null) as bigint) as failures
    union all
    select 'shop_users' as table_name, 'email' as column_name, 'unique' as test_name, 'warn' as severity, cast((select count(*) from (select email from shop_users where email is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'shop_users' as table_name, 'created_at' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from shop_users where created_at is null) as bigint) as failures
    union all
    select 'shop_orders' as table_name, 'order_id' as column_name, 'unique' as test_name, 'error' as severity, cast((select count(*) from (select order_id from shop_orders where order_id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'shop_orders' as table_name, 'order_id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from shop_orders where order_id is null) as bigint) as failures
    union all
    select 'shop_orders' as table_name, 'user_id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from shop_orders where user_id is null) as bigint) as failures
    union all
    select 'shop_orders' as table_name, 'status' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from shop_orders where status is null) as bigint) as failures
    union all
    select 'shop_orders' as table_name, 'status' as column_name, 'accepted_values' as test_name, 'warn' as severity, cast((select count(distinct status) from shop_orders where status is not null and status not in ('complete', 'cancelled', 'returned', 'shipped', 'processing')) as bigint) as failures
    union all
    select 'order_items' as table_name, 'id' as column_name, 'unique' as test_name, 'error' as severity, cast((select count(*) from (select id from order_items where id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'order_items' as table_name, 'id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from order_items where id is null) as bigint) as failures
    union all
    select 'order_items' as table_name, 'order_id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from order_items where order_id is null) as bigint) as failures
    union all
    select 'order_items' as table_name, 'user_id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from order_items where user_id is null) as bigint) as failures
    union all
    select 'order_items' as table_name, 'product_id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from order_items where product_id is null) as bigint) as failures
    union all
    select 'products' as table_name, 'id' as column_name, 'unique' as test_name, 'error' as severity, cast((select count(*) from (select id from products where id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'products' as table_name, 'id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from products where id is null) as bigint) as failures
    union all
    select 'products' as table_name, 'name' as column_name, 'not_null' as test_name, 'warn' as severity, cast((select count(*) from products where name is null) as bigint) as failures
    union all
    select 'products' as table_name, 'category' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from products where category is null) as bigint) as failures
    union all
    select 'web_events' as table_name, 'id' as column_name, 'unique' as test_name, 'error' as severity, cast((select count(*) from (select id from web_events where id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'web_events' as table_name, 'id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from web_events where id is null) as bigint) as failures
    union all
    select 'web_events' as table_name, 'user_id' as column_name, 'not_null' as test_name, 'warn' as severity, cast((select count(*) from web_events where user_id is null) as bigint) as failures
    union all
    select 'web_events' as table_name, 'session_id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from web_events where session_id is null) as bigint) as failures
    union all
    select 'web_events' as table_name, 'event_type' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from web_events where event_type is null) as bigint) as failures
    union all
    select 'inventory_items' as table_name, 'id' as column_name, 'unique' as test_name, 'error' as severity, cast((select count(*) from (select id from inventory_items where id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'inventory_items' as table_name, 'id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from inventory_items where id is null) as bigint) as failures
    union all
    select 'inventory_items' as table_name, 'product_id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from inventory_items where product_id is null) as bigint) as failures
    union all
    select 'distribution_centers' as table_name, 'id' as column_name, 'unique' as test_name, 'error' as severity, cast((select count(*) from (select id from distribution_centers where id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'distribution_centers' as table_name, 'id' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from distribution_centers where id is null) as bigint) as failures
    union all
    select 'distribution_centers' as table_name, 'name' as column_name, 'not_null' as test_name, 'error' as severity, cast((select count(*) from distribution_centers where name is null) as bigint) as failures
)
select *, case when failures = 0 then 'pass' else severity end as status from f
