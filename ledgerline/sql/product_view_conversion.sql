-- Per product: page views, viewers, viewers who bought at or after their first view, and all other buyers.
with v as (
    select p.id as product_id, e.id, e.user_id, e.created_at
    from web_events e join products p
      on e.uri = '/product/' || p.id or starts_with(e.uri, '/product/' || p.id || '?')
    where lower(trim(e.event_type)) = 'product'
), f as (select product_id, user_id, min(created_at) as first_view from v where user_id is not null group by all),
b as (
    select i.product_id, i.user_id, coalesce(bool_or(i.created_at >= f.first_view), false) as after_view
    from order_items i left join f on f.product_id = i.product_id and f.user_id = i.user_id where i.user_id is not null group by all
), n as (
    select p.id as product_id, (select count(distinct id) from v where v.product_id = p.id) as views,
           (select count(*) from f where f.product_id = p.id) as viewers,
           (select count(*) from b where b.product_id = p.id and after_view) as viewers_who_bought,
           (select count(*) from b where b.product_id = p.id and not after_view) as other_buyers
    from products p
)
select *, cast(viewers_who_bought as double) / nullif(viewers, 0) as conversion_rate from n
