-- Pairs of products that share an order, with their lift over chance.
with h as (select distinct order_id, product_id from order_items where order_id is not null and product_id is not null),
c as (select product_id, count(*) as n from h group by product_id),
p as (
    select a.product_id, b.product_id as other_product_id, count(*) as n
    from h a join h b on a.order_id = b.order_id and a.product_id < b.product_id group by a.product_id, b.product_id
), o as (select count(distinct order_id) as n from order_items)
select p.product_id, other_product_id, p.n as orders_together, x.n as product_orders, y.n as other_product_orders,
       cast(p.n as double) * o.n / (cast(x.n as double) * y.n) as lift
from p join c x on x.product_id = p.product_id join c y on y.product_id = p.other_product_id cross join o
