-- The newest version of each order line with user and product keys.
with ranked as (
    select *, row_number() over (partition by order_item_id
                                 order by created_date desc nulls last, created_at desc nulls last) as rn
    from slv_order_items
)
select
    md5(cast(l.order_item_id as varchar)) as order_item_sk, l.order_item_id, l.order_id, l.user_id, u.user_sk,
    l.product_id, p.product_sk, l.product_name, l.category, l.brand, l.department, l.status, l.is_returned,
    l.sale_price, l.retail_price, l.unit_cost, l.gross_margin, l.gross_margin_pct, l.created_at,
    l.created_date as order_date, u.customer_segment, u.cohort_month
from ranked l
left join dim_users u on l.user_id = u.user_id
left join dim_products p on l.product_id = p.product_id
where l.rn = 1
