-- Monthly revenue per user classed as new / expansion / contraction / retained, plus churned rows.
with m as (
    select billing_month as revenue_month, user_id, customer_segment, cohort_month,
           sum(cast(order_revenue as decimal(28, 6))) as revenue, count(*) as orders
    from fct_orders where is_completed group by all
), p as (
    select *, lag(revenue) over (partition by user_id order by revenue_month, customer_segment) as prior
    from m
), active as (
    select revenue_month, user_id, customer_segment, cohort_month, revenue, orders, prior,
           case when prior is null then 'new' when revenue > prior then 'expansion'
                when revenue < prior then 'contraction' else 'retained' end as kind
    from p
), churned as (
    select cast(p.revenue_month + interval 1 month as date) as revenue_month, p.user_id, p.customer_segment,
           p.cohort_month, cast(0 as decimal(38, 6)) as revenue, 0 as orders, p.revenue as prior, 'churned' as kind
    from m p
    where not exists (select 1 from m n where n.user_id = p.user_id
                      and n.revenue_month = cast(p.revenue_month + interval 1 month as date))
), u as (
    select * from active union all select * from churned
)
select revenue_month, user_id, customer_segment, cohort_month, cast(revenue as double) as monthly_revenue,
       cast(orders as bigint) as orders_in_month, cast(prior as double) as prior_month_revenue,
       kind as mrr_movement_type, cast(revenue - coalesce(prior, 0) as double) as mrr_delta,
       case when kind = 'new' then cast(revenue as double) else 0 end as new_mrr,
       case when kind = 'expansion' then cast(revenue - coalesce(prior, 0) as double) else 0 end as expansion_mrr,
       case when kind = 'contraction' then cast(revenue - coalesce(prior, 0) as double) else 0 end as contraction_mrr,
       case when kind = 'churned' then cast(revenue - coalesce(prior, 0) as double) else 0 end as churned_mrr,
       case when kind = 'retained' then cast(revenue as double) else 0 end as retained_mrr
from u
