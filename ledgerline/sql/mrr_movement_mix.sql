-- Absolute size of each movement per month and its share of the five.
with g as (
    select revenue_month,
           abs(coalesce(sum(cast(new_mrr as decimal(28, 6))) filter (where mrr_movement_type <> 'retained'), 0)) as a_new,
           abs(coalesce(sum(cast(expansion_mrr as decimal(28, 6))) filter (where mrr_movement_type <> 'retained'), 0)) as a_exp,
           abs(sum(cast(retained_mrr as decimal(28, 6)))) as a_ret,
           abs(coalesce(sum(cast(contraction_mrr as decimal(28, 6))) filter (where mrr_movement_type <> 'retained'), 0)) as a_con,
           abs(coalesce(sum(cast(churned_mrr as decimal(28, 6))) filter (where mrr_movement_type <> 'retained'), 0)) as a_chu,
           count(*) filter (where mrr_movement_type <> 'retained') as moving
    from rpt_mrr group by all
), t as (select *, a_new + a_exp + a_ret + a_con + a_chu as total from g where moving > 0)
select revenue_month, movement, cast(amount as double) as amount,
       case when total = 0 then null else cast(amount as double) / cast(total as double) end as share
from (
    select revenue_month, 'New' as movement, a_new as amount, total from t
    union all select revenue_month, 'Expansion', a_exp, total from t
    union all select revenue_month, 'Retained', a_ret, total from t
    union all select revenue_month, 'Contraction', a_con, total from t
    union all select revenue_month, 'Churned', a_chu, total from t
)
