-- Six ordered waterfall steps per month over non-retained MRR rows.
with g as (
    select revenue_month, sum(cast(new_mrr as decimal(28, 6))) as n, sum(cast(expansion_mrr as decimal(28, 6))) as e,
           sum(cast(contraction_mrr as decimal(28, 6))) as c, sum(cast(churned_mrr as decimal(28, 6))) as h,
           sum(cast(monthly_revenue as decimal(28, 6))) as t
    from rpt_mrr where mrr_movement_type <> 'retained' group by all
)
select revenue_month, cast(step_order as bigint) as step_order, step, cast(amount as double) as amount from (
    select revenue_month, 1 as step_order, 'Beginning MRR' as step, t - (n + e + c + h) as amount from g
    union all select revenue_month, 2, 'New', n from g
    union all select revenue_month, 3, 'Expansion', e from g
    union all select revenue_month, 4, 'Contraction', c from g
    union all select revenue_month, 5, 'Churned', h from g
    union all select revenue_month, 6, 'Net New MRR', n + e + c + h from g
)
