-- The waterfall and the movement mix of the latest month and of June 2024.
with offered as (select distinct revenue_month as m from rpt_mrr where mrr_movement_type <> 'retained'),
chosen as (select 'latest' as selection, max(m) as m from offered union all select '2024-06-01', m from offered where m = date '2024-06-01')
select selection, revenue_month, 'waterfall' as panel, step_order as position, step as label, amount, null::double as share
from chosen join mrr_waterfall on revenue_month = m
union all
select selection, revenue_month, 'mix', cast(list_position(['New', 'Expansion', 'Retained', 'Contraction', 'Churned'], movement) as bigint),
       movement, amount, share
from chosen join mrr_movement_mix on revenue_month = m
