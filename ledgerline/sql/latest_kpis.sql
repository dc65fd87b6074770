-- Latest month's tiles with percent change against the previous month (a lone month is its own predecessor).
with h as (
    select *, row_number() over (order by revenue_month desc) as rn from rpt_subscription_health
), l as (select * from h where rn = 1), p as (select * from h where rn = (select least(max(rn), 2) from h))
select l.revenue_month, l.total_mrr, l.arr, l.active_subscribers, l.subscriber_churn_rate, l.net_revenue_retention_rate, l.arpu,
       case when p.total_mrr = 0 then null else 100 * (l.total_mrr - p.total_mrr) / abs(p.total_mrr) end as total_mrr_delta_pct,
       case when p.active_subscribers = 0 then null else 100 * (l.active_subscribers - p.active_subscribers) / abs(p.active_subscribers) end as active_subscribers_delta_pct,
       case when p.subscriber_churn_rate = 0 then null else 100 * (l.subscriber_churn_rate - p.subscriber_churn_rate) / abs(p.subscriber_churn_rate) end as subscriber_churn_rate_delta_pct,
       case when p.net_revenue_retention_rate = 0 then null else 100 * (l.net_revenue_retention_rate - p.net_revenue_retention_rate) / abs(p.net_revenue_retention_rate) end as net_revenue_retention_rate_delta_pct,
       case when p.arpu = 0 then null else 100 * (l.arpu - p.arpu) / abs(p.arpu) end as arpu_delta_pct
from l, p
