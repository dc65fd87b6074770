-- Monthly sessions, distinct signed-in visitors, converting sessions and conversion rate.
select cast(date_trunc('month', session_date) as date) as activity_month,
       cast(count(distinct session_id) as bigint) as total_sessions,
       cast(count(distinct user_id) as bigint) as unique_visitors,
       cast(count(*) filter (where converted) as bigint) as converting_sessions,
       count(*) filter (where converted) / count(distinct session_id) as session_conversion_rate
from fct_user_sessions group by 1
