-- Exact monthly events, visitors and sessions (the approximate query must land within 5% of these).
select cast(date_trunc('month', cast(timezone('UTC', created_at) as date)) as date) as month, cast(count(*) as bigint) as events,
       cast(count(distinct user_id) as bigint) as approx_visitors, cast(count(distinct session_id) as bigint) as approx_sessions
from web_events group by 1
