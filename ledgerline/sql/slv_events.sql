-- Cleaned clickstream with event type, channel and a distinct rank within the session.
select
    e.id as event_id, e.user_id, e.session_id, e.sequence_number,
    nullif(lower(regexp_replace(e.event_type, '^\s+|\s+$', '', 'g')), '') as event_type,
    e.browser,
    e.traffic_source as raw_traffic_source,
    coalesce(m.normalized_channel, 'unknown') as acquisition_channel,
    e.ip_address, e.city, e.state, e.postal_code, e.uri, e.created_at,
    cast(timezone('UTC', e.created_at) as date) as event_date,
    row_number() over (partition by e.session_id order by e.sequence_number, e.created_at, e.id) as session_event_rank
from web_events e
left join traffic_source_map m on lower(e.traffic_source) = lower(m.raw_traffic_source)
