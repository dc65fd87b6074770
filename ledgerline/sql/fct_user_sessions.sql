-- One row per (session, user): bounds, duration, funnel counts, conversion and user context.
with s as (
    select session_id, user_id,
           min(created_at) as session_start, max(created_at) as session_end, min(event_date) as session_date,
           count(*) as num_events,
           arg_min(acquisition_channel, (sequence_number, created_at, event_id)) filter (where acquisition_channel is not null) as acquisition_channel,
           arg_min(browser, (sequence_number, created_at, event_id)) filter (where browser is not null) as browser,
           arg_min(city, (sequence_number, created_at, event_id)) filter (where city is not null) as city,
           arg_min(state, (sequence_number, created_at, event_id)) filter (where state is not null) as state,
           count(*) filter (where event_type = 'product') as product_views,
           count(*) filter (where event_type = 'cart') as cart_adds,
           count(*) filter (where event_type = 'purchase') as purchases,
           count(*) filter (where event_type = 'cancel') as cancels
    from slv_events group by session_id, user_id
)
select
    md5(s.session_id || '-' || coalesce(cast(s.user_id as varchar), '_dbt_utils_surrogate_key_null_')) as session_sk,
    s.session_id, s.user_id, u.user_sk, s.session_start, s.session_end, s.session_date,
    cast(trunc((epoch_us(s.session_end) - epoch_us(s.session_start)) / 1000000.0) as bigint) as session_duration_sec,
    cast(s.num_events as bigint) as num_events, s.acquisition_channel, s.browser, s.city, s.state,
    cast(s.product_views as bigint) as product_views, cast(s.cart_adds as bigint) as cart_adds,
    cast(s.purchases as bigint) as purchases, cast(s.cancels as bigint) as cancels, s.purchases > 0 as converted,
    u.customer_segment, u.is_subscriber, u.cohort_month
from s left join dim_users u on s.user_id = u.user_id
