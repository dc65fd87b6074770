-- Cleaned users: trimmed lower-case text, channel from a case-insensitive untrimmed lookup, age band, cohort month.
select
    u.id as user_id,
    nullif(lower(regexp_replace(u.first_name, '^\s+|\s+$', '', 'g')), '') as first_name,
    nullif(lower(regexp_replace(u.last_name, '^\s+|\s+$', '', 'g')), '') as last_name,
    nullif(lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')), '') as email,
    u.age,
    nullif(lower(regexp_replace(u.gender, '^\s+|\s+$', '', 'g')), '') as gender,
    nullif(lower(regexp_replace(u.state, '^\s+|\s+$', '', 'g')), '') as state,
    nullif(lower(regexp_replace(u.city, '^\s+|\s+$', '', 'g')), '') as city,
    nullif(lower(regexp_replace(u.country, '^\s+|\s+$', '', 'g')), '') as country,
    u.postal_code,
    u.latitude,
    u.longitude,
    u.traffic_source as raw_traffic_source,
    u.created_at,
    coalesce(m.normalized_channel, 'unknown') as acquisition_channel,
    coalesce(m.is_paid, false) as is_paid_acquisition,
    case when u.age < 25 then 'gen_z' when u.age < 40 then 'millennial' when u.age < 55 then 'gen_x'
         else 'boomer_plus' end as age_band,
    cast(date_trunc('month', cast(timezone('UTC', u.created_at) as date)) as date) as cohort_month
from shop_users u
left join traffic_source_map m on lower(u.traffic_source) = lower(m.raw_traffic_source)
