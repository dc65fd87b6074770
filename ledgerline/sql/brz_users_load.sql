-- Bronze users as delivered, id renamed, stamped by run 'manual' at 2025-01-01.
select id as user_id, first_name, last_name, email, age, gender, state, street_address, postal_code, city, country,
       latitude, longitude, traffic_source, created_at, timestamptz '2025-01-01 00:00:00+00' as _loaded_at,
       'manual' as _run_id, 'brz_users' as _source_model
from shop_users
