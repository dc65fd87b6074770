-- Distribution centres with a hashed key; loaded at 2025-01-01 by run 'manual'.
select md5(cast(id as varchar)) as distribution_center_sk, id as distribution_center_id,
       name as distribution_center_name, latitude, longitude,
       timestamptz '2025-01-01 00:00:00+00' as _loaded_at, 'manual' as _run_id
from distribution_centers
