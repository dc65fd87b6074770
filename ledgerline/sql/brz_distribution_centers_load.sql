-- Bronze distribution centres, stamped by run 'manual' at 2025-01-01.
select id as distribution_center_id, name as distribution_center_name, latitude, longitude,
       timestamptz '2025-01-01 00:00:00+00' as _loaded_at, 'manual' as _run_id,
       'brz_distribution_centers' as _source_model
from distribution_centers
