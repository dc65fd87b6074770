-- The corrected step table.
select invocation_id, model_unique_id, model_name, resource_type, materialization, status, job_id, job_state,
       job_result, error_message, bytes, bytes_mb, bytes_gb, bytes_tb, node_started_at, node_completed_at,
       execution_time_seconds
from step_rows
