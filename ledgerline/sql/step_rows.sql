-- Steps corrected from the job log where it knows the job; bytes in binary units; run columns kept.
with j as (select distinct project_id, job_id, state, error_result, total_bytes_processed from warehouse_jobs),
s as (
    select f.*, j.job_id as hit, j.state as log_state, j.error_result as err, j.total_bytes_processed as log_bytes
    from run_steps_flatten f left join j on f.project_id = j.project_id and f.job_id = j.job_id and f.job_id <> ''
), c as (
    select *,
           case when hit is not null then log_state else job_state end as state2,
           case when hit is not null then (case when err is null then 'success' else err.reason end)
                when status in ('success', 'pass') then 'success' else status end as job_result,
           case when hit is not null then coalesce(log_bytes, 0) else bytes end as bytes2
    from s
)
select invocation_id, model_unique_id, model_name, resource_type, materialization, status, job_id,
       state2 as job_state, job_result, error_message, cast(bytes2 as bigint) as bytes,
       bytes2 / 1048576.0 as bytes_mb, bytes2 / 1073741824.0 as bytes_gb, bytes2 / 1099511627776.0 as bytes_tb,
       node_started_at, node_completed_at, execution_time_seconds, ci_run_id, inserted_at
from c
