-- Runs, steps and logged jobs that the telemetry or the warehouse's job log lacks or reports differently.
with log as (
    select project_id, job_id, coalesce(max(total_bytes_processed), 0) as logged_bytes from warehouse_jobs group by all
)
select 'no_steps' as gap, project_id, ci_run_id, null::varchar as model_unique_id, null::varchar as job_id,
       null::bigint as step_bytes, null::bigint as logged_bytes
from run_invocations r where not exists (select 1 from run_steps_flatten s where s.ci_run_id = r.ci_run_id)
union all
select 'job_not_logged', project_id, ci_run_id, model_unique_id, job_id, bytes, null
from run_steps_flatten s where job_id <> '' and not exists (select 1 from log l where l.project_id = s.project_id and l.job_id = s.job_id)
union all
select 'bytes_differ', s.project_id, ci_run_id, model_unique_id, s.job_id, bytes, logged_bytes
from run_steps_flatten s join log l on l.project_id = s.project_id and l.job_id = s.job_id where s.job_id <> '' and bytes <> logged_bytes
union all
select 'unclaimed_job', project_id, null, null, job_id, null, logged_bytes
from log l where not exists (select 1 from run_steps_flatten s where l.project_id = s.project_id and l.job_id = s.job_id)
