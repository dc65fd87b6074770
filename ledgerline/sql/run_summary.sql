-- One row per run: step counts, total bytes and success only with exit code 0 and every step success or pass.
with p as (
    select ci_run_id, count(*) as n, count(*) filter (where status in ('success', 'pass')) as ok, sum(bytes) as b
    from step_rows group by ci_run_id
), j as (
    select r.*, coalesce(p.n, 0) as n, coalesce(p.ok, 0) as ok, coalesce(p.b, 0) as b,
           coalesce(try_cast(trim(r.exit_code) as integer), 0) as code
    from run_bounds r left join p on r.ci_run_id = p.ci_run_id
)
select invocation_id, target_name, project_id, run_start as run_started_at, run_end as run_completed_at,
       case when code = 0 and n - ok = 0 then 'success' else 'failure' end as run_status,
       cast(n as bigint) as total_steps, cast(ok as bigint) as success_steps, cast(n - ok as bigint) as failed_steps,
       cast(b as bigint) as total_bytes, b / 1048576.0 as total_mb, b / 1073741824.0 as total_gb,
       b / 1099511627776.0 as total_tb, ci_run_id, commit_sha, git_ref, load_ts as inserted_at
from j
