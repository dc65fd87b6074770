-- Each run with its parsed document, invocation id and run bounds (own values, else step timings, else the load time).
with runs as (
    select *, cast(run_results as json) as doc, timestamptz '2025-01-01 00:00:00+00' as load_ts from run_invocations
), t as (
    select ci_run_id,
           min(try_cast(x ->> 'started_at' as timestamptz)) as first_start,
           max(try_cast(x ->> 'completed_at' as timestamptz)) as last_end
    from (select ci_run_id, unnest(json_extract(r, '$.timing[*]')) as x
          from (select ci_run_id, unnest(json_extract(doc, '$.results[*]')) as r from runs where doc is not null))
    group by ci_run_id
)
select runs.*,
       coalesce(doc ->> '$.metadata.invocation_id', 'github-' || runs.ci_run_id || '-' || substr(commit_sha, 1, 8)) as invocation_id,
       coalesce(try_cast(nullif(trim(run_started_at), '') as timestamptz), t.first_start, load_ts) as run_start,
       coalesce(try_cast(nullif(trim(run_completed_at), '') as timestamptz), t.last_end, load_ts) as run_end
from runs left join t on runs.ci_run_id = t.ci_run_id
