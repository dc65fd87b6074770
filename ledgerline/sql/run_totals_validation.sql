-- Tie-out of the latest run: total bytes equal the sum of its steps and the unit columns agree within 1e-9.
with l as (
    select * from run_summary order by inserted_at desc, run_started_at desc, invocation_id desc limit 1
), s as (select invocation_id, sum(bytes) as step_bytes from step_job_reconcile group by 1)
select l.invocation_id, l.total_steps, l.total_bytes, cast(s.step_bytes as bigint) as step_bytes,
       cast(abs(l.total_bytes - s.step_bytes) as bigint) as bytes_diff,
       abs(l.total_mb - l.total_bytes / 1048576.0) <= 1e-9 as mb_ok,
       abs(l.total_gb - l.total_bytes / 1073741824.0) <= 1e-9 as gb_ok,
       abs(l.total_tb - l.total_bytes / 1099511627776.0) <= 1e-9 as tb_ok,
       coalesce(s.step_bytes is not null and l.total_bytes = s.step_bytes
                and abs(l.total_mb - l.total_bytes / 1048576.0) <= 1e-9
                and abs(l.total_gb - l.total_bytes / 1073741824.0) <= 1e-9
                and abs(l.total_tb - l.total_bytes / 1099511627776.0) <= 1e-9, false) as passed
from l left join s on l.invocation_id = s.invocation_id
