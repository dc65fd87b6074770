-- Cohort by period retention percent (1 dp), empty cells null.
select cohort,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 0) as p0,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 1) as p1,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 2) as p2,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 3) as p3,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 4) as p4,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 5) as p5,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 6) as p6,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 7) as p7,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 8) as p8,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 9) as p9,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 10) as p10,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 11) as p11,
       max(round_even(100 * retention_rate, 1)) filter (where period_number = 12) as p12
from retention_rollup group by cohort
