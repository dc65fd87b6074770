-- One row per day from 2018-01-01 up to 2030-12-30 (the end date is excluded); Sunday is day 1, weeks are ISO.
with d as (select cast(x as date) as date_day from generate_series(date '2018-01-01', date '2030-12-30', interval 1 day) t(x))
select md5(cast(date_day as varchar)) as date_id, date_day,
       cast(dayofweek(date_day) + 1 as bigint) as day_of_week, strftime(date_day, '%A') as day_of_week_name,
       strftime(date_day, '%a') as day_of_week_name_short, cast(day(date_day) as bigint) as day_of_month,
       cast(dayofyear(date_day) as bigint) as day_of_year, cast(week(date_day) as bigint) as week_of_year,
       cast(month(date_day) as bigint) as month_of_year, strftime(date_day, '%B') as month_name,
       strftime(date_day, '%b') as month_name_short, cast(quarter(date_day) as bigint) as quarter_of_year,
       cast(year(date_day) as bigint) as year_number, cast(date_trunc('month', date_day) as date) as month_start,
       cast(date_trunc('quarter', date_day) as date) as quarter_start, cast(date_trunc('year', date_day) as date) as year_start,
       dayofweek(date_day) in (0, 6) as is_weekend, dayofweek(date_day) not in (0, 6) as is_weekday
from d
