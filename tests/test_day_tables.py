"""Tables with one folder per date: how their dates are dealt to tasks, and how their folders are listed."""

import datetime as dt
import glob
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.sources import sinks

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _quiet_then_busy(spark):
    """240 dates with one row each, then 12 with 200 rows each."""
    quiet = spark.range(240).select(F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("day"), "id")
    busy = spark.range(2400).select(F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 12).cast("int")).alias("day"), "id")
    return quiet.unionByName(busy)


def test_quiet_dates_do_not_meet_in_one_task(spark, scratch_dir):
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = {name: spark.conf.get(name) for name in (merged, "spark.sql.shuffle.partitions")}
    spark.conf.set(merged, "false")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        sinks.write_table(_quiet_then_busy(spark), f"{scratch_dir}/days", ("day",), ("id",))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = glob.glob(f"{scratch_dir}/days/day=*/part-*.parquet")
    per_task = Counter(f.rpartition("/")[2].split("-")[1] for f in files)
    assert len(files) <= 252 + 6 and max(per_task.values()) < 126
    assert sinks.read_table(spark, f"{scratch_dir}/days").count() == 2640


def test_folders_are_listed_in_few_tasks(spark, scratch_dir):
    before = spark.conf.get(LISTING)
    try:
        spark.conf.unset(LISTING)
        spark.range(3).write.parquet(f"{scratch_dir}/listed")
        sinks.read_table(spark, f"{scratch_dir}/listed")
        assert int(spark.conf.get(LISTING)) <= 4 * spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING, "7")
        sinks.read_table(spark, f"{scratch_dir}/listed")
        assert spark.conf.get(LISTING) == "7"
    finally:
        spark.conf.set(LISTING, before)


def test_day_tables_have_no_checksum_files_on_a_local_disk(spark, scratch_dir):
    path = f"{scratch_dir}/bare_days"
    sinks.write_table(_quiet_then_busy(spark), path, ("day",), ("id",))
    sinks.overwrite_partitions(_quiet_then_busy(spark).filter("day >= '2024-01-01'"), path, ("day",), ("id",))
    assert not glob.glob(f"{path}/day=*/.*.crc") and sinks.read_table(spark, path).count() == 2640
