"""Session settings the library relies on, and where it may write."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Every date and month in the warehouse is a UTC calendar date.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_utc(spark: SparkSession) -> None:
    """Interpret timestamp text and timestamp-to-date casts in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let a task list many partition folders; Spark's default is one task for each, which takes longer than the listing.

    A setting of the session's own stays.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """A session with the library's defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, if it names one."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        d = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        d = None
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def warehouse_store(spark: SparkSession) -> str:
    """Folder for the tables the jobs publish: ``ledgerline`` under the session's SQL warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerline"


def run_together(tasks: dict[str, Callable[[], Result]], at_once: int = 8) -> dict[str, Result]:
    """Run independent jobs at the same time, so that one's file commits don't keep the cluster idle.

    All of them run to their end; then the first error, in the given order, is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: task.result() for name, task in running.items()}
