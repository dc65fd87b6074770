"""Bronze layer: renamed, typed copies of the raw sources with audit columns.

Users, products and distribution centres are small and reloaded in full.
Orders, order lines, events and stock units are day-partitioned and loaded
incrementally: a run reloads the partitions of its last few days (see
``ledgerline.sources.sinks.overwrite_partitions``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import LOOKBACK_DAYS, RunContext, as_date, as_timestamp
from ledgerline.functions import utc_date


def add_audit_columns(df: DataFrame, run: RunContext, model: str) -> DataFrame:
    """Stamp load time, run id and the producing model on every row."""
    return df.withColumns(
        {
            "_loaded_at": F.lit(run.run_ts).cast("timestamp"),
            "_run_id": F.lit(run.run_id),
            "_source_model": F.lit(model),
        }
    )


def add_run_context(df: DataFrame, run: RunContext) -> DataFrame:
    """Attach the run's identity as one struct column ``_run_context``."""
    return df.withColumn(
        "_run_context",
        F.struct(
            F.lit(run.run_id).alias("run_id"),
            F.lit(run.run_ts).cast("timestamp").alias("run_started_at"),
            F.lit(run.environment).alias("environment"),
            F.lit(run.project).alias("project"),
        ),
    )


def lookback_cutoff(as_of: dt.date | dt.datetime, days: int = LOOKBACK_DAYS) -> dt.date:
    """First date reloaded by an incremental run on ``as_of``."""
    return as_date(as_of) - dt.timedelta(days=days)


def lookback_filter(df: DataFrame, ts_col: str, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows whose UTC date of ``ts_col`` is on or after ``as_of - days``, future ones included.

    The predicate is written on the raw timestamp (midnight of the cutoff) so that
    it reaches the Parquet scan as a pushed filter and prunes row groups.
    """
    cutoff = as_timestamp(lookback_cutoff(as_of, days))
    return df.filter(F.col(ts_col) >= F.lit(cutoff))


def lookback_date_filter(df: DataFrame, date_col: str, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows whose date column is on or after ``as_of - days`` (prunes date partitions)."""
    return df.filter(F.col(date_col) >= F.lit(lookback_cutoff(as_of, days)))


def ingest_users(src: DataFrame, run: RunContext) -> DataFrame:
    """Bronze users: ``id`` renamed ``user_id``, everything else as delivered."""
    cols = [F.col("id").alias("user_id")] + [F.col(c) for c in src.columns if c != "id"]
    return add_audit_columns(src.select(*cols), run, "brz_users")


def ingest_products(src: DataFrame, run: RunContext) -> DataFrame:
    """Bronze products: keys and names renamed, text kept as delivered."""
    out = src.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        "brand",
        "department",
        "sku",
        "cost",
        "retail_price",
        "distribution_center_id",
    )
    return add_audit_columns(out, run, "brz_products")


def ingest_distribution_centers(src: DataFrame, run: RunContext) -> DataFrame:
    """Bronze distribution centres with renamed id and name."""
    out = src.select(
        F.col("id").alias("distribution_center_id"),
        F.col("name").alias("distribution_center_name"),
        "latitude",
        "longitude",
    )
    return add_audit_columns(out, run, "brz_distribution_centers")


def _with_date(df: DataFrame, ts_col: str, date_col: str) -> DataFrame:
    return df.withColumn(date_col, utc_date(ts_col))


def ingest_orders(src: DataFrame, run: RunContext) -> DataFrame:
    """Bronze orders: source columns plus ``created_date`` (UTC)."""
    return add_audit_columns(_with_date(src, "created_at", "created_date"), run, "brz_orders")


def ingest_order_items(src: DataFrame, run: RunContext) -> DataFrame:
    """Bronze order lines: ``id`` renamed ``order_item_id``, plus ``created_date``; repeats kept."""
    cols: list[Column | str] = [F.col("id").alias("order_item_id")] + [c for c in src.columns if c != "id"]
    return add_audit_columns(_with_date(src.select(*cols), "created_at", "created_date"), run, "brz_order_items")


def events_bronze_columns(src: DataFrame) -> DataFrame:
    """Clickstream rows with ``id`` renamed ``event_id`` and the UTC ``event_date``."""
    cols: list[Column | str] = [F.col("id").alias("event_id")] + [c for c in src.columns if c != "id"]
    return _with_date(src.select(*cols), "created_at", "event_date")


def ingest_events(src: DataFrame, run: RunContext) -> DataFrame:
    """Bronze events; event types are left as delivered and exact repeats stay."""
    return add_audit_columns(events_bronze_columns(src), run, "brz_events")


def ingest_inventory_items(src: DataFrame, run: RunContext) -> DataFrame:
    """Bronze stock units: ``id`` renamed ``inventory_item_id``, plus ``created_date``."""
    cols: list[Column | str] = [F.col("id").alias("inventory_item_id")] + [c for c in src.columns if c != "id"]
    return add_audit_columns(
        _with_date(src.select(*cols), "created_at", "created_date"), run, "brz_inventory_items"
    )


# The day-partitioned bronze tables: source name -> (ingest function, timestamp, partition date column).
INCREMENTAL_TABLES = {
    "brz_orders": ("shop_orders", ingest_orders, "created_at", "created_date"),
    "brz_order_items": ("order_items", ingest_order_items, "created_at", "created_date"),
    "brz_events": ("web_events", ingest_events, "created_at", "event_date"),
    "brz_inventory_items": ("inventory_items", ingest_inventory_items, "created_at", "created_date"),
}

AUDIT_COLUMNS = ("_loaded_at", "_run_id", "_source_model")
# Names that bronze tables give to columns of their source.
RENAMED = {
    "brz_users": {"user_id": "id"},
    "brz_products": {"product_id": "id", "product_name": "name"},
    "brz_distribution_centers": {"distribution_center_id": "id", "distribution_center_name": "name"},
    "brz_order_items": {"order_item_id": "id"},
    "brz_events": {"event_id": "id"},
    "brz_inventory_items": {"inventory_item_id": "id"},
}


def as_source(stored: DataFrame, table: str) -> DataFrame:
    """A stored bronze table under its source's column names, so that the cleaning steps read it like the source."""
    date_col = INCREMENTAL_TABLES[table][3] if table in INCREMENTAL_TABLES else None
    return stored.drop(*AUDIT_COLUMNS, *([date_col] if date_col else [])).withColumnsRenamed(RENAMED.get(table, {}))
