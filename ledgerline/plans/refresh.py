"""Stored-warehouse runs: snapshot updates, incremental fact merges, the full build and the daily refresh.

Every step is idempotent (whole-table replace, partition overwrite, keyed
merge, or a snapshot whose rerun changes nothing), so a run that stopped
part-way is made good by running it again with the same date and run id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import config, schemas
from ledgerline.config import RunContext, as_timestamp
from ledgerline.operators import clean, history, marts, quality
from ledgerline.plans.warehouse import LAYOUT, Warehouse, release_stale
from ledgerline.session import ensure_utc, run_together
from ledgerline.sources import bronze, sinks
from ledgerline.sources.tables import load_declared, load_seeds, load_source

SNAPSHOTS = {
    "snap_users": (history.snapshot_users, "slv_users"),
    "snap_products": (history.snapshot_products, "slv_products"),
}


def snapshot_table(spark: SparkSession, path: str, kind: str, current: DataFrame, run_ts) -> DataFrame:
    """Apply one snapshot run to the history stored at ``path`` and return the new history.

    History can't be rebuilt from the sources, so each run writes a version of its own and the earlier ones stay.
    """
    fn, _ = SNAPSHOTS[kind]
    stored = sinks.newest_version(spark, path)
    new_history = fn(sinks.read_table(spark, stored) if stored else None, current, run_ts)
    return sinks.read_table(spark, sinks.write_version(new_history, path), new_history.schema)


def _aligned_target_schema(spark: SparkSession, path: str, columns: list[str]) -> T.StructType:
    target = sinks.stored_schema(spark, path)
    if set(target.names) != set(columns):
        return target
    return T.StructType([target[c] for c in columns])


def merge_fact(spark: SparkSession, path: str, name: str, batch: DataFrame, key: list[str], staging_root: str | None = None) -> DataFrame:
    """Keyed merge of a fact batch into its stored table, after a schema-drift check."""
    if sinks.table_exists(spark, path):
        quality.assert_same_schema(batch, _aligned_target_schema(spark, path, batch.columns), name)
    partition, cluster = LAYOUT[name]
    sinks.merge_upsert(spark, path, batch, key, partition[0], cluster, staging_root)
    return sinks.read_table(spark, path, batch.schema).select(*batch.columns)


def _since(w: Warehouse, source: str, cutoff: dt.date) -> DataFrame:
    """A raw source's rows created on or after ``cutoff`` (the predicate reaches the Parquet scan)."""
    return w.source(source).filter(F.col("created_at") >= F.lit(as_timestamp(cutoff)))


def orders_batch(w: Warehouse, cutoff: dt.date, last: dt.date | None = None) -> DataFrame:
    """Order facts of orders dated from ``cutoff`` (to ``last``); their line totals cover all their lines.

    Only recent orders are cleaned, and only their lines are enriched (a
    semi join on the recent order ids), so the batch costs the lookback
    window, not the whole history.  User context comes from the full dimension.
    """
    recent = _since(w, "shop_orders", cutoff)
    if last is not None:
        recent = recent.filter(F.col("created_at") < F.lit(as_timestamp(last + dt.timedelta(days=1))))
    orders = clean.clean_orders(recent)
    lines = w.source("order_items").join(orders.select("order_id"), "order_id", "left_semi")
    items = clean.enrich_order_items(lines, w.source("products"), w.source("inventory_items"))
    return marts.fct_orders(orders, items, w.table("dim_users"))


def order_items_batch(w: Warehouse, cutoff: dt.date) -> DataFrame:
    """Line facts from lines created on or after ``cutoff``, newest version per line."""
    recent = clean.enrich_order_items(_since(w, "order_items", cutoff), w.source("products"), w.source("inventory_items"))
    return marts.fct_order_items(recent, w.table("dim_users"), w.table("dim_products"))


def sessions_batch(w: Warehouse, cutoff: dt.date) -> DataFrame:
    """Session facts re-aggregated from events dated on or after ``cutoff`` only."""
    recent = clean.clean_events(_since(w, "web_events", cutoff), w.source("traffic_source_map"))
    return marts.fct_user_sessions(recent, w.table("dim_users"))


FACT_BATCHES = {
    "fct_orders": (orders_batch, ["order_id"]),
    "fct_order_items": (order_items_batch, ["order_item_id"]),
    "fct_user_sessions": (sessions_batch, ["session_sk"]),
}


def merge_recent_facts(spark: SparkSession, w: Warehouse, store: str, as_of, staging_root: str | None = None) -> dict[str, DataFrame]:
    """Merge the lookback window of every fact into the stored facts (full build where a table is absent)."""
    cutoff = bronze.lookback_cutoff(as_of)

    def merged(name: str) -> DataFrame:
        batch_fn, key = FACT_BATCHES[name]
        path = f"{store}/{name}"
        if sinks.table_exists(spark, path):
            return merge_fact(spark, path, name, batch_fn(w, cutoff), key, staging_root)
        sinks.write_table(w.table(name), path, *LAYOUT[name])
        return sinks.read_table(spark, path, w.table(name).schema)

    return run_together({name: partial(merged, name) for name in FACT_BATCHES})


def backfill_orders(w: Warehouse, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rebuild the stored order fact for the dates ``first`` to ``last``, both included, after sources were corrected.

    Those dates then hold what a full build over the warehouse's sources gives, so orders that vanished are gone, and a
    date without orders is empty.  All other dates keep their stored rows.  A stop loses no date, and running it again
    changes nothing.  An order that a correction moves out of or into the range needs both of its dates in the range.
    """
    partition, cluster = LAYOUT["fct_orders"]
    day = partition[0]
    sinks.finish_change(w.spark, path, day, cluster)
    rows = orders_batch(w, first, last)
    quality.assert_same_schema(rows, _aligned_target_schema(w.spark, path, rows.columns), "fct_orders")
    stored = sinks.read_table(w.spark, path, rows.schema)
    dates = {r[0] for r in stored.filter(F.col(day).between(first, last)).select(day).distinct().collect()}
    sinks.replace_partitions(rows, path, day, dates, cluster)
    return sinks.read_table(w.spark, path, rows.schema)


def _summary(spark: SparkSession, rows: list[tuple[str, str, int, str]]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("step", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("status", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


SMALL_BRONZE = {
    "brz_users": ("shop_users", bronze.ingest_users, schemas.BRZ_USERS, schemas.BRZ_USERS_REQUIRED),
    "brz_products": ("products", bronze.ingest_products, schemas.BRZ_PRODUCTS, schemas.BRZ_PRODUCTS_REQUIRED),
    "brz_distribution_centers": ("distribution_centers", bronze.ingest_distribution_centers, None, ()),
}

REPORTS = (
    "dim_users", "dim_products", "dim_distribution_centers", "dim_date", "rpt_mrr", "rpt_churn",
    "rpt_cohort_retention", "rpt_customer_ltv", "rpt_cac_and_payback", "session_funnel_monthly",
    "rpt_subscription_health", "rpt_product_analytics", "rpt_revenue_by_segment",
)


def _declared_source(spark: SparkSession, root: str) -> Callable[[str], DataFrame]:
    """The root's sources by name; those reloaded in full must have exactly their declared columns."""
    checked = {src for src, *_ in SMALL_BRONZE.values()}
    return lambda name: (load_declared if name in checked else load_source)(spark, root, name)


def load_bronze(
    spark: SparkSession, source: Callable[[str], DataFrame], store: str, run: RunContext, as_of, full: bool, steps: list,
    tables: tuple[str, ...] = (*SMALL_BRONZE, *bronze.INCREMENTAL_TABLES),
) -> dict[str, DataFrame]:
    """Load bronze tables from the sources by name; returns the stored tables (read once) for later steps."""

    def replaced(name: str) -> tuple[DataFrame, str]:
        src, ingest, contract, required = SMALL_BRONZE[name]
        df = ingest(source(src), run)
        if contract is not None:
            quality.enforce_contract(df, contract, required, name)
        sinks.write_table(df, f"{store}/{name}", *LAYOUT[name])
        return sinks.read_table(spark, f"{store}/{name}", df.schema), "replaced"

    def reloaded(name: str) -> tuple[DataFrame, str]:
        src, ingest, ts_col, date_col = bronze.INCREMENTAL_TABLES[name]
        path, raw, status = f"{store}/{name}", source(src), "full load"
        if full or not sinks.table_exists(spark, path):
            sinks.write_table(ingest(raw, run), path, (date_col,), LAYOUT[name][1])
        else:
            sinks.overwrite_partitions(ingest(bronze.lookback_filter(raw, ts_col, as_of), run), path, (date_col,), LAYOUT[name][1])
            status = "partitions reloaded"
        return sinks.read_table(spark, path, ingest(raw, run).schema), status

    def load(name: str) -> tuple[DataFrame, str, int]:
        df, status = (replaced if name in SMALL_BRONZE else reloaded)(name)
        return df, status, df.count()

    loaded = run_together({name: partial(load, name) for name in tables})
    steps.extend(("bronze", name, rows, status) for name, (_, status, rows) in loaded.items())
    return {name: df for name, (df, _, _) in loaded.items()}


def _run_tests(spark: SparkSession, w: Warehouse, store: str, steps: list) -> DataFrame:
    """Run the source rules and the model rules; the report is stored and returned."""
    sources = {n: w.source(n) for n in ("shop_users", "shop_orders", "order_items", "products", "web_events", "inventory_items", "distribution_centers")}
    tables = {t: w.table(t) for t in sorted({r.table for r in quality.MODEL_RULES})}
    report = quality.quality_report(sources, quality.SOURCE_RULES).unionByName(
        quality.quality_report(tables, quality.MODEL_RULES)
    )
    sinks.write_table(report, f"{store}/_test_results")
    stored = sinks.read_table(spark, f"{store}/_test_results", report.schema)
    for r in stored.groupBy("status").count().collect():
        steps.append(("test", f"rules {r['status']}", r["count"], "done"))
    return stored


def _run_assertions(w: Warehouse, as_of, steps: list) -> list[str]:
    """Count the rows that break each business assertion; returns the error-level ones that failed."""
    errors = {
        "check_mrr_non_negative": quality.check_mrr_non_negative(w.table("rpt_mrr")).count(),
        "check_churn_rate_bounds": quality.check_churn_rate_bounds(w.table("rpt_churn")).count(),
    }
    future = quality.check_no_future_orders(w.table("fct_orders"), as_of).count()
    steps.extend(("test", check, rows, "error" if rows else "pass") for check, rows in errors.items())
    steps.append(("test", "check_no_future_orders", future, "warn" if future else "pass"))
    return [check for check, rows in errors.items() if rows]


def _fail_on_errors(report: DataFrame, failed: list[str]) -> None:
    quality.assert_quality(report)
    if failed:
        raise quality.QualityFailure(f"error-level assertion(s) failed: {', '.join(failed)}")


def full_build(
    spark: SparkSession,
    root: str,
    store: str,
    as_of: dt.date | dt.datetime = config.DEFAULT_AS_OF,
    run: RunContext | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Rebuild every layer from the raw sources into ``store`` and run all tests.

    Order: lookups, bronze loads, history snapshots, dimensions, facts,
    reports, then the declared tests and business assertions.  Returns one
    row per step.  An error-level test failure raises after every test has run
    and the report is stored, unless ``fail_on_error`` is false.
    """
    ensure_utc(spark)
    release_stale(spark, root)
    run = run or RunContext(run_id="full-build", run_ts=as_timestamp(as_of))
    store = store.rstrip("/")
    steps: list[tuple[str, str, int, str]] = []
    channel_map, thresholds = load_seeds(spark, root)
    for name, df in (("traffic_source_map", channel_map), ("churn_thresholds", thresholds)):
        sinks.write_table(df, f"{store}/{name}")
        steps.append(("seed", name, sinks.read_table(spark, f"{store}/{name}").count(), "loaded"))
    loaded = load_bronze(spark, _declared_source(spark, root), store, run, as_of, True, steps)
    w = Warehouse(spark, root, as_of, run, store=store, tables=loaded)
    for kind, (_, silver) in SNAPSHOTS.items():
        hist = snapshot_table(spark, f"{store}/{kind}", kind, w.table(silver), run.run_ts)
        steps.append(("snapshot", kind, hist.count(), "applied"))
    for name in ("fct_orders", "fct_order_items", "fct_user_sessions", *REPORTS):
        steps.append(("model", name, w.table(name).count(), "built"))
    report = _run_tests(spark, w, store, steps)
    failed = _run_assertions(w, as_of, steps)
    if fail_on_error:
        _fail_on_errors(report, failed)
    return _summary(spark, steps)


def refresh_tables(
    spark: SparkSession, root: str, store: str, as_of: dt.date | dt.datetime, run: RunContext, steps: list | None = None
) -> dict[str, DataFrame]:
    """Bring the stored bronze tables, histories and facts up to ``as_of``; returns bronze and facts as stored.

    May stop anywhere and be run again: dates are reloaded from the source, a half-written merge is finished first, and
    a history gets its next version only once that is complete.
    """
    steps = [] if steps is None else steps
    loaded = load_bronze(spark, _declared_source(spark, root), store, run, as_of, False, steps)
    w = Warehouse(spark, root, as_of, run, tables=loaded)
    try:
        for kind, (_, silver) in SNAPSHOTS.items():
            hist = snapshot_table(spark, f"{store}/{kind}", kind, w.table(silver), run.run_ts)
            steps.append(("snapshot", kind, hist.count(), "applied"))
        merged = merge_recent_facts(spark, w, store, as_of, store)
    finally:
        w.release()  # a later run in this session must see the sources as they are then
    for name, df in merged.items():
        steps.append(("merge", name, df.count(), "merged"))
    return {**loaded, **merged}


def daily_refresh(
    spark: SparkSession,
    root: str,
    store: str,
    as_of: dt.date | dt.datetime,
    run: RunContext | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """The scheduled run for ``as_of``: incremental loads and merges, snapshots, reports and tests.

    Bronze day tables reload their lookback partitions, facts merge their
    lookback window, snapshots take today's state, and dimensions and
    reports are rebuilt in full.  Rerunning with the same date is safe.  Failed
    tests end the run as in ``full_build``.
    """
    ensure_utc(spark)
    release_stale(spark, root)
    run = run or RunContext(run_id=f"daily-{config.as_date(as_of).isoformat()}", run_ts=as_timestamp(as_of))
    store = store.rstrip("/")
    steps: list[tuple[str, str, int, str]] = []
    tables = refresh_tables(spark, root, store, as_of, run, steps)
    # Reports read the merged facts, as stored, like every other consumer of the facts.
    stored = Warehouse(spark, root, as_of, run, store=store, tables=tables)
    for name in REPORTS:
        steps.append(("model", name, stored.table(name).count(), "rebuilt"))
    report = _run_tests(spark, stored, store, steps)
    failed = _run_assertions(stored, as_of, steps)
    if fail_on_error:
        _fail_on_errors(report, failed)
    return _summary(spark, steps)
