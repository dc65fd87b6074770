"""A build behind its data tests: tables whose sources fail are skipped and keep their last good rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans.warehouse import LAYOUT, Warehouse
from ledgerline.sources import sinks
from ledgerline.sources.bronze import add_run_context

TABLES = (
    "slv_users", "slv_orders", "slv_order_items", "slv_products", "slv_events", "slv_inventory_aging",
    "dim_users", "dim_products", "dim_distribution_centers", "fct_orders", "fct_order_items", "fct_user_sessions",
    "rpt_mrr", "rpt_churn", "rpt_cohort_retention", "rpt_customer_ltv", "rpt_cac_and_payback",
    "rpt_subscription_health", "rpt_product_analytics", "rpt_revenue_by_segment",
)
ASSERTIONS = {"rpt_mrr": quality.check_mrr_non_negative, "rpt_churn": quality.check_churn_rate_bounds}
LOG = "_build_log"
REPORT = "_test_results"


def read_newest(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """The last good rows of a table that ``gated_build`` keeps; None if it was never built."""
    folder = sinks.newest_version(spark, f"{store}/{name}")
    return sinks.read_table(spark, folder) if folder else None


def build_log(spark: SparkSession, store: str) -> DataFrame:
    """Every build's decisions: ``build`` (its number), ``table_name``, ``failed_rules``, ``status`` and ``row_count``."""
    log = spark.read.parquet(f"{store}/{LOG}")
    return log.select(F.col("version").cast("long").alias("build"), "table_name", "failed_rules", "status", "row_count")


def gated_build(w: Warehouse, store: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Test the sources, then build each table whose own sources have no error; returns this build's decisions.

    All rules run, and their report is stored, before any table is built.  A table is skipped if a rule of error level
    fails on a source that it reads, directly or through other tables; warnings skip nothing.  Tables are written as
    new versions, so a skipped table, and one whose build stops, keep their last good rows.

    Raises ``QualityFailure`` after all that if a rule of error level failed, or if the revenue or churn report now
    holds rows that break a business assertion.  The report and the log are stored by then.
    """
    spark = w.spark
    sources = {name: w.source(name) for name in sorted({rule.table for rule in quality.SOURCE_RULES})}
    report = quality.quality_report(sources, quality.SOURCE_RULES)
    sinks.write_version(add_run_context(report, w.run), f"{store}/{REPORT}")
    report = read_newest(spark, store, REPORT)
    failed = {row["table_name"]: row["count"] for row in report.filter("status = 'error'").groupBy("table_name").count().collect()}

    decisions = []
    for name in tables:
        rows = w.table(name)  # a plan only: nothing runs before the decision
        errors = sum(failed.get(source, 0) for source in w.sources_of(name))
        if not errors:
            # Versions are replaced whole, so dates need no folders: files sorted by date can be skipped just as well.
            sinks.write_version(rows.unpersist(), f"{store}/{name}", sum(LAYOUT.get(name, ((), ())), ()))
        stored = read_newest(spark, store, name)
        if not errors:
            w.use_stored(name, stored)
        decisions.append((name, errors, "skipped" if errors else "built", stored.count() if stored else 0))
    log = spark.createDataFrame(decisions, "table_name string, failed_rules long, status string, row_count long")
    sinks.write_version(log.coalesce(1), f"{store}/{LOG}")

    quality.assert_quality(report)
    for name, check in ASSERTIONS.items():
        stored = read_newest(spark, store, name) if name in tables else None
        if stored is not None and not check(stored).isEmpty():
            raise quality.QualityFailure(f"{name} holds rows that break {check.__name__}")
    return log
