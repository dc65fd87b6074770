"""Physical plans: no Python in the hot path, no pair-producing joins, filters and columns pushed to scans."""

from __future__ import annotations

import pytest

from ledgerline.operators import marts
from ledgerline.plans import jobs
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources import bronze
from ledgerline.sources.tables import load_source
from tests.conftest import data_dir

ANALYTIC = [
    "rpt_mrr", "rpt_churn", "rpt_cohort_retention", "rpt_customer_ltv", "rpt_cac_and_payback",
    "rpt_subscription_health", "rpt_product_analytics", "rpt_revenue_by_segment", "fct_orders",
    "fct_order_items", "fct_user_sessions", "dim_users", "dim_products", "slv_events",
]
DASHBOARDS = [
    "ltv_histogram", "ltv_sample", "latest_kpis", "mrr_waterfall", "mrr_movement_mix", "retention_matrix",
    "channel_revenue_matrix", "category_department_rollup", "top_products", "ltv_quantiles_approx",
    "monthly_unique_visitors_approx",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fresh(spark):
    return Warehouse(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("name", ANALYTIC)
def test_layer_plans(fresh, name):
    from ledgerline.plans import warehouse as wh

    df = wh.BUILDERS[name](fresh)
    text = plan_text(df)
    for bad in FORBIDDEN:
        assert bad not in text, f"{name}: {bad}"


@pytest.mark.parametrize("name", DASHBOARDS)
def test_dashboard_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name}: {bad}"


def test_lookback_filter_reaches_the_scan(spark):
    import datetime as dt

    df = bronze.lookback_filter(load_source(spark, data_dir("sf0.01"), "shop_orders"), "created_at", dt.date(2024, 12, 20))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_scans_read_only_needed_columns(fresh):
    text = plan_text(fresh.table("rpt_mrr"))
    scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "shop_orders" in ln]
    assert scans and all("gender" not in ln for ln in scans)
    events = plan_text(fresh.table("session_funnel_monthly"))
    ev_scans = [ln for ln in events.splitlines() if "FileScan parquet" in ln and "web_events" in ln]
    assert ev_scans and all("uri" not in ln and "ip_address" not in ln for ln in ev_scans)


def test_bucketed_rank_equals_rank(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ledgerline.functions.ranking import rank_desc

    rng = random.Random(3)
    vals = [(i, float(rng.choice([0, 0, 1, 2.5, 100, 100, 1e6, -3, -3]) if i % 3 else rng.random() * 1e5)) for i in range(3000)]
    vals.append((9999, None))
    df = spark.createDataFrame(vals, "id bigint, v double")
    got = {r.id: r.rk for r in rank_desc(df, "v", "rk").collect()}
    ref = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == ref


def test_session_fact_reads_the_clickstream_once(fresh):
    sessions = fresh.table("slv_events"), fresh.table("dim_users")
    assert plan_text(marts.fct_user_sessions(*sessions)).count("web_events.parquet") == 1
