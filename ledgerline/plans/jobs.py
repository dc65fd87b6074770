"""Named jobs: each takes a session and a source root and returns its result as a DataFrame.

Analytical jobs read the session's shared ``Warehouse`` for that root, so a
session running many of them builds each dimension, fact and report once.
Jobs that publish a table (bronze loads, dimensions, facts, MRR and churn,
telemetry tables) write it with its declared layout under the session's SQL
warehouse folder and return the table as written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline import config, schemas
from ledgerline.config import RunContext
from ledgerline.operators import insights, journeys, propensity, quality, revenue_page, runlog, stock
from ledgerline.plans import refresh
from ledgerline.plans.warehouse import LAYOUT, Warehouse, shared_warehouse
from ledgerline.session import ensure_utc, warehouse_store
from ledgerline.sources import bronze, sinks
from ledgerline.sources.tables import load_seeds as _load_seed_tables
from ledgerline.sources.tables import load_declared, load_source

log = logging.getLogger("ledgerline")

# Telemetry load time used when a job is not told otherwise.
DEFAULT_LOAD_TS = config.as_timestamp(config.DEFAULT_AS_OF)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    ensure_utc(spark)
    return shared_warehouse(spark, root)


def root_store(spark: SparkSession, root: str) -> str:
    """Publishing folder of one source root inside the session's warehouse folder."""
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:10]
    name = root.rstrip("/").rsplit("/", 1)[-1] or "root"
    return f"{warehouse_store(spark)}/{name}-{tag}"


def publish(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Replace table ``name`` of this root with ``df`` (declared layout) and return its rows.

    The returned frame is ``df`` itself (persisted by the warehouse), which
    holds exactly the written rows and spares a listing of every partition
    folder of the new table.
    """
    path = f"{root_store(spark, root)}/{name}"
    parts, cluster = LAYOUT.get(name, ((), ()))
    sinks.write_table(df, path, parts, cluster)
    return df


# ---------------------------------------------------------------- lookups and bronze


def load_seeds(spark: SparkSession, root: str) -> DataFrame:
    """The channel map (the churn thresholds load alongside and stay available to later jobs)."""
    channel_map, thresholds = _load_seed_tables(spark, root)
    thresholds.createOrReplaceTempView("churn_thresholds")
    channel_map.createOrReplaceTempView("traffic_source_map")
    return channel_map


def _warn_count(name: str, df: DataFrame) -> int:
    n = df.count()
    if n:
        log.warning("%s: %d warn-level failures", name, n)
    return n


def brz_users_load(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Full reload of bronze users: contract enforced before the table is replaced."""
    ensure_utc(spark)
    run = run or RunContext()
    df = bronze.ingest_users(load_declared(spark, root, "shop_users"), run)
    quality.enforce_contract(df, schemas.BRZ_USERS, schemas.BRZ_USERS_REQUIRED, "brz_users")
    _warn_count("brz_users.email unique", quality.check_unique(df, "email"))
    return publish(spark, root, "brz_users", df)


def brz_products_load(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Full reload of bronze products: contract enforced before the table is replaced."""
    ensure_utc(spark)
    run = run or RunContext()
    df = bronze.ingest_products(load_declared(spark, root, "products"), run)
    quality.enforce_contract(df, schemas.BRZ_PRODUCTS, schemas.BRZ_PRODUCTS_REQUIRED, "brz_products")
    _warn_count("brz_products.product_name not_null", quality.check_not_null(df, "product_name"))
    return publish(spark, root, "brz_products", df)


def brz_distribution_centers_load(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Full reload of bronze distribution centres."""
    ensure_utc(spark)
    run = run or RunContext()
    df = bronze.ingest_distribution_centers(load_source(spark, root, "distribution_centers"), run)
    return publish(spark, root, "brz_distribution_centers", df)


def incremental_load(
    spark: SparkSession,
    root: str,
    table: str,
    path: str,
    as_of: dt.date | dt.datetime,
    run: RunContext,
    full: bool = False,
) -> DataFrame:
    """Load one day-partitioned bronze table for a run on ``as_of``.

    A full load (or a missing table) writes every row; otherwise the batch is
    the rows of the last ``LOOKBACK_DAYS`` days and later, and only their date
    partitions are replaced.  Rerunning the same date gives the same table.
    """
    source, ingest, ts_col, date_col = bronze.INCREMENTAL_TABLES[table]
    src = load_source(spark, root, source)
    if not full and sinks.table_exists(spark, path):
        src = bronze.lookback_filter(src, ts_col, as_of)
        batch = ingest(src, run)
        sinks.overwrite_partitions(batch, path, (date_col,), LAYOUT[table][1])
    else:
        sinks.write_table(ingest(src, run), path, (date_col,), LAYOUT[table][1])
    return sinks.read_table(spark, path, ingest(src, run).schema)


# ---------------------------------------------------------------- silver


def slv_users(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("slv_users")


def slv_orders(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("slv_orders")


def slv_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("slv_order_items")


def slv_products(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("slv_products")


def slv_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("slv_events")


def slv_inventory_aging(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("slv_inventory_aging")


# ---------------------------------------------------------------- gold


def dim_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "dim_distribution_centers", _wh(spark, root).table("dim_distribution_centers"))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "dim_users", _wh(spark, root).table("dim_users"))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "dim_products", _wh(spark, root).table("dim_products"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("dim_date")


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    df = _wh(spark, root).table("fct_orders")
    quality.enforce_contract(df, schemas.FCT_ORDERS, schemas.FCT_ORDERS_REQUIRED, "fct_orders")
    return publish(spark, root, "fct_orders", df)


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "fct_order_items", _wh(spark, root).table("fct_order_items"))


def fct_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "fct_user_sessions", _wh(spark, root).table("fct_user_sessions"))


def rpt_mrr(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "rpt_mrr", _wh(spark, root).table("rpt_mrr"))


def rpt_churn(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "rpt_churn", _wh(spark, root).table("rpt_churn"))


def rpt_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("rpt_cohort_retention")


def rpt_customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("rpt_customer_ltv")


def rpt_cac_and_payback(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("rpt_cac_and_payback")


def session_funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("session_funnel_monthly")


def rpt_subscription_health(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("rpt_subscription_health")


def rpt_product_analytics(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("rpt_product_analytics")


def rpt_revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).table("rpt_revenue_by_segment")


# ---------------------------------------------------------------- dashboards


def _ltv(spark, root):
    return _wh(spark, root).table("rpt_customer_ltv")


def _cac(spark, root):
    return _wh(spark, root).table("rpt_cac_and_payback")


def _mrr(spark, root):
    return _wh(spark, root).table("rpt_mrr")


def _rev(spark, root):
    return _wh(spark, root).table("rpt_revenue_by_segment")


def _products(spark, root):
    return _wh(spark, root).table("rpt_product_analytics")


def _rollup(spark, root):
    return insights.retention_rollup(_wh(spark, root).table("rpt_cohort_retention"))


def ltv_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.ltv_summary(_ltv(spark, root))


def ltv_histogram(spark: SparkSession, root: str) -> DataFrame:
    return insights.ltv_histogram(_ltv(spark, root))


def ltv_sample(spark: SparkSession, root: str) -> DataFrame:
    return insights.ltv_sample(_ltv(spark, root))


def rfm_grid(spark: SparkSession, root: str) -> DataFrame:
    return insights.rfm_grid(_ltv(spark, root))


def ltv_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return insights.ltv_by_channel(_ltv(spark, root))


def ltv_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return insights.ltv_by_cohort(_ltv(spark, root))


def ltv_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return insights.ltv_quantiles_approx(_ltv(spark, root))


def channel_payback(spark: SparkSession, root: str) -> DataFrame:
    return insights.channel_payback(_cac(spark, root))


def cac_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.cac_summary(_cac(spark, root))


def predicted_ltv_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.predicted_ltv_trend(_cac(spark, root))


def rfm_channel_matrix(spark: SparkSession, root: str) -> DataFrame:
    return insights.rfm_channel_matrix(_cac(spark, root))


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.latest_kpis(_wh(spark, root).table("rpt_subscription_health"))


def mrr_components(spark: SparkSession, root: str) -> DataFrame:
    return insights.mrr_components(_mrr(spark, root))


def mrr_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return insights.mrr_waterfall(_mrr(spark, root))


def mrr_movement_mix(spark: SparkSession, root: str) -> DataFrame:
    return insights.mrr_movement_mix(_mrr(spark, root))


def churn_totals(spark: SparkSession, root: str) -> DataFrame:
    return insights.churn_totals(_wh(spark, root).table("rpt_churn"))


def recent_segment_churn(spark: SparkSession, root: str) -> DataFrame:
    return insights.recent_segment_churn(_wh(spark, root).table("rpt_churn"))


def recent_mrr_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.recent_mrr_summary(insights.churn_totals(_wh(spark, root).table("rpt_churn")))


def retention_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _rollup(spark, root)


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return insights.retention_matrix(_rollup(spark, root))


def retention_curves(spark: SparkSession, root: str) -> DataFrame:
    return insights.retention_curves(_rollup(spark, root))


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    return insights.cohort_sizes(_rollup(spark, root))


def segment_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.segment_revenue_trend(_rev(spark, root))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    return insights.category_margin(_rev(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_countries(_rev(spark, root))


def subscriber_mix(spark: SparkSession, root: str) -> DataFrame:
    return insights.subscriber_mix(_rev(spark, root))


def channel_revenue_matrix(spark: SparkSession, root: str) -> DataFrame:
    return insights.channel_revenue_matrix(_rev(spark, root))


def segment_revenue_filtered(spark: SparkSession, root: str) -> DataFrame:
    """The revenue page for each choice of one segment and one category."""
    return revenue_page.revenue_page_choices(_rev(spark, root))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.product_summary(_products(spark, root))


def category_department_rollup(spark: SparkSession, root: str) -> DataFrame:
    return insights.category_department_rollup(_products(spark, root))


def category_margin_vs_returns(spark: SparkSession, root: str) -> DataFrame:
    return insights.category_margin_vs_returns(_products(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_products(_products(spark, root))


def monthly_unique_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    return insights.monthly_unique_visitors_approx(_wh(spark, root).source("web_events"))


def monthly_stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand at each month's end per distribution centre and category, with its cost."""
    return stock.monthly_stock_position(_wh(spark, root).source("inventory_items"))


def mrr_waterfall_for_month(spark: SparkSession, root: str) -> DataFrame:
    """The waterfall page for the latest month and for June 2024."""
    return insights.mrr_month_view(_mrr(spark, root), {"latest": None, "2024-06-01": dt.date(2024, 6, 1)})


def retention_rollup_for_segment(spark: SparkSession, root: str) -> DataFrame:
    """The retention page for each value segment."""
    return insights.retention_by_segment(_wh(spark, root).table("rpt_cohort_retention"))


# ---------------------------------------------------------------- customers and products


def customer_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's active spells, to measure lapses and win-backs."""
    w = _wh(spark, root)
    return journeys.customer_spells(w.table("fct_orders"), w.table("dim_users"), w.source("churn_thresholds"), w.as_of)


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each order's revenue with the channels of the first and last web session before it."""
    w = _wh(spark, root)
    return journeys.order_attribution(w.table("fct_orders"), w.table("fct_user_sessions"))


def product_view_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How many shoppers who look at a product's page go on to buy it."""
    w = _wh(spark, root)
    return journeys.product_view_conversion(w.source("web_events"), w.source("products"), w.source("order_items"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products share an order more often than chance would have it."""
    return journeys.products_bought_together(_wh(spark, root).source("order_items"))


SCORING_DATE = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def churn_propensity(spark: SparkSession, root: str, as_of: dt.datetime = SCORING_DATE) -> DataFrame:
    """Learn who stops buying, store the model, and score every customer with it."""
    orders, path = _wh(spark, root).source("shop_orders"), f"{root_store(spark, root)}/churn_model/{uuid.uuid4().hex}"
    propensity.learn(propensity.order_purchases(orders), as_of, propensity.churned(), path)
    return propensity.churn_scores(orders, as_of, path)


def upsell_propensity(spark: SparkSession, root: str, as_of: dt.datetime = SCORING_DATE) -> DataFrame:
    """Learn who spends more than before, store the model, and score every customer with it."""
    items, path = _wh(spark, root).source("order_items"), f"{root_store(spark, root)}/upsell_model/{uuid.uuid4().hex}"
    propensity.learn(propensity.line_purchases(items), as_of, propensity.upsold(), path)
    return propensity.upsell_scores(items, as_of, path)


# ---------------------------------------------------------------- quality


def _sources(w: Warehouse) -> dict[str, DataFrame]:
    names = ["shop_users", "shop_orders", "order_items", "products", "web_events", "inventory_items", "distribution_centers"]
    return {n: w.source(n) for n in names}


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures of every declared source rule (the job fails afterwards via ``quality.assert_quality``)."""
    return quality.quality_report(_sources(_wh(spark, root)), quality.SOURCE_RULES)


MODEL_TABLES = sorted({r.table for r in quality.MODEL_RULES})


def model_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Failures of every declared test on the warehouse's bronze, silver and gold tables."""
    w = _wh(spark, root)
    return quality.quality_report({t: w.table(t) for t in MODEL_TABLES}, quality.MODEL_RULES)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.freshness_report({n: w.source(n) for n in quality.FRESHNESS_LIMITS}, w.as_of)


def check_mrr_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_mrr_non_negative(_mrr(spark, root))


def check_churn_rate_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_churn_rate_bounds(_wh(spark, root).table("rpt_churn"))


def check_no_future_orders(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.check_no_future_orders(w.table("fct_orders"), w.as_of)


def check_sale_price_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_sale_price_range(_wh(spark, root).table("slv_order_items"))


# ---------------------------------------------------------------- telemetry


def _steps(spark: SparkSession, root: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    ensure_utc(spark)
    runs = load_source(spark, root, "run_invocations")
    return runlog.flatten_run_results(runs, load_ts)


def _reconciled(spark: SparkSession, root: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return runlog.reconcile_job_bytes(_steps(spark, root, load_ts), load_source(spark, root, "warehouse_jobs"))


def run_steps_flatten(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).drop("step_index", "results_count")


def step_job_reconcile(spark: SparkSession, root: str) -> DataFrame:
    df = _reconciled(spark, root).select(*runlog.STEP_COLUMNS)
    return publish(spark, root, "run_steps", df)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    runs = load_source(spark, root, "run_invocations")
    df = runlog.summarize_runs(runs, _reconciled(spark, root), DEFAULT_LOAD_TS)
    return publish(spark, root, "run_summary", df)


def run_capture_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs, steps and logged jobs that the telemetry or the warehouse's job log lacks or reports differently."""
    ensure_utc(spark)
    runs, log = load_source(spark, root, "run_invocations"), load_source(spark, root, "warehouse_jobs")
    return runlog.capture_gaps(runs, _steps(spark, root), log)


def run_totals_validation(spark: SparkSession, root: str) -> DataFrame:
    """Tie-out of the latest run (``runlog.assert_run_totals`` fails a job on it)."""
    runs = load_source(spark, root, "run_invocations")
    steps = _reconciled(spark, root)
    return runlog.validate_run_totals(runlog.summarize_runs(runs, steps, DEFAULT_LOAD_TS), steps)



# ---------------------------------------------------------------- whole-warehouse runs


def warehouse_full_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer of this root into its warehouse folder; one row per step, failed tests among them."""
    return refresh.full_build(spark, root, f"{root_store(spark, root)}/full_build", fail_on_error=False)


def warehouse_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for the default analysis date against this root's refreshed warehouse; failed tests are among its rows."""
    return refresh.daily_refresh(spark, root, f"{root_store(spark, root)}/daily", config.DEFAULT_AS_OF, fail_on_error=False)
