"""The warehouse: every layer of one source root, built lazily in dependency order.

``Warehouse(spark, root).table("rpt_mrr")`` returns the recurring-revenue
report as one lazy plan from the raw Parquet scans up.  Layers that many
later layers read (the silver lines, the dimensions, the facts, the MRR and
LTV reports) are materialised once per warehouse: written as Parquet with
their declared layout when a store folder is given, otherwise persisted
(memory, then disk), which Spark recomputes from lineage if an executor dies.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerline import config, schemas
from ledgerline.config import RunContext
from ledgerline.operators import clean, history, marts, reports
from ledgerline.sources import bronze, sinks
from ledgerline.sources.tables import load_seed, load_source, source_path

# Declared physical layout of stored tables: (partition columns, cluster columns).
LAYOUT: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "brz_users": ((), ("country", "traffic_source")),
    "brz_products": ((), ("category", "department", "brand")),
    "brz_distribution_centers": ((), ()),
    "brz_orders": (("created_date",), ("user_id", "status")),
    "brz_order_items": (("created_date",), ("order_id", "user_id", "status")),
    "brz_events": (("event_date",), ("user_id", "event_type", "session_id")),
    "brz_inventory_items": (("created_date",), ("product_id", "product_category")),
    "dim_users": ((), ("country", "acquisition_channel", "customer_segment")),
    "dim_products": ((), ("category", "department")),
    "dim_distribution_centers": ((), ()),
    "dim_date": ((), ()),
    "fct_orders": (("order_date",), ("user_sk", "billing_month")),
    "fct_order_items": (("order_date",), ("product_id", "category")),
    "fct_user_sessions": (("session_date",), ("user_id", "acquisition_channel")),
    "rpt_mrr": (("revenue_month",), ()),
    "rpt_churn": (("cohort_month",), ()),
}

# Layers read by several later layers: built once and kept.
SHARED = frozenset(
    {
        "slv_orders", "slv_order_items", "dim_users", "dim_products", "fct_orders", "fct_order_items",
        "fct_user_sessions", "rpt_mrr", "rpt_churn", "rpt_customer_ltv", "rpt_cac_and_payback",
        "rpt_cohort_retention", "rpt_subscription_health", "rpt_product_analytics", "rpt_revenue_by_segment",
        "session_funnel_monthly",
    }
)


class Warehouse:
    """All layers of one source root at one analysis date."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.date | dt.datetime = config.DEFAULT_AS_OF,
        run: RunContext | None = None,
        store: str | None = None,
        sources: dict[str, DataFrame] | None = None,
        tables: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.run = run or RunContext(run_ts=config.as_timestamp(as_of))
        self.store = store.rstrip("/") if store else None
        self._sources = dict(sources or {})
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._reads: dict[str, set[str]] = {}
        self._building: list[set[str]] = []
        self._lock = threading.RLock()

    # ---- inputs -----------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        """A raw source or lookup of this root (or an override given at construction)."""
        with self._lock:
            if self._building:
                self._building[-1].add(name)
            if name not in self._sources:
                if name in schemas.SEEDS:
                    self._sources[name] = load_seed(self.spark, source_path(self.root, name), schemas.SEEDS[name])
                else:
                    self._sources[name] = load_source(self.spark, self.root, name)
            return self._sources[name]

    # ---- layers -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """One layer by name, built (and for shared layers, materialised) on first use."""
        with self._lock:
            if name not in self._tables:
                self._building.append(set())
                try:
                    df = BUILDERS[name](self)
                finally:
                    self._reads[name] = self._building.pop()
                if name in SHARED or (self.store and name in LAYOUT):
                    df = self._materialise(name, df)
                self._tables[name] = df
            if self._building:
                self._building[-1] |= self._reads.get(name, set())
            return self._tables[name]

    def sources_of(self, name: str) -> set[str]:
        """The raw sources and lookups that a layer reads, directly or through other layers."""
        self.table(name)
        return set(self._reads.get(name, ()))

    def use_stored(self, name: str, stored: DataFrame) -> None:
        """Let later layers read a layer's stored rows instead of working them out again."""
        with self._lock:
            self._tables[name] = stored.select(*self._tables[name].columns)

    def _materialise(self, name: str, df: DataFrame) -> DataFrame:
        if self.store:
            path = f"{self.store}/{name}"
            parts, cluster = LAYOUT.get(name, ((), ()))
            sinks.write_table(df, path, parts, cluster)
            return sinks.read_table(self.spark, path, df.schema).select(*df.columns)
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drop every persisted layer of this warehouse."""
        with self._lock:
            for df in self._tables.values():
                if df.storageLevel != StorageLevel.NONE:
                    df.unpersist()
            self._tables.clear()


def _silver_users(w: Warehouse) -> DataFrame:
    return clean.clean_users(w.source("shop_users"), w.source("traffic_source_map"))


BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    # bronze
    "brz_users": lambda w: bronze.ingest_users(w.source("shop_users"), w.run),
    "brz_products": lambda w: bronze.ingest_products(w.source("products"), w.run),
    "brz_distribution_centers": lambda w: bronze.ingest_distribution_centers(w.source("distribution_centers"), w.run),
    "brz_orders": lambda w: bronze.ingest_orders(w.source("shop_orders"), w.run),
    "brz_order_items": lambda w: bronze.ingest_order_items(w.source("order_items"), w.run),
    "brz_events": lambda w: bronze.ingest_events(w.source("web_events"), w.run),
    "brz_inventory_items": lambda w: bronze.ingest_inventory_items(w.source("inventory_items"), w.run),
    # silver
    "slv_users": _silver_users,
    "slv_orders": lambda w: clean.clean_orders(w.source("shop_orders")),
    "slv_order_items": lambda w: clean.enrich_order_items(
        w.source("order_items"), w.source("products"), w.source("inventory_items")
    ),
    "slv_products": lambda w: clean.clean_products(w.source("products"), w.source("distribution_centers")),
    "slv_events": lambda w: clean.clean_events(w.source("web_events"), w.source("traffic_source_map")),
    "slv_inventory_aging": lambda w: clean.inventory_aging(w.source("inventory_items"), w.as_of),
    # history: a first snapshot of the current rows
    "snap_users": lambda w: history.snapshot_users(None, w.table("slv_users"), w.run.run_ts),
    "snap_products": lambda w: history.snapshot_products(None, w.table("slv_products"), w.run.run_ts),
    # gold
    "dim_date": lambda w: marts.dim_date(w.spark),
    "dim_distribution_centers": lambda w: marts.dim_distribution_centers(w.table("brz_distribution_centers")),
    "dim_users": lambda w: marts.dim_users(w.table("slv_users"), w.table("slv_orders"), w.table("slv_order_items"), w.as_of),
    "dim_products": lambda w: marts.dim_products(w.table("slv_products"), w.table("slv_order_items")),
    "fct_orders": lambda w: marts.fct_orders(w.table("slv_orders"), w.table("slv_order_items"), w.table("dim_users")),
    "fct_order_items": lambda w: marts.fct_order_items(
        w.table("slv_order_items"), w.table("dim_users"), w.table("dim_products")
    ),
    "fct_user_sessions": lambda w: marts.fct_user_sessions(w.table("slv_events"), w.table("dim_users")),
    # reports
    "rpt_mrr": lambda w: reports.mrr_movements(w.table("fct_orders")),
    "rpt_churn": lambda w: reports.churn_by_segment(w.table("rpt_mrr")),
    "rpt_cohort_retention": lambda w: reports.cohort_retention(w.table("dim_users"), w.table("fct_orders")),
    "rpt_customer_ltv": lambda w: reports.customer_ltv(
        w.table("dim_users"), w.table("rpt_mrr"), w.table("fct_orders"), w.as_of
    ),
    "rpt_cac_and_payback": lambda w: reports.cac_payback(w.table("rpt_customer_ltv")),
    "session_funnel_monthly": lambda w: reports.session_funnel(w.table("fct_user_sessions")),
    "rpt_subscription_health": lambda w: reports.subscription_health(
        w.table("rpt_mrr"), w.table("session_funnel_monthly")
    ),
    "rpt_product_analytics": lambda w: reports.product_performance(w.table("fct_order_items")),
    "rpt_revenue_by_segment": lambda w: reports.revenue_by_segment(
        w.table("fct_orders"), w.table("dim_users"), w.table("fct_order_items")
    ),
}


_SHARED_WAREHOUSES: dict[tuple, tuple[tuple, Warehouse]] = {}
_SHARED_LOCK = threading.Lock()


def _source_state(spark: SparkSession, root: str) -> tuple:
    """Length and modification time of every source under a root."""
    jvm = spark.sparkContext._jvm
    state = []
    for name in (*schemas.SOURCES, *schemas.SEEDS):
        path = jvm.org.apache.hadoop.fs.Path(source_path(root, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            state.append((name, fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()))
    return tuple(state)


def release_stale(spark: SparkSession, root: str) -> tuple:
    """Release this root's shared layers if its sources have changed since; returns the sources' state.

    Spark answers any plan over the same paths from a persisted layer, so old layers must go before new plans run.
    """
    state = _source_state(spark, root)
    with _SHARED_LOCK:
        for key, (built_on, wh) in list(_SHARED_WAREHOUSES.items()):
            if key[0] == spark.sparkContext.applicationId and key[2] == root.rstrip("/") and built_on != state:
                del _SHARED_WAREHOUSES[key]
                wh.release()
    return state


def shared_warehouse(spark: SparkSession, root: str, as_of: dt.date | dt.datetime = config.DEFAULT_AS_OF) -> Warehouse:
    """The session's warehouse for a root and date, so jobs of one session reuse its layers while the sources stay the same."""
    key = (spark.sparkContext.applicationId, id(spark), root.rstrip("/"), str(as_of))
    state = release_stale(spark, root)
    with _SHARED_LOCK:
        return _SHARED_WAREHOUSES.setdefault(key, (state, Warehouse(spark, root, as_of)))[1]


def release_shared(spark: SparkSession) -> None:
    """Forget (and unpersist) every shared warehouse of this session."""
    with _SHARED_LOCK:
        for key in [k for k in _SHARED_WAREHOUSES if k[0] == spark.sparkContext.applicationId]:
            _SHARED_WAREHOUSES.pop(key)[1].release()
