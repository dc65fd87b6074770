"""Layers that read the stored layer below: bronze tables, cleaned views, user history, user dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.config import RunContext, as_date, as_timestamp
from ledgerline.operators import clean, history, marts
from ledgerline.plans import refresh
from ledgerline.session import ensure_utc
from ledgerline.sources import sinks
from ledgerline.sources.bronze import as_source
from ledgerline.sources.tables import register_views

BRONZE = ("brz_users", "brz_orders", "brz_order_items")


def cleaned_views(spark: SparkSession, stored: dict[str, DataFrame], channel_map: DataFrame) -> None:
    """Offer ``slv_users``, ``slv_orders`` and ``slv_order_items`` to SQL as views over stored bronze tables.

    Without stored products or stock units, lines have no product attributes and no cost.
    """
    def source(table: str, name: str) -> DataFrame:
        return as_source(stored[table], table) if table in stored else spark.createDataFrame([], schemas.SOURCES[name])

    register_views({
        "slv_users": clean.clean_users(source("brz_users", "shop_users"), channel_map),
        "slv_orders": clean.clean_orders(source("brz_orders", "shop_orders")),
        "slv_order_items": clean.enrich_order_items(
            source("brz_order_items", "order_items"), source("brz_products", "products"), source("brz_inventory_items", "inventory_items")
        ),
    })


def build_user_layers(spark: SparkSession, source: Callable[[str], DataFrame], store: str, as_of: dt.date) -> DataFrame:
    """One day's build of the user dimension through all layers; returns the stored dimension.

    ``source`` gives a raw source by name.  Bronze users are reloaded in full, orders and lines for the last days only,
    so an older change that a source makes without notice stays unseen.  The history takes in the cleaned users, and
    the dimension has one row for each open version, with the ``valid_from`` of that version: a user gone from the source
    has none.  Running a day again gives the same tables.
    """
    ensure_utc(spark)
    day = as_timestamp(as_date(as_of))
    loaded = refresh.load_bronze(spark, source, store, RunContext(f"layers-{as_date(as_of)}", day), as_of, False, [], BRONZE)
    cleaned_views(spark, loaded, source("traffic_source_map"))
    users = refresh.snapshot_table(spark, f"{store}/snap_users", "snap_users", spark.table("slv_users"), day)
    dim = marts.dim_users(
        history.scd2_current(users), spark.table("slv_orders"), spark.table("slv_order_items"), as_of, also=("valid_from",)
    )
    sinks.write_table(dim, f"{store}/dim_users", *refresh.LAYOUT["dim_users"])
    return sinks.read_table(spark, f"{store}/dim_users", dim.schema)
