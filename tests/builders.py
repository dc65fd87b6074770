"""Tiny source tables for hand-worked cases (every row here is made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.plans.warehouse import Warehouse

UTC = dt.timezone.utc

CHANNELS = [
    ("Organic", "organic_search", False),
    ("Search", "paid_search", True),
    ("Email", "email", False),
    ("Display", "display", True),
    ("Social", "social", True),
]


def ts(y, m, d, hh=0, mm=0, ss=0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.SOURCES.get(name) or schemas.SEEDS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def user(uid: int, created=None, **kw) -> dict:
    base = {"id": uid, "email": f"u{uid}@example.test", "first_name": "Ann", "last_name": "Lee", "age": 30,
            "traffic_source": "Organic", "created_at": created or ts(2024, 1, 1), "city": "Springfield",
            "state": "Ohio", "country": "Nowhere"}
    base.update(kw)
    return base


def order(oid: int, uid: int, created, status="Complete") -> dict:
    return {"order_id": oid, "user_id": uid, "status": status, "created_at": created, "num_of_item": 1}


def item(iid: int, oid: int, uid: int, price: float, created, status="Complete", product=1, **kw) -> dict:
    base = {"id": iid, "order_id": oid, "user_id": uid, "product_id": product, "inventory_item_id": None,
            "status": status, "sale_price": price, "created_at": created}
    base.update(kw)
    return base


def product(pid: int, category="Tops", cost=4.0, retail=20.0, **kw) -> dict:
    base = {"id": pid, "name": f"Item {pid}", "category": category, "brand": "Acme", "department": "Women",
            "sku": f"SKU{pid}", "cost": cost, "retail_price": retail, "distribution_center_id": 1}
    base.update(kw)
    return base


def warehouse(spark: SparkSession, as_of=dt.date(2025, 1, 1), **tables: list[dict]) -> Warehouse:
    """A warehouse over hand-made tables; unnamed sources are empty."""
    names = ["shop_users", "shop_orders", "order_items", "products", "inventory_items", "web_events", "distribution_centers"]
    sources = {n: table(spark, n, tables.get(n, [])) for n in names}
    sources["traffic_source_map"] = spark.createDataFrame(CHANNELS, schemas.CHANNEL_MAP)
    sources["churn_thresholds"] = spark.createDataFrame([], schemas.CHURN_THRESHOLDS)
    return Warehouse(spark, "unused", as_of, sources=sources)
