"""Silver layer: cleaned and enriched rows, one output row per input row.

Nothing here aggregates.  Lookups are joined on expressions Catalyst can plan
as equi-joins; the tiny channel map is broadcast by the planner from its size
statistics, the large stock-unit table is joined by sort-merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import as_date
from ledgerline.functions import (
    clean_string,
    month_start,
    safe_divide,
    trim_whitespace,
    utc_date,
    whole_units_between,
)


def channel_lookup(channel_map: DataFrame) -> DataFrame:
    """One row per lower-cased raw source: its channel and paid flag.

    Keys are unique as delivered; grouping guards against two spellings that
    differ only in case, which would otherwise duplicate joined rows.
    """
    return channel_map.groupBy(F.lower("raw_traffic_source").alias("_channel_key")).agg(
        F.min_by("normalized_channel", "raw_traffic_source").alias("_channel"),
        F.min_by("is_paid", "raw_traffic_source").alias("_is_paid"),
    )


def map_channel(df: DataFrame, source_col: str, channel_map: DataFrame) -> DataFrame:
    """Add ``acquisition_channel`` and ``_is_paid`` from a case-insensitive, untrimmed lookup.

    A missing or null source gives channel ``unknown`` and a null ``_is_paid``.
    """
    lookup = channel_lookup(channel_map)
    joined = df.join(lookup, F.lower(df[source_col]) == lookup["_channel_key"], "left")
    return joined.withColumn("acquisition_channel", F.coalesce(F.col("_channel"), F.lit("unknown"))).drop(
        "_channel_key", "_channel"
    )


def age_band(age) -> "F.Column":
    """Generation band of an age; a null age falls in the oldest band."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a < 25, "gen_z").when(a < 40, "millennial").when(a < 55, "gen_x").otherwise("boomer_plus")
    )


def clean_users(users: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Cleaned user profiles with acquisition channel, age band and registration month."""
    src = users.withColumnRenamed("id", "user_id") if "id" in users.columns else users
    mapped = map_channel(src, "traffic_source", channel_map)
    return mapped.select(
        "user_id",
        clean_string("first_name").alias("first_name"),
        clean_string("last_name").alias("last_name"),
        clean_string("email").alias("email"),
        "age",
        clean_string("gender").alias("gender"),
        clean_string("state").alias("state"),
        clean_string("city").alias("city"),
        clean_string("country").alias("country"),
        "postal_code",
        "latitude",
        "longitude",
        F.col("traffic_source").alias("raw_traffic_source"),
        "created_at",
        "acquisition_channel",
        F.coalesce(F.col("_is_paid"), F.lit(False)).alias("is_paid_acquisition"),
        age_band("age").alias("age_band"),
        month_start(utc_date("created_at")).alias("cohort_month"),
    )


def normalise_status(c: str) -> "F.Column":
    """Status text trimmed of white space and lower-cased."""
    return F.lower(trim_whitespace(c))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with normalised status, completion and refund flags, fulfilment hours and month."""
    status = normalise_status("status")
    out = orders.select(
        "order_id",
        "user_id",
        "num_of_item",
        "created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        utc_date("created_at").alias("created_date"),
        status.alias("status"),
    )
    return out.withColumns(
        {
            "is_completed": F.coalesce(F.col("status") == "complete", F.lit(False)),
            "is_refunded": F.coalesce(F.col("status").isin("returned", "cancelled"), F.lit(False)),
            "hours_to_ship": whole_units_between("created_at", "shipped_at", 3600),
            "hours_to_deliver": whole_units_between("shipped_at", "delivered_at", 3600),
            "order_month": month_start("created_date"),
        }
    )


def enrich_order_items(items: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Order lines with raw product attributes, unit cost, gross margin and return flag.

    Unit cost is the stock unit's cost when known, else the catalogue cost.
    Product text is taken as delivered (original case).
    """
    lines = items.withColumnRenamed("id", "order_item_id") if "id" in items.columns else items
    prod = products.select(
        F.col("id").alias("_product_id"),
        F.col("name").alias("product_name"),
        "category",
        "brand",
        "department",
        "retail_price",
        F.col("cost").alias("_product_cost"),
    )
    inv = inventory.select(F.col("id").alias("_inventory_id"), F.col("cost").alias("_unit_cost"))
    joined = lines.join(prod, lines["product_id"] == prod["_product_id"], "left").join(
        inv, lines["inventory_item_id"] == inv["_inventory_id"], "left"
    )
    unit_cost = F.coalesce(F.col("_unit_cost"), F.col("_product_cost"))
    margin = F.col("sale_price") - F.col("unit_cost")
    return joined.select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        normalise_status("status").alias("status"),
        "sale_price",
        "created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        utc_date("created_at").alias("created_date"),
        "product_name",
        "category",
        "brand",
        "department",
        "retail_price",
        unit_cost.alias("unit_cost"),
    ).withColumns(
        {
            "gross_margin": margin,
            "gross_margin_pct": safe_divide(margin, "sale_price"),
            "is_returned": F.col("returned_at").isNotNull(),
        }
    )


def clean_products(products: DataFrame, centers: DataFrame) -> DataFrame:
    """Cleaned catalogue with distribution-centre name and list-price margin."""
    dc = centers.select(F.col("id").alias("_dc_id"), F.col("name").alias("distribution_center_name"))
    joined = products.join(dc, products["distribution_center_id"] == dc["_dc_id"], "left")
    margin = F.col("retail_price") - F.col("cost")
    return joined.select(
        F.col("id").alias("product_id"),
        clean_string("name").alias("product_name"),
        clean_string("category").alias("category"),
        clean_string("brand").alias("brand"),
        clean_string("department").alias("department"),
        "sku",
        "cost",
        "retail_price",
        "distribution_center_id",
        "distribution_center_name",
        margin.alias("standard_margin"),
        safe_divide(margin, "retail_price").alias("standard_margin_pct"),
    )


def clean_events(events: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Cleaned clickstream with event type, acquisition channel and rank within the session.

    Repeated deliveries are kept; ties on sequence number are broken by time
    and id so every row of a session gets a distinct rank.
    """
    src = events.withColumnRenamed("id", "event_id") if "id" in events.columns else events
    mapped = map_channel(src, "traffic_source", channel_map)
    rank_window = Window.partitionBy("session_id").orderBy("sequence_number", "created_at", "event_id")
    return mapped.select(
        "event_id",
        "user_id",
        "session_id",
        "sequence_number",
        clean_string("event_type").alias("event_type"),
        "browser",
        F.col("traffic_source").alias("raw_traffic_source"),
        "acquisition_channel",
        "ip_address",
        "city",
        "state",
        "postal_code",
        "uri",
        "created_at",
        utc_date("created_at").alias("event_date"),
    ).withColumn("session_event_rank", F.row_number().over(rank_window).cast("long"))


def inventory_aging(inventory: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Stock units with cleaned product text, a sold flag and days held as of ``as_of``."""
    created = utc_date("created_at")
    end = F.coalesce(utc_date("sold_at"), F.lit(as_date(as_of)))
    return inventory.select(
        F.col("id").alias("inventory_item_id"),
        "product_id",
        clean_string("product_category").alias("product_category"),
        clean_string("product_name").alias("product_name"),
        clean_string("product_brand").alias("product_brand"),
        clean_string("product_department").alias("product_department"),
        "product_sku",
        "product_retail_price",
        "product_distribution_center_id",
        "cost",
        "created_at",
        "sold_at",
        created.alias("created_date"),
        F.col("sold_at").isNotNull().alias("is_sold"),
        F.when(F.col("created_at").isNull(), F.lit(None)).otherwise(F.datediff(end, created)).cast("long").alias(
            "days_in_inventory"
        ),
    )
