"""Gold star schema: calendar, dimensions and facts.

Every dimension and fact aggregates its detail rows *before* joining them to
the entity rows (one row per key on both sides), so the joins never multiply
rows and the aggregations combine map-side, which keeps hot keys (a reseller
account, a best-selling product) from concentrating in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.config import as_date
from ledgerline.operators.history import version_at
from ledgerline.functions import (
    exact_avg,
    exact_sum,
    money,
    month_start,
    surrogate_key,
    utc_date,
    whole_units_between,
)


def dim_date(spark: SparkSession, start: dt.date = config.DATE_SPINE_START, end: dt.date = config.DATE_SPINE_END) -> DataFrame:
    """One row per calendar day in ``[start, end)`` with calendar attributes (Sunday is day 1)."""
    n_days = (end - start).days
    d = F.col("date_day")
    days = spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    dow = F.dayofweek(d)
    return days.select(
        surrogate_key(d).alias("date_id"),
        d,
        dow.cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        F.month(d).cast("long").alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).cast("long").alias("quarter_of_year"),
        F.year(d).cast("long").alias("year_number"),
        F.trunc(d, "month").alias("month_start"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.trunc(d, "year").alias("year_start"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_weekday"),
    )


def dim_distribution_centers(centers: DataFrame) -> DataFrame:
    """Distribution-centre dimension over bronze centres, with a hashed surrogate key."""
    return centers.select(
        surrogate_key("distribution_center_id").alias("distribution_center_sk"),
        "distribution_center_id",
        "distribution_center_name",
        "latitude",
        "longitude",
        "_loaded_at",
        "_run_id",
    )


def _segment(revenue) -> F.Column:
    return (
        F.when(revenue >= F.lit(config.HIGH_VALUE_REVENUE), "high_value")
        .when(revenue >= F.lit(config.STANDARD_REVENUE), "standard")
        .otherwise("low_value")
    )


def user_order_stats(orders: DataFrame) -> DataFrame:
    """Per user, over orders of every status: counts and first/last order times."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("is_completed")).alias("completed_orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def user_revenue_stats(items: DataFrame) -> DataFrame:
    """Per user, over lines whose own status is complete: exact revenue, margin and mean price."""
    return (
        items.filter(F.col("status") == "complete")
        .groupBy("user_id")
        .agg(
            exact_sum("sale_price").alias("_revenue"),
            exact_sum("gross_margin").alias("_margin"),
            exact_avg("sale_price").alias("_avg_price"),
        )
    )


def dim_users(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.date | dt.datetime = config.DEFAULT_AS_OF,
    min_orders_for_subscriber: int = config.MIN_ORDERS_FOR_SUBSCRIBER,
    churn_inactivity_days: int = config.CHURN_INACTIVITY_DAYS,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Current user dimension with lifetime figures, subscriber flag, status and value segment.

    ``users`` are current profiles (cleaned users or the open snapshot versions),
    ``orders`` cleaned orders and ``items`` enriched order lines.  The columns ``also`` of the profiles come last.
    """
    o = user_order_stats(orders)
    r = user_revenue_stats(items)
    joined = users.join(o, "user_id", "left").join(r, "user_id", "left")
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    days = F.coalesce(F.datediff(F.lit(as_date(as_of)), utc_date("last_order_at")), F.lit(9999)).cast("long")
    revenue = F.coalesce(F.col("_revenue"), money(F.lit(0)))
    status = (
        F.when(F.col("days_since_last_order") <= churn_inactivity_days, "active")
        .when(F.col("total_orders") == 0, "never_ordered")
        .otherwise("churned")
    )
    return (
        joined.select(
            surrogate_key("user_id").alias("user_sk"),
            "user_id",
            "email",
            "first_name",
            "last_name",
            "city",
            "state",
            "country",
            "acquisition_channel",
            "age_band",
            "cohort_month",
            F.col("created_at").alias("registered_at"),
            total_orders.alias("total_orders"),
            F.coalesce(F.col("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"),
            "first_order_at",
            "last_order_at",
            month_start(utc_date("first_order_at")).alias("first_order_month"),
            month_start(utc_date("last_order_at")).alias("last_order_month"),
            days.alias("days_since_last_order"),
            revenue.cast("double").alias("lifetime_revenue"),
            F.coalesce(F.col("_margin"), money(F.lit(0))).cast("double").alias("lifetime_gross_margin"),
            F.coalesce(F.col("_avg_price"), F.lit(0.0)).alias("avg_order_item_price"),
            (total_orders >= min_orders_for_subscriber).alias("is_subscriber"),
            _segment(revenue).alias("customer_segment"),
            *also,
        )
        .withColumn("subscriber_status", status)
        .select(
            "user_sk", "user_id", "email", "first_name", "last_name", "city", "state", "country",
            "acquisition_channel", "age_band", "cohort_month", "registered_at", "total_orders",
            "completed_orders", "first_order_at", "last_order_at", "first_order_month", "last_order_month",
            "days_since_last_order", "lifetime_revenue", "lifetime_gross_margin", "avg_order_item_price",
            "is_subscriber", "subscriber_status", "customer_segment", *also,
        )
    )


def dim_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Current product dimension with sales, margin and return figures over lines of every status."""
    stats = items.groupBy(F.col("product_id").alias("_pid")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_units_sold"),
        exact_sum("sale_price").alias("_revenue"),
        exact_avg("sale_price").alias("avg_sale_price"),
        exact_sum("gross_margin").alias("_margin"),
        F.avg("gross_margin_pct").alias("avg_gross_margin_pct"),
        F.count_if(F.col("is_returned")).alias("total_returns"),
    )
    joined = products.join(stats, products["product_id"] == stats["_pid"], "left")
    zero = F.lit(0)
    units = F.coalesce(F.col("total_units_sold"), zero).cast("long")
    returns = F.coalesce(F.col("total_returns"), zero).cast("long")
    return joined.select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        "product_name",
        "category",
        "brand",
        "department",
        "sku",
        "cost",
        "retail_price",
        "standard_margin",
        "standard_margin_pct",
        "distribution_center_id",
        "distribution_center_name",
        F.coalesce(F.col("total_orders"), zero).cast("long").alias("total_orders"),
        units.alias("total_units_sold"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("avg_sale_price"), F.lit(0.0)).alias("avg_sale_price"),
        F.coalesce(F.col("_margin").cast("double"), F.lit(0.0)).alias("total_gross_margin"),
        F.coalesce(F.col("avg_gross_margin_pct"), F.lit(0.0)).alias("avg_gross_margin_pct"),
        returns.alias("total_returns"),
        F.when(units == 0, F.lit(0.0)).otherwise(returns / units).alias("return_rate"),
    )


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order, over lines of every status: exact revenue and margin, line and return counts."""
    return items.groupBy(F.col("order_id").alias("_oid")).agg(
        exact_sum("sale_price").alias("_revenue"),
        exact_sum("gross_margin").alias("_margin"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("is_returned")).alias("_returned"),
    )


def user_context(users_dim: DataFrame, *cols: str) -> DataFrame:
    """The dimension columns facts carry, keyed by ``_uid``."""
    return users_dim.select(F.col("user_id").alias("_uid"), *cols)


def fct_orders(orders: DataFrame, items: DataFrame, users_dim: DataFrame) -> DataFrame:
    """One row per order with its lines rolled up and the buyer's subscription context."""
    totals = order_line_totals(items)
    ctx = user_context(users_dim, "user_sk", "is_subscriber", "customer_segment", "cohort_month")
    joined = orders.join(totals, orders["order_id"] == totals["_oid"], "left").join(
        ctx, orders["user_id"] == ctx["_uid"], "left"
    )
    return joined.select(
        surrogate_key("order_id").alias("order_sk"),
        "order_id",
        "user_id",
        "user_sk",
        "status",
        "is_completed",
        "is_refunded",
        "created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        F.col("created_date").alias("order_date"),
        "order_month",
        "num_of_item",
        "hours_to_ship",
        "hours_to_deliver",
        F.coalesce(F.col("_revenue"), money(F.lit(0))).cast("double").alias("order_revenue"),
        F.coalesce(F.col("_margin"), money(F.lit(0))).cast("double").alias("order_gross_margin"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("num_line_items"),
        F.coalesce(F.col("_returned"), F.lit(0)).cast("long").alias("num_returned_items"),
        "is_subscriber",
        "customer_segment",
        "cohort_month",
        F.col("order_month").alias("billing_month"),
    )


ORDER_ITEM_FACT_LINE_COLUMNS = (
    "order_item_id", "order_id", "user_id", "product_id", "product_name", "category", "brand",
    "department", "status", "is_returned", "sale_price", "retail_price", "unit_cost", "gross_margin",
    "gross_margin_pct", "created_at", "created_date",
)


def dedupe_latest(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """The newest row per key by ``order_cols`` (descending, nulls lose), as an aggregation.

    Of rows that tie, the same one is taken in every run: the one whose values hash highest.
    ``max_by`` over a struct combines partially before the shuffle, so a key
    delivered many times costs no more than one row per map task.
    """
    payload = [c for c in df.columns if c not in keys]
    newest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order_cols, F.xxhash64(*payload))).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def fct_order_items(items: DataFrame, users_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """One row per order line (its newest version) with user and product keys."""
    lines = dedupe_latest(
        items.select(*ORDER_ITEM_FACT_LINE_COLUMNS), ["order_item_id"], ["created_date", "created_at"]
    )
    ctx = user_context(users_dim, "user_sk", "customer_segment", "cohort_month")
    prod = products_dim.select(F.col("product_id").alias("_pid"), "product_sk")
    joined = lines.join(ctx, lines["user_id"] == ctx["_uid"], "left").join(
        prod, lines["product_id"] == prod["_pid"], "left"
    )
    return joined.select(
        surrogate_key("order_item_id").alias("order_item_sk"),
        "order_item_id",
        "order_id",
        "user_id",
        "user_sk",
        "product_id",
        "product_sk",
        "product_name",
        "category",
        "brand",
        "department",
        "status",
        "is_returned",
        "sale_price",
        "retail_price",
        "unit_cost",
        "gross_margin",
        "gross_margin_pct",
        "created_at",
        F.col("created_date").alias("order_date"),
        "customer_segment",
        "cohort_month",
    )


def lines_at_purchase(lines: DataFrame, product_history: DataFrame) -> DataFrame:
    """Order lines with the category and list price that their product had when the line was bought.

    ``lines`` is the line fact.  A line stays, with nulls, if the catalogue had no such product then or its time is unknown.
    """
    said = {"category": "category_at_purchase", "retail_price": "list_price_at_purchase", "valid_from": "version_from"}
    sold = lines.select("order_item_id", "product_id", "created_at", "sale_price")
    return version_at(sold, product_history, "product_id", "created_at", said)


SESSION_COLUMNS = (
    "session_sk", "session_id", "user_id", "session_start", "session_end", "session_date",
    "session_duration_sec", "num_events", "acquisition_channel", "browser", "city", "state",
    "product_views", "cart_adds", "purchases", "cancels", "converted",
)


def _first_non_null(c: str) -> F.Column:
    order = F.struct("sequence_number", "created_at", "event_id")
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def session_aggregates(events: DataFrame) -> DataFrame:
    """One row per (session, user) of cleaned events: bounds, duration, funnel counts, conversion.

    Guests (null user) form their own group.  Every delivered row counts.
    Attributes take the first non-null value in sequence order.
    """
    et = F.col("event_type")
    agg = events.groupBy("session_id", "user_id").agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.min("event_date").alias("session_date"),
        F.count(F.lit(1)).alias("num_events"),
        _first_non_null("acquisition_channel"),
        _first_non_null("browser"),
        _first_non_null("city"),
        _first_non_null("state"),
        F.count_if(et == "product").alias("product_views"),
        F.count_if(et == "cart").alias("cart_adds"),
        F.count_if(et == "purchase").alias("purchases"),
        F.count_if(et == "cancel").alias("cancels"),
    )
    return agg.select(
        surrogate_key("session_id", "user_id").alias("session_sk"),
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        "session_date",
        whole_units_between("session_start", "session_end", 1).alias("session_duration_sec"),
        "num_events",
        "acquisition_channel",
        "browser",
        "city",
        "state",
        "product_views",
        "cart_adds",
        "purchases",
        "cancels",
        (F.col("purchases") > 0).alias("converted"),
    )


def fct_user_sessions(events: DataFrame, users_dim: DataFrame) -> DataFrame:
    """Session fact: session aggregates with the user's dimension context (null for guests).

    The clickstream is read once.  Guest sessions (null user) match no user; their join key is a hash of the session,
    so they spread over all tasks instead of meeting in one.
    """
    sessions = session_aggregates(events)
    ctx = user_context(users_dim, "user_sk", "customer_segment", "is_subscriber", "cohort_month")
    key = F.coalesce(sessions["user_id"], F.xxhash64(sessions["session_id"]))
    return sessions.join(ctx, (key == ctx["_uid"]) & sessions["user_id"].isNotNull(), "left").select(
        "session_sk", "session_id", "user_id", "user_sk", "session_start", "session_end",
        "session_date", "session_duration_sec", "num_events", "acquisition_channel", "browser",
        "city", "state", "product_views", "cart_adds", "purchases", "cancels", "converted",
        "customer_segment", "is_subscriber", "cohort_month",
    )
