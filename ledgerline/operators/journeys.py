"""How customers come, buy, lapse and return: spells, channel attribution, product pages and baskets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import day_diff, exact_sum, month_start, safe_divide, utc_date

DEFAULT_LIMIT_DAYS = 90  # quiet days that end a spell where a segment has no limit of its own


def customer_spells(orders: DataFrame, users_dim: DataFrame, thresholds: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Active spells of each customer: runs of orders without a gap longer than the value segment's limit.

    ``orders`` is the order fact; orders of every status count, those without a date or a known user don't.  Orders are
    summed per customer and day first, so the windows see a customer's days and not each order of a busy account.
    """
    limits = thresholds.select(F.col("segment").alias("customer_segment"), F.col("churn_days").alias("_limit"))
    users = users_dim.select("user_id", "customer_segment").join(F.broadcast(limits), "customer_segment", "left")
    users = users.withColumn("_limit", F.coalesce("_limit", F.lit(DEFAULT_LIMIT_DAYS)))
    days = orders.filter(F.col("order_date").isNotNull()).groupBy("user_id", "order_date").agg(
        F.count("*").alias("_orders"), exact_sum("order_revenue").alias("_revenue")
    ).join(users, "user_id")
    in_time = Window.partitionBy("user_id").orderBy("order_date")
    gap = day_diff(F.lag("order_date").over(in_time), "order_date")
    begins = F.col("gap_days").isNull() | (F.col("gap_days") > F.col("_limit"))
    numbered = days.withColumn("gap_days", gap).withColumn("spell_number", F.sum(begins.cast("long")).over(in_time))
    spells = numbered.groupBy("user_id", "spell_number", "customer_segment", "_limit").agg(
        F.min("order_date").alias("started_on"), F.max("order_date").alias("ended_on"), F.sum("_orders").alias("orders"),
        F.sum("_revenue").cast("double").alias("revenue"), F.min_by("gap_days", "order_date").alias("gap_days"),
    )
    followed = F.lead("spell_number").over(Window.partitionBy("user_id").orderBy("spell_number")).isNotNull()
    quiet = day_diff("ended_on", F.lit(as_of).cast("date"))
    return spells.select(
        "user_id", "spell_number", "customer_segment", "started_on", "ended_on", "orders", "revenue", "gap_days",
        F.when(followed, "won_back").when(quiet <= F.col("_limit"), "active").otherwise("lapsed").alias("outcome"),
    )


def order_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each order with the channels of its customer's first and last web session up to then.

    Sessions and orders of a customer are put in one line by time, and running figures over the sessions give each order
    its touches, so orders are never joined with all earlier sessions.  The running figures are made per month and start
    from those of the months before, which divides a busy account among tasks.  Orders without user or time have no touches.
    """
    touch = F.struct(F.col("session_start").alias("at"), "session_id", F.col("acquisition_channel").alias("channel"))
    steps = sessions.filter(F.col("user_id").isNotNull() & F.col("session_start").isNotNull()).select(
        "user_id", F.col("session_start").alias("at"), touch.alias("touch"), F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("double").alias("order_revenue"),
    )
    placed = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    bought = orders.filter(placed).select("user_id", F.col("created_at").alias("at"), "order_id", "order_revenue")
    line = steps.unionByName(bought, allowMissingColumns=True).withColumn("month", month_start(utc_date("at")))

    months = line.groupBy("user_id", "month").agg(
        F.count("touch").alias("n"), F.min("touch").alias("first"), F.max("touch").alias("last")
    )
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = months.select(
        "user_id", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.min("first").over(earlier).alias("first_before"), F.max("last").over(earlier).alias("last_before"),
    )
    # A session that starts with the order comes before it: orders sort last among equal times.
    so_far = Window.partitionBy("user_id", "month").orderBy("at", F.col("touch").isNull()).rangeBetween(Window.unboundedPreceding, 0)
    running = line.select(
        "*", F.count("touch").over(so_far).alias("n"), F.min("touch").over(so_far).alias("first"), F.max("touch").over(so_far).alias("last")
    ).filter(F.col("touch").isNull()).join(before, ["user_id", "month"])
    first, last = F.coalesce("first_before", "first"), F.coalesce("last", "last_before")
    touched = running.select(
        "order_id", "user_id", "order_revenue", (F.col("n") + F.col("n_before")).alias("touches"),
        first["at"].alias("first_touch_at"), first["channel"].alias("first_touch_channel"),
        last["at"].alias("last_touch_at"), last["channel"].alias("last_touch_channel"),
    )
    untouched = orders.filter(~placed).select("order_id", "user_id", "order_revenue", F.lit(0).cast("long").alias("touches"))
    return touched.unionByName(untouched, allowMissingColumns=True)


def product_view_conversion(events: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: views of its page, the shoppers who viewed it, and how many of them bought it afterwards.

    Takes the raw tables.  Views and purchases are folded to one row per product and shopper before they meet: whoever's
    last purchase is not before the first view has bought after viewing.
    """
    page = F.regexp_extract("uri", r"^/product/([^?]*)(\?|\z)", 1)
    viewed = events.filter(F.lower(F.trim("event_type")) == "product").groupBy(page.alias("page"), "id", "user_id").agg(
        F.min("created_at").alias("at")
    ).groupBy("page", "user_id").agg(F.count("*").alias("views"), F.min("at").alias("first_view"))
    bought = items.filter(F.col("user_id").isNotNull()).groupBy(F.col("product_id").cast("string").alias("page"), "user_id").agg(
        F.max("created_at").alias("last_purchase"), F.lit(True).alias("buyer")
    )
    shoppers = viewed.join(bought, ["page", "user_id"], "full")
    after = F.coalesce(F.col("last_purchase") >= F.col("first_view"), F.lit(False))
    counts = shoppers.groupBy("page").agg(
        F.sum("views").alias("views"), F.count_if(F.col("views").isNotNull() & F.col("user_id").isNotNull()).alias("viewers"),
        F.count_if(after).alias("viewers_who_bought"), F.count_if(F.col("buyer") & ~after).alias("other_buyers"),
    )
    numbers = ["views", "viewers", "viewers_who_bought", "other_buyers"]
    catalogue = products.select(F.col("id").alias("product_id"), F.col("id").cast("string").alias("page"))
    return catalogue.join(counts, "page", "left").select(
        "product_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        safe_divide("viewers_who_bought", "viewers").alias("conversion_rate"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and their lift: how much more often than if orders were filled by chance.

    Takes the raw order lines.  An order holds a product once, however many units or repeated rows it has.
    """
    held = items.select("order_id", "product_id").filter("order_id is not null and product_id is not null").distinct()
    orders = items.agg(F.count_distinct("order_id").alias("n")).scalar()
    sold = held.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    other = held.withColumnRenamed("product_id", "other_product_id")
    pairs = held.join(other, "order_id").filter("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count("*").alias("orders_together")
    )
    return pairs.join(sold, "product_id").join(sold.toDF("other_product_id", "other_product_orders"), "other_product_id").select(
        "product_id", "other_product_id", "orders_together", "product_orders", "other_product_orders",
        (F.col("orders_together").cast("double") * orders / (F.col("product_orders").cast("double") * F.col("other_product_orders"))).alias("lift"),
    )
