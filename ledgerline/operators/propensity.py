"""Learn from past customers what the next 90 days will bring, and score customers with the stored model."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum, money, utc_date

HORIZON_DAYS = 90
PAST_DATES = 2  # earlier scoring dates, one horizon apart, whose outcomes are known
FEATURES = ("pace", "recent", "idle")
CENT_FRACTION = 0.005  # amounts closer than half a cent are equal


def purchase_history(purchases: DataFrame, as_of: list[dt.datetime]) -> DataFrame:
    """What was known of each buyer at each date, and what the next 90 days brought.

    ``purchases`` has ``user_id``, ``at`` and ``amount``.  One row per date and user with a purchase before it:
    ``purchases``, ``last_at``, ``spent_before`` and ``spent_after`` (amounts of the 90 days on either side) and
    ``bought_after``.  Each purchase is read once for all dates, and summed before the shuffle.
    """
    date, horizon = F.col("as_of"), F.make_interval(days=F.lit(HORIZON_DAYS))
    known = purchases.filter(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    dated = known.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in as_of]))).filter(F.col("at") < date + horizon)
    before, amount = F.col("at") < date, money("amount")
    zero = money(F.lit(0))
    return dated.groupBy("as_of", "user_id").agg(
        F.count_if(before).alias("purchases"), F.min("at").alias("first_at"), F.max(F.when(before, F.col("at"))).alias("last_at"),
        F.coalesce(exact_sum(F.when(before & (F.col("at") >= date - horizon), amount)), zero).alias("spent_before"),
        F.coalesce(exact_sum(F.when(~before, amount)), zero).alias("spent_after"),
        F.count_if(~before).alias("bought_after"),
    ).filter("purchases > 0")


def with_features(history: DataFrame) -> DataFrame:
    """Add the model's inputs, in steps: pace of buying since the first purchase, recent spending, and whether there was none."""
    days = F.datediff(utc_date("as_of"), utc_date("first_at")) + HORIZON_DAYS
    pace = F.log2(F.lit(360.0) * F.col("purchases") / days)
    return history.withColumns({
        "pace": F.greatest(F.lit(-4.0), F.least(F.lit(8.0), F.round(pace * 8) / 8)),
        "recent": F.least(F.lit(16.0), F.floor(F.log2(F.col("spent_before").cast("double") + 1)).cast("double")),
        "idle": (F.col("spent_before") == 0).cast("double"),
    })


def learn(purchases: DataFrame, as_of: dt.datetime, outcome: Column, path: str) -> None:
    """Fit how likely ``outcome`` is, from earlier dates whose 90 days ended by ``as_of``, and store the model at ``path``.

    ``outcome`` is a condition on the columns of ``purchase_history``.  Customers with the same inputs are counted
    together, so the fit sees some thousand weighted rows whatever the number of customers, in the same order each time.
    One made-up customer of either outcome keeps the chances off 0 and 1 and lets an empty history give a model.
    """
    dates = [as_of - dt.timedelta(days=HORIZON_DAYS * k) for k in range(1, PAST_DATES + 1)]
    past = with_features(purchase_history(purchases.filter(F.col("at") < F.lit(as_of)), dates))
    cells = past.groupBy(*FEATURES, outcome.cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    made_up = purchases.sparkSession.createDataFrame([(0.0, 0.0, 0.0, y, 1.0) for y in (0.0, 1.0)], cells.schema)
    rows = cells.unionByName(made_up).coalesce(1).sortWithinPartitions(*FEATURES, "label", "weight")
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-9).fit(inputs).save(path)


def score(purchases: DataFrame, as_of: dt.datetime, path: str, name: str) -> DataFrame:
    """``purchase_history`` at ``as_of`` with the stored model's chance as column ``name``; nothing is learned."""
    model = LogisticRegressionModel.load(path)
    terms = [F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES, strict=True)]
    logit = reduce(Column.__add__, terms, F.lit(float(model.intercept)))
    return with_features(purchase_history(purchases, [as_of])).withColumn(name, 1 / (1 + F.exp(-logit)))



def order_purchases(orders: DataFrame) -> DataFrame:
    """Raw orders as purchases that all weigh the same."""
    return orders.select("user_id", F.col("created_at").alias("at"), F.lit(1).alias("amount"))


def line_purchases(items: DataFrame) -> DataFrame:
    """Raw order lines as purchases worth their price; repeated lines count each time."""
    return items.select("user_id", F.col("created_at").alias("at"), F.col("sale_price").alias("amount"))


def churned() -> Column:
    """No purchase within the 90 days."""
    return F.col("bought_after") == 0


def upsold() -> Column:
    """More spent in the 90 days after the date than in those before it."""
    return F.col("spent_after") - F.col("spent_before") >= money(F.lit(CENT_FRACTION))


def churn_scores(orders: DataFrame, as_of: dt.datetime, path: str) -> DataFrame:
    """Every customer's chance to stop buying, by the stored model, beside what happened."""
    idle = F.datediff(utc_date(F.lit(as_of)), utc_date("last_at")).cast("long")
    return score(order_purchases(orders), as_of, path, "churn_probability").select(
        "user_id", F.col("purchases").alias("total_orders"), idle.alias("days_since_last_order"), churned().alias("churned"), "churn_probability"
    )


def upsell_scores(items: DataFrame, as_of: dt.datetime, path: str) -> DataFrame:
    """Every customer's chance to spend more than before, by the stored model, beside what happened."""
    return score(line_purchases(items), as_of, path, "upsell_probability").select(
        "user_id", F.col("spent_before").cast("double").alias("spent_before"), F.col("spent_after").cast("double").alias("spent_after"),
        upsold().alias("upsold"), "upsell_probability",
    )
