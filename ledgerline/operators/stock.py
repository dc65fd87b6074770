"""Stock on hand over time, from the arrivals and sales of single units."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import clean_string, exact_sum, money, month_start, utc_date

FIRST_MONTH = dt.date(2021, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)


def monthly_stock_position(inventory: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Units received, sold and on hand, and their cost, per distribution centre, category and month.

    Every unit is one movement in the month it arrives and one in the month it is sold.  Movements are summed per month,
    and their running balance is the stock, so a unit is never joined with the months it lies in store.  Movements before
    ``first`` make the opening balance.  A unit sold before it arrived (a fault of the source) is sold in that month and
    never on hand.  Months without movement repeat the balance.  Units without an arrival time don't count.
    """
    units = inventory.filter(F.col("created_at").isNotNull()).select(
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        clean_string("product_category").alias("product_category"),
        month_start(utc_date("created_at")).alias("_in"),
        month_start(utc_date("sold_at")).alias("_out"),
        money(F.coalesce(F.col("cost"), F.lit(0))).alias("_cost"),
    )

    def movement(month, received, sold, sign):
        return F.struct(
            month.alias("month"), F.lit(received).alias("received"), F.lit(sold).alias("sold"),
            F.lit(sign).alias("units"), (F.col("_cost") * sign).alias("cost"),
        )

    moves = F.array_compact(F.array(
        movement(F.col("_in"), 1, 0, 1),
        F.when(F.col("_out").isNotNull(), movement(F.greatest("_in", "_out"), 0, 0, -1)),
        F.when(F.col("_out").isNotNull(), movement(F.col("_out"), 0, 1, 0)),
    ))
    group = ["distribution_center_id", "product_category"]
    opening = F.add_months(F.lit(first), -1)
    moved = (
        units.select(*group, F.inline(moves)).withColumn("month", F.greatest("month", opening)).filter(F.col("month") <= F.lit(last))
        .groupBy(*group, "month")
        .agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"), F.sum("units").alias("units"), exact_sum("cost").alias("cost"))
    )
    # Empty months are added as rows of zeros: one for each group and month, whatever the number of units.
    months = F.explode(F.sequence(opening, F.lit(last), F.expr("interval 1 month"))).alias("month")
    zeros = units.select(*group).distinct().select(
        *group, months, *[F.lit(0).cast("long").alias(c) for c in ("received", "sold", "units")], money(F.lit(0)).alias("cost")
    )
    monthly = moved.unionByName(zeros).groupBy(*group, "month").agg(*[F.sum(c).alias(c) for c in ("received", "sold", "units", "cost")])
    so_far = Window.partitionBy(*group).orderBy("month")
    return monthly.select(
        *group, "month", F.col("received").alias("units_received"), F.col("sold").alias("units_sold"),
        F.sum("units").over(so_far).alias("units_on_hand"), F.sum("cost").over(so_far).cast("double").alias("stock_cost"),
    ).filter(F.col("month") >= F.lit(first))
