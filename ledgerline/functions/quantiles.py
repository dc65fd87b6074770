"""Exact interpolated percentiles without buffering every value in one task.

Spark's exact ``percentile`` keeps all values of a group in one aggregation
buffer.  ``exact_percentile`` finds the two order statistics it needs by
selection instead, in three small jobs whose results are single rows:

1. One aggregation gives the count, the extremes and a ``percentile_approx``
   bracket (bounded, mergeable sketch; rank error at most ``n / accuracy``)
   taken at ``p -/+ 3 / accuracy``.
2. One aggregation counts the values below and up to the bracket.  A bracket
   that does not enclose the wanted ranks widens to the extremes, so the
   answer stays exact in every case.
3. Values inside the bracket (about ``6n / accuracy`` of them, fewer distinct)
   are grouped by value and ranked with a running count; the two order
   statistics come back as one row.

Interpolation follows Spark's ``percentile``: position ``p * (n - 1)``
between the neighbouring order statistics.  Only scalars reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(df: DataFrame, col: str, p: float, accuracy: int = 10_000) -> float | None:
    """The exact percentile ``p`` of ``col`` (nulls ignored), linearly interpolated."""
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    qs = [max(p - 3.0 / accuracy, 0.0), min(p + 3.0 / accuracy, 1.0)]
    s = x.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"),
        F.percentile_approx("x", qs, accuracy).alias("b"),
    ).first()
    n = s["n"]
    if not n:
        return None
    pos = (n - 1) * p
    k_lo, k_hi = math.floor(pos), math.ceil(pos)
    lo, hi = s["b"][0], s["b"][1]
    c = x.agg(
        F.count_if(F.col("x") < F.lit(lo)).alias("below"), F.count_if(F.col("x") <= F.lit(hi)).alias("upto")
    ).first()
    below = c["below"]
    if below > k_lo:
        lo, below = s["mn"], 0
    if c["upto"] <= k_hi:
        hi = s["mx"]
    inside = x.filter((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi))).groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    running = inside.withColumn(
        "upto", F.sum("c").over(Window.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)) + F.lit(below)
    )
    v = running.agg(
        F.min(F.when(F.col("upto") > k_lo, F.col("x"))).alias("v_lo"),
        F.min(F.when(F.col("upto") > k_hi, F.col("x"))).alias("v_hi"),
    ).first()
    return float(v["v_lo"] + (pos - k_lo) * (v["v_hi"] - v["v_lo"]))
