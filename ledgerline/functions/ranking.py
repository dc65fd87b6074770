"""Exact competition rank over a whole table without a single-partition window.

``rank() over (order by v desc)`` with no partition sorts every row in one
task.  Here rows are first placed in buckets by a monotone, data-independent
function of the value (64 buckets per doubling of magnitude, so at most a few
thousand buckets for any money range).  The rank of a row is the number of
rows in higher buckets plus its rank inside its own bucket:

- bucket counts are one grouped aggregation (combined map-side);
- the counts above each bucket come from a running sum over the buckets,
  whose number is bounded by the value range, not by the row count, so that
  small frame is broadcast to the rows;
- the rank inside a bucket is a window partitioned by bucket.

Equal values always share a bucket, so ties keep one rank and the next rank
skips, exactly as ``rank()`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 64


def magnitude_bucket(v: Column) -> Column:
    """A monotone non-decreasing bucket number of a value (negative values get negative buckets)."""
    x = v.cast("double")
    up = F.floor(F.log2(F.lit(1.0) + x) * BUCKETS_PER_DOUBLING)
    down = -F.floor(F.log2(F.lit(1.0) - x) * BUCKETS_PER_DOUBLING) - 1
    return F.when(x >= 0, up).otherwise(down).cast("long")


def rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = competition rank of ``value`` in descending order over all rows (nulls last)."""
    b = F.coalesce(magnitude_bucket(F.col(value)), F.lit(-(1 << 62)))
    with_b = df.withColumn("_bucket", b)
    counts = with_b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    above = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_above"),
    )
    inner = F.rank().over(Window.partitionBy("_bucket").orderBy(F.col(value).desc_nulls_last()))
    ranked = with_b.join(F.broadcast(above), "_bucket").withColumn(out, (F.col("_above") + inner).cast("long"))
    return ranked.drop("_bucket", "_above")
