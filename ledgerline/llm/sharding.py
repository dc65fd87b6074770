"""Cut a corpus into shards of equal row counts that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialize

SLICE_ROWS = 50_000  # rows ranked in one task


def _with_rank(rows: DataFrame, share: Column, order: list[Column], name: str, group: list[str], total: str) -> DataFrame:
    """Add the 0-based rank of each row within its group as ``name``.

    ``share`` grows with ``order`` and spreads the group's rows evenly over 0 to 1. Rows are ranked within slices
    of it, and each slice starts where the counts of those before it end, so no task holds a whole group.
    """
    slices = F.ceil(F.col(total) / SLICE_ROWS)
    rows = rows.withColumn("slice", F.least(F.floor(share * slices), slices - 1))
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "slice").agg(F.count("*").alias("n")).select(
        *[F.col(c).alias(f"start_{c}") for c in (*group, "slice")], F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    same = F.lit(True)
    for c in (*group, "slice"):
        same = same & F.col(c).eqNullSafe(F.col(f"start_{c}"))
    place = F.row_number().over(Window.partitionBy(*group, "slice").orderBy(*order)) - 1
    return rows.withColumn(name, place).join(starts, same).withColumn(name, F.col(name) + F.col("start")).drop(
        "slice", "start", *[f"start_{c}" for c in (*group, "slice")]
    )


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Deal rows into shards by proportional stratified interleaving.

    Every source is shuffled by a seeded hash of the id, and a row's rank divided by the source's size places it
    between 0 and 1. Sorted by that place, all sources run side by side, so each equal cut of the order holds the
    same share of every source. Each source starts at an offset of its own within its first step, so sources of one
    or two rows spread over all shards instead of meeting in the middle. Shard counts differ by one row at most.

    Returns all columns of ``docs`` (whatever their names) in a struct ``row``, with ``shard`` and ``slot``, the
    gapless position in the shard. Pass only what the shards' readers need: rows are sorted twice. Null sources
    are one source; repeated rows and null ids keep their own places; an empty table gives no rows.
    """
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), key.alias("key"))
    rows = rows.withColumn("tie", F.xxhash64("row"))
    sizes = rows.groupBy("source").agg(F.count("*").alias("n_source")).withColumnRenamed("source", "s")
    rows = rows.join(sizes, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    uniform = (F.shiftrightunsigned("key", 11)) / F.lit(float(1 << 53))
    ranked = materialize(_with_rank(rows, uniform, [F.shiftrightunsigned("key", 11), F.col("key"), F.col("tie")], "rank", ["source"], "n_source"))
    offset = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed), F.lit("offset")), 11) / F.lit(float(1 << 53))
    place = (F.col("rank") + offset) / F.col("n_source")
    ranked = ranked.withColumn("place", place).withColumn("all", F.lit(0)).withColumn("n_all", F.lit(ranked.count()))
    order = [F.col("place"), F.col("source"), F.col("rank")]
    dealt = _with_rank(ranked, F.col("place"), order, "position", ["all"], "n_all")
    shard = F.floor(F.col("position") * shards / F.col("n_all"))
    first = F.ceil(F.col("shard") * F.col("n_all") / shards)
    return dealt.withColumn("shard", shard.cast("int")).select("row", "shard", (F.col("position") - first).cast("long").alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards`` to one folder per shard, whose files follow each other in slot order."""
    ordered = dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
