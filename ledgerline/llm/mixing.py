"""Mix sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialize

MOST_COPIES = 3
GROUP_ROWS = 20_000  # documents balanced together in one task
DRAWN = "source string, doc_id long, tie long, size long, chance double"


def flight(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move inclusion probabilities to 0 or 1 without changing expected document and word totals.

    Takes three undecided documents at a time and moves along the direction that leaves both totals as they are,
    one way or the other with the odds that keep each expectation, until one document is decided. At most two
    stay undecided.
    """
    chances = list(chances)
    open_: list[int] = []
    for i in range(len(chances)):
        if 0 < chances[i] < 1:
            open_.append(i)
        if len(open_) < 3:
            continue
        s = [sizes[k] for k in open_]
        u = [s[1] - s[2], s[2] - s[0], s[0] - s[1]] if len(set(s)) > 1 else [1, -1, 0]
        up = min((1 - chances[k]) / d if d > 0 else chances[k] / -d for k, d in zip(open_, u, strict=True) if d)
        down = min(chances[k] / d if d > 0 else (1 - chances[k]) / -d for k, d in zip(open_, u, strict=True) if d)
        step = up if rng.random() * (up + down) < down else -down
        for k, d in zip(open_, u, strict=True):
            moved = chances[k] + step * d
            chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_ = [k for k in open_ if 0 < chances[k] < 1]
    return chances


def landing(sizes: list[int], chances: list[float]) -> list[float]:
    """Decide the few documents that the flight left open, as near as possible to the words still expected."""
    open_ = [k for k, p in enumerate(chances) if 0 < p < 1]
    due = sum(chances[k] * sizes[k] for k in open_)
    count = sum(chances[k] for k in open_)
    best = min(
        product((0.0, 1.0), repeat=len(open_)),
        key=lambda c: (abs(sum(x * sizes[k] for x, k in zip(c, open_, strict=True)) - due), abs(sum(c) - count)),
    )
    chances = list(chances)
    for k, x in zip(open_, best, strict=True):
        chances[k] = x
    return chances


def _balance(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    rows = rows.sort_values(["tie", "doc_id", "size"], na_position="first")
    sizes, chances = rows["size"].tolist(), rows["chance"].tolist()
    chances = flight(sizes, chances, random.Random(seed))
    return rows.assign(chance=landing(sizes, chances) if last else chances)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """Words each source should give, by weight, without exceeding ``most`` times what it has.

    ``sizes`` has ``source`` and ``source_size``. Sources take the weights in turn, in code-point order with null
    last, and share the total by weight; what a source cannot give goes to the others by weight. Sources are
    visited by how soon they reach their limit, so one pass settles who is limited. It needs a row per source in
    one task: sources are corpora named by people, not documents. Adds ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(1))
    n = F.row_number().over(order)
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(n - 1, F.lit(len(weights))) + 1)
    ).withColumn("limit", F.col("source_size") * most)
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    shares = weighted.select(
        "*", F.row_number().over(soonest).alias("turn"),
        (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))).alias("rest"),
        (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("rest_weight"),
    )
    limited = F.col("rest") * F.col("weight") >= F.col("limit") * F.col("rest_weight")
    level = F.min_by(F.col("rest") / F.col("rest_weight"), F.when(~limited, F.col("turn"))).over(everyone)
    return shares.select(
        "source", "source_size",
        F.when(limited, F.col("limit").cast("double")).otherwise(F.col("weight") * level).alias("target"),
    )


def mix_sources(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How often a mix takes each document, so that every source comes as near to its target as single documents allow.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words). A source that should give r times its words repeats
    each document floor(r) times, and r's fraction is every document's chance of one more copy. The cube method
    turns these chances into decisions that keep the source's document and word totals: first within groups of
    some 20,000 documents (a large source has many), which leaves at most two open each, then over those left.
    Groups and random steps follow from ids, sizes and the seed alone, so reruns agree.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies``, one row per input row. Documents
    without words may be taken and add nothing. Null sources are one source. Repeated rows are decided one by one.
    Null ids are allowed. An empty table gives no rows.
    """
    sized = materialize(sized.select("doc_id", "source", "size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(totals, weights).join(totals.select(F.col("source").alias("s"), "n_docs"),
                                                   F.col("source").eqNullSafe(F.col("s"))).drop("s")
    ratio = F.when(F.col("source_size") == 0, 0).otherwise(F.least(F.col("target") / F.col("source_size"), F.lit(MOST_COPIES)))
    targets = materialize(targets.withColumn("ratio", ratio.cast("double")))
    keyed = targets.withColumnRenamed("source", "s")
    planned = (
        sized.join(keyed, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("tie", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("chance", F.col("ratio") - F.floor("ratio"))
        .withColumn("part", F.pmod("tie", F.ceil(F.col("n_docs") / GROUP_ROWS)))
    )
    columns = ["source", "doc_id", "tie", "size", "chance"]
    flown = materialize(
        planned.groupBy("source", "part")
        .applyInPandas(lambda key, rows: _balance(rows[columns], seed + int(key[1]), last=False), DRAWN)
    )
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = flown.filter(undecided).groupBy("source").applyInPandas(lambda rows: _balance(rows, seed, last=True), DRAWN)
    return flown.filter(~undecided).unionByName(landed).join(keyed, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor("ratio") + F.col("chance")).cast("long").alias("copies"),
    )
