"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hashing import mix64, word_hashes
from ledgerline.llm.storage import materialize, text_batches

BITS = 128
WORDS = T.ArrayType(T.LongType())


def simhash(text: str | None) -> list[int]:
    """The text's 128-bit SimHash as two signed 64-bit integers; a text without words has zeros.

    Terms are pairs of neighbouring words (a single word is its own term). A term weighs 1 plus the binary
    logarithm of its count, and votes with that weight on each bit of its hash. Weights are whole sixteenths,
    so the sums are exact and equal texts agree on any machine.
    """
    words = word_hashes(text)
    terms = words if len(words) < 2 else mix64(words[:-1] * np.uint64(3) + words[1:])
    terms, counts = np.unique(terms, return_counts=True)
    weights = np.round(16 * (1 + np.log2(counts)))
    votes = np.zeros(BITS)
    for start in range(0, len(terms), 4096):
        part = terms[start : start + 4096]
        bits = np.unpackbits(np.stack([mix64(part), mix64(part ^ np.uint64(0xA0761D6478BD642F))], 1).view(np.uint8), axis=1)
        votes += weights[start : start + 4096] @ bits
    return np.packbits(2 * votes > weights.sum()).view(np.int64).tolist()


@F.pandas_udf(WORDS)
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column form of ``simhash``; a null text counts as empty."""
    for batch in texts:
        yield pd.Series([simhash(text) for text in batch], dtype=object)


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that agree: 1 for equal texts, about a half for unrelated ones."""
    return 1 - distance(a, b) / F.lit(BITS)


def as_text(print_: Column) -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(print_[i]), 16, "0") for i in range(2)]))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of a query fingerprint and a stored one that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; repeated ones count once, so copies add nothing to the join. A
    fingerprint is cut into ``blocks`` (more than ``radius``, a divisor of 128 up to 64 bits each). Differing bits
    spoil at most ``radius`` blocks, so the others agree: one table for each choice of them holds those blocks in
    front, as its join key. A pair is reported by the first table in which it meets. Null fingerprints match nothing.

    Returns ``query``, ``fingerprint`` and ``distance``; an exact match has distance 0.
    """
    width = BITS // blocks
    if blocks <= radius or BITS % blocks or 64 % width:
        raise ValueError("blocks must exceed the radius and cut both halves of a fingerprint evenly")
    tables = list(combinations(range(blocks), blocks - radius))

    def block(p: Column, i: int) -> Column:
        shifted = F.shiftrightunsigned(p[i * width // 64], 64 - width - i * width % 64)
        return shifted if width == 64 else shifted.bitwiseAND(F.lit((1 << width) - 1))

    def permuted(df: DataFrame, name: str) -> DataFrame:
        p = F.col("fingerprint")
        keys = F.array(*[F.struct(F.lit(t).alias("table"), F.array(*[block(p, i) for i in kept]).alias("front"))
                         for t, kept in enumerate(tables)])
        return (
            df.select("fingerprint").filter("fingerprint is not null").distinct()
            .select(p.alias(name), F.inline(keys))
        )

    q, f = F.col("query"), F.col("fingerprint")
    earlier = F.lit(len(tables))
    for t, kept in reversed(list(enumerate(tables))):
        same = [block(q, i) == block(f, i) for i in kept]
        agrees = same[0]
        for x in same[1:]:
            agrees = agrees & x
        earlier = F.when(agrees, t).otherwise(earlier)
    left, right = permuted(queries, "query").alias("l"), permuted(prints, "fingerprint").alias("r")
    met = (F.col("l.table") == F.col("r.table")) & (F.col("l.front") == F.col("r.front"))
    return left.join(right, met & (distance(q, f) <= radius) & (F.col("l.table") == earlier)).select(
        "query", "fingerprint", distance(q, f).alias("distance")
    )


def with_following_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pair every document with the next one in descending id order; the first follows the last.

    Ids are cut into ranges of about equal size, one for each shuffle partition, and each range also receives the
    first document of the range below, so no task sorts the whole table. Returns ``doc_id``, ``text`` and
    ``next_text``. Ids are integers; null ids come last, null texts are empty, and rows with one id follow each
    other by text. An empty table gives no rows, and a sole document follows itself.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5])).first()[0]
    cuts = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts or [0]))])
    sliced = docs.withColumn("slice", F.size(F.filter(cuts, lambda x: x < F.col("doc_id"))))
    tops = [tuple(r) for r in sliced.groupBy("slice").agg(F.max("doc_id")).orderBy("slice").collect()]
    lends = [(own, top, tops[(i + 1) % len(tops)][0]) for i, (own, top) in enumerate(tops)]
    heads = docs.sparkSession.createDataFrame(lends, "slice int, top long, receiver int")
    borrowed = (
        sliced.join(F.broadcast(heads), "slice").filter(F.col("doc_id").eqNullSafe(F.col("top")))
        .groupBy(F.col("receiver").alias("slice")).agg(F.max(F.struct("doc_id", "text")).alias("row"))
        .select("slice", F.lit(True).alias("extra"), "row.*")
    )
    order = "partition by slice order by extra, doc_id desc nulls last, text desc"
    return (
        sliced.select("slice", F.lit(False).alias("extra"), "doc_id", "text").unionByName(borrowed)
        .withColumn("next_text", F.expr(f"lead(text) over ({order})"))
        .filter("not extra").select("doc_id", "text", "next_text")
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 3) -> DataFrame:
    """Fingerprint every text, and the same text with its last half overwritten by the start of the next document.

    The edit shows how a fingerprint degrades: ``near_edited`` is its likeness to the edited text's fingerprint,
    ``near_next`` its likeness to the next document's. ``similar`` counts the documents whose fingerprints differ
    in at most ``radius`` bits, the document itself included. Returns one row per input row with ``doc_id``,
    ``n_chars``, ``edited_sha256`` and both fingerprints; for odd rows see ``with_following_text``.
    """
    text_batches(docs.sparkSession)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    own, changed = F.col("fingerprint"), F.col("edited_fingerprint")
    prints = materialize(
        with_following_text(docs, id_col, text_col).withColumn("edited", edited)
        .select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                F.sha2("edited", 256).alias("edited_sha256"), fingerprint("text").alias("fingerprint"),
                fingerprint("edited").alias("edited_fingerprint"), fingerprint("next_text").alias("next_fingerprint"))
    )
    counts = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    similar = (
        within_radius(prints, prints, radius).join(counts, "fingerprint")
        .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("similar"))
    )
    return prints.join(similar, "fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"),
        as_text(changed).alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next_fingerprint")).alias("near_next"), "similar",
    )
