"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.hashing import mix64, shingle_hashes
from ledgerline.llm.storage import materialize, text_batches

WIDTH = 5  # words in a shingle
PERCENT = 75  # least Jaccard similarity of a link, in percent
BANDS = 40  # with 5 rows each, a pair at 75 % similarity shares no band once in 50,000 times
ROWS = 5
PRINT_BITS = 2048  # one bit of each of as many coordinates estimates a similarity before texts are fetched
PRINT_AGREE = 1728  # a pair at 75 % similarity agrees in 1,792 bits, with a standard deviation of 15
SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
])


def circulant_minhash(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates from two permutations of the 32-bit universe.

    The first scatters the shingles. Coordinate k takes the minimum of the second permutation after the
    scattered set has been shifted circularly by k, so no further hash functions are needed.
    """
    scattered = (mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(scattered), 256):
        x = scattered[start : start + 256, None] + shifts
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            x ^= x >> np.uint32(shift)
            x *= np.uint32(factor)
        x ^= x >> np.uint32(16)
        np.minimum(lowest, x.min(axis=0), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> list[int]:
    """One signed 64-bit key per band of the signature; the band's number is part of the key."""
    signature = circulant_minhash(shingles, bands * rows).reshape(bands, rows)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), seed=k) - (1 << 63) for k, row in enumerate(signature)]


@F.pandas_udf(SKETCH)
def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            shingles = shingle_hashes(text, WIDTH)
            some = len(shingles) > 0
            rows.append((
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()) if some else None,
                band_keys(shingles, BANDS, ROWS) if some else None,
            ))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bit_print(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        signatures = (circulant_minhash(shingle_hashes(text, WIDTH), PRINT_BITS) for text in batch)
        yield pd.Series([np.packbits(x & np.uint32(1)).view(np.int64).tolist() for x in signatures], dtype=object)


@F.pandas_udf(T.BooleanType())
def _similar(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    shingles = lru_cache(maxsize=256)(lambda text: shingle_hashes(text, WIDTH))
    for left, right in pairs:
        out = []
        for a, b in zip(left, right, strict=True):
            x, y = shingles(a), shingles(b)
            low, high = sorted((len(x), len(y)))
            shared = 0
            if 100 * low >= PERCENT * high:
                shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= PERCENT * (low + high - shared))
        yield pd.Series(out, dtype=bool)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

    Documents with equal sets are one class from the start, so copies never meet each other in a join. Classes
    that share a band are candidates. Each is first compared with two leaders of its band; then only pairs that
    are still in different groups are compared, which leaves little to do in a group of many near copies. Every
    link is confirmed on the full shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and
    ``kept`` (whether the row has that id). A text that is null or has no words is linked with nothing. Repeated
    rows share a group, and rows with one id are one document. An empty table gives no rows. Further columns of
    ``docs`` are not looked at.
    """
    text_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), _sketch("text").alias("s"))
        .select("doc_id", "text_key", "s.*")
    )
    classes = materialize(
        sketches.filter("set_key is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("low_id"), F.any_value("bands").alias("bands"))
        .select("set_key", "first.*", "low_id", "bands")  # a null id comes first in the struct, but is no smallest id
    ).withColumn("node", F.monotonically_increasing_id())  # stable: it numbers rows that are stored
    groups = classes.select("node", "set_key", "low_id").join(_class_roots(docs, classes), "node")
    lowest = groups.groupBy("root").agg(F.min("low_id").alias("component_id"))
    groups = groups.join(lowest, "root").select("set_key", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _class_roots(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Root of every class; two classes share one when a chain of confirmed links joins them."""
    banded = classes.select("node", F.posexplode("bands").alias("k", "band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    crowded = materialize(banded.join(leaders, "band"))

    wanted = crowded.select("node").distinct().join(classes, "node")
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    members = materialize(
        wanted.join(keyed, wanted.doc_id.eqNullSafe(keyed.id) & (wanted.text_key == keyed.key))
        .dropDuplicates(["node"]).select("node", "bands", "text", _bit_print("text").alias("bits"))
    )
    led = crowded.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    found = materialize(_confirmed(led, members))

    roots = _rooted(classes.select("node"), "node", connected_components(found))
    placed = crowded.select("band", "k", "node").join(roots, "node")
    split = placed.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x < y").select("band")
    placed = materialize(placed.join(split, "band").join(members.select("node", "bands", "bits"), "node"))
    a, b = placed.alias("a"), placed.alias("b")
    agree = PRINT_BITS - sum(
        F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(PRINT_BITS // 64)
    )
    met_before = F.arrays_overlap(F.slice("a.bands", 1, F.col("a.k")), F.slice("b.bands", 1, F.col("b.k")))
    rest = a.join(
        b, (F.col("a.band") == F.col("b.band")) & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.root") != F.col("b.root")) & (agree >= PRINT_AGREE) & ~met_before,
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    late = _confirmed(rest, members)
    for end in ("a", "b"):  # the first links are followed already, so only groups are left to join
        late = late.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end)
    joined = connected_components(late.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return _rooted(roots.withColumnRenamed("root", "first_root"), "first_root", joined).select("node", "root")


def _rooted(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Add ``root``, the root of the node in ``column``; a node without links is its own."""
    linked = roots.select(F.col("node").alias("linked"), "root")
    return rows.join(linked, F.col(column) == F.col("linked"), "left").withColumn("root", F.coalesce("root", column)).drop("linked")


def _confirmed(pairs: DataFrame, members: DataFrame) -> DataFrame:
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    left = members.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = members.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").filter(_similar("text_a", "text_b")).select("a", "b")
