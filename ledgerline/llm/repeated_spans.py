"""Remove passages that repeat across documents, found as repeated runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hashing import word_hashes
from ledgerline.llm.storage import stored, text_batches

TOKEN = re.compile(r"[^ \t-\r]+[ \t-\r]*")  # a word with the white space behind it
SENTENCE_END = re.compile(r"[.!?][\"')\]]*[ \t-\r]|\n")
CUT_EVERY = 8  # words between two cuts inside a sentence, on average
MIN_WORDS = 25  # a run is long enough to repeat only by copying; half a passage of 50 words, so that one cut anywhere has a run
SPANS = T.ArrayType(T.StructType([
    T.StructField("span", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
]))


def _cut(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text, their hashes, the number of words up to the end of each part, and whether a line ends there."""
    tokens, words = TOKEN.findall(text), word_hashes(text)
    ends = np.fromiter((SENTENCE_END.search(t) is not None for t in tokens), bool, len(tokens)) | (words % np.uint64(CUT_EVERY) == 0)
    ends[-1:] = True
    stops = np.flatnonzero(ends) + 1
    lines = np.fromiter(("\n" in tokens[i - 1] or i == len(tokens) for i in stops.tolist()), bool, len(stops))
    return tokens, words, stops, lines


def sentences(text: str) -> list[str]:
    """Cut a text into sentences and parts of sentences that join to the same text.

    A sentence ends after closing punctuation or with its line. Inside it, cuts follow words chosen by their hash, so a
    passage is cut at the same words wherever it stands, even where it starts in the middle of a sentence.
    """
    tokens, _, stops, _ = _cut(text)
    if not tokens:
        return [text] if text else []
    tokens[0] = text[: len(text) - len("".join(tokens))] + tokens[0]
    return ["".join(tokens[a:b]) for a, b in pairwise([0, *stops.tolist()])]


def spans(text: str | None) -> list[tuple[int, int, int]]:
    """Hash, first and last part of the shortest run of 25 words or more that starts at each part, or ends with a line.

    The runs that end with a line cover a passage up to its last word where it closes a paragraph. Case and white space
    don't count.
    """
    _, words, stops, lines = _cut(text or "")
    starts = np.concatenate([[0], stops[:-1]])[: len(stops)]
    at = np.arange(len(stops))
    last = np.searchsorted(stops, starts + MIN_WORDS)
    first = np.searchsorted(starts, stops - MIN_WORDS, side="right") - 1
    ahead, back = last < len(stops), lines & (first >= 0)
    runs = {*zip(at[ahead].tolist(), last[ahead].tolist(), strict=True), *zip(first[back].tolist(), at[back].tolist(), strict=True)}
    return [(xxhash.xxh3_64_intdigest(words[starts[i] : stops[j]].tobytes()) - (1 << 63), i, j) for i, j in sorted(runs)]


@F.pandas_udf(SPANS)
def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([spans(text) for text in batch], dtype=object)


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
def _without(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, removals in rows:
        out = []
        for text, ranges in zip(texts, removals, strict=True):
            if ranges is None or text is None:
                out.append((text, 0))
                continue
            gone = {i for r in ranges for i in range(r["first"], r["last"] + 1)}
            kept = sentences(text)
            gone = {i for i in gone if i < len(kept)}
            out.append(("".join(s for i, s in enumerate(kept) if i not in gone), len(gone)))
        yield pd.DataFrame(out, columns=["text", "n_removed"])


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove all sentences and parts of sentences that lie in a repeated run of them, except where the run occurs first.

    A passage may start and end inside a sentence; a few words at its borders can stay. The first place of a run is
    the one with the smallest document id, then the earliest sentence. Runs are counted before
    they are joined back, so a passage found everywhere is one row on that side of the join. Returns one row per
    input row: ``doc_id``, the remaining ``text`` (empty for a later copy of a whole document), ``n_removed``
    parts and ``first_docs``, the sorted ids of the documents that keep the removed passages. Null texts stay
    null; repeated rows are one document; an empty table gives no rows. Further columns are not looked at.
    """
    text_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(docs.select("doc_id", F.inline(_spans("text"))))  # read twice, hashed once
    # Stored, so that a passage found everywhere doesn't tie the join to the partitions of the count.
    repeated = stored(
        found.groupBy("span").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("origin"))
        .filter("n > 1").select("span", "origin")
    )
    later = ~(F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("first") == F.col("origin.first")))
    removals = (
        found.join(repeated, "span").filter(later).groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set(F.struct("first", "last")).alias("ranges"),
             F.array_sort(F.collect_set("origin.doc_id")).alias("first_docs"))
    )
    # The removals grow with the corpus, so they are merged with it at every size rather than broadcast while small.
    return (
        docs.join(removals.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select("doc_id", _without("text", "ranges").alias("out"),
                F.coalesce("first_docs", F.array().cast("array<long>")).alias("first_docs"))
        .select("doc_id", "out.*", "first_docs")
    )
