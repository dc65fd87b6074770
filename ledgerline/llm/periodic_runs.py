"""Find stretches of a text that repeat the same words over and over, and keep one round of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hashing import mix64
from ledgerline.llm.storage import text_batches

MIN_WORDS = 24
MIN_ROUNDS = 3
# A run of 24 words and 3 rounds overlaps itself, one period later, in at least 16 words.
SEED = 16
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
    T.StructField("text", T.StringType()),
])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two arrays have in common from their start on."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        unlike = np.flatnonzero(a[at : min(n, at + step)] != b[at : min(n, at + step)])
        if len(unlike):
            return at + int(unlike[0])
        at, step = at + step, step * 2
    return n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run among words given as numbers, by start and period.

    A run has 24 words and 3 rounds at least, and neither neighbour continues it. Seeds are word sequences that occur
    again: of 16 words for periods up to 16, then of 32 up to 32, and so on. A seed at least as long as the period
    recurs first after exactly one period, so each occurrence is paired with the next one only, and the pairs stay
    fewer than the words. Each pair is extended along its lag, unless an earlier extension covers it.
    """
    n, runs = len(words), []
    grams, width, below = mix64(words.astype(np.uint64) + np.uint64(1)), 1, 0
    while n >= max(MIN_WORDS, MIN_ROUNDS * (below + 1)):
        while width <= below or width < SEED:
            grams = mix64(grams[:-width] * np.uint64(3) + grams[width:])
            width *= 2
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(again):
            break  # nor do longer sequences recur
        lags = np.zeros(len(grams) + 1, np.int64)
        lags[order[again]] = order[again + 1] - order[again]
        lags[(lags <= below) | (lags > width)] = 0
        covered: dict[int, int] = {}
        for at in np.flatnonzero((lags > 0) & (lags != np.roll(lags, 1))).tolist():
            lag = int(lags[at])
            if at < covered.get(lag, 0):
                continue
            start = at - _common(words[:at][::-1], words[: at + lag][::-1])
            end = at + _common(words[at:], words[at + lag :])
            covered[lag] = end
            if end - start + lag >= max(MIN_WORDS, MIN_ROUNDS * lag):
                runs.append((start, end - start + lag, lag))
        below = width
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs, and the text with one round of each run, its words joined by one space."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    left = [words[i] for i in np.flatnonzero(kept)] if runs else words
    return len(words), runs, b" ".join(left).decode()


@F.pandas_udf(FOUND)
def _collapsed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([collapse(text) for text in batch], columns=FOUND.names)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and drop all their rounds but the first.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and
    ``period``, counted in words) and the remaining ``text``. Words end at ASCII white space. A null or blank text has
    no words and no runs, and an empty text is left. Repeated rows are treated alike; an empty table gives no rows.
    """
    text_batches(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), _collapsed(F.col(text_col)).alias("found")).select("doc_id", "found.*")
