"""Piece ids of whole texts as the sentencepiece library gives them, from a table of distinct words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.storage import stored, text_batches

MARK = "▁"  # the library writes a space as this character, and one in front of the text
CHUNK = re.compile(" +[^ ]*")
TABLE_WORDS = 200_000
TABLE_CHARS = 40  # longer words are rare, and would leave the table's size unbounded


def read_model(path: str | None = None) -> bytes:
    """The model file's content; the default is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def load_model(content: bytes) -> SentencePieceProcessor:
    """The library's processor, for models whose ids can be found word by word.

    Raises ``ValueError`` if a piece holds a space behind another character, or if the model rewrites texts first.
    """
    model = SentencePieceProcessor(model_proto=content)
    pieces = (model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size()))
    if any(MARK in piece for piece in pieces):
        raise ValueError("the model has pieces that reach across a space")
    if model.normalize(" ﬁ  ① ") != f"{MARK}{MARK}ﬁ{MARK}{MARK}①{MARK}":
        raise ValueError("the model normalizes texts")
    return model


def chunks(text: str) -> list[str]:
    """Cut a text in front of each run of spaces; a space is put in front of the first word, as the library does."""
    return CHUNK.findall(" " + text.replace(MARK, " ")) if text else []


def segment(model: SentencePieceProcessor, chunk: str) -> bytes:
    """Ids of one chunk as little-endian 32-bit integers."""
    # The library adds the first space itself, but not to an empty text.
    ids = model.encode(chunk[1:]) if chunk != " " else [model.piece_to_id(MARK)]
    return np.array(ids, "<i4").tobytes()


class _Words(dict):
    """Ids by chunk; a chunk outside the table is segmented where it stands."""

    def __init__(self, model: SentencePieceProcessor, table: list[tuple[str, bytes]]) -> None:
        super().__init__(table)
        self.model = model

    def __missing__(self, chunk: str) -> bytes:
        return segment(self.model, chunk)


def word_table(docs: DataFrame, content: bytes, text_col: str = "text", size: int = TABLE_WORDS) -> DataFrame:
    """The corpus's most frequent words, each segmented once: ``chunk`` and ``ids``, at most ``size`` rows.

    All words of all texts are counted. Words with equal counts are taken together or not at all, so the table
    doesn't depend on the order of rows; what it leaves out is rarer than what it holds.
    """
    words = docs.select(F.explode(F.split(text_col, " ")).alias("word")).filter(F.length("word").between(1, TABLE_CHARS))
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1"))
    # Counts in steps of an eighth of a doubling: a few hundred rows, however large the corpus.
    step = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > size:
            break
        least = row["step"]

    @F.pandas_udf(T.BinaryType())
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = SentencePieceProcessor(model_proto=content)
        for batch in batches:
            yield pd.Series([segment(model, chunk) for chunk in batch], dtype=object)

    frequent = counts.filter(step >= least) if least is not None else counts.limit(0)
    return frequent.select(F.concat(F.lit(" "), "word").alias("chunk")).filter(~F.contains("chunk", F.lit(MARK))).select(
        "chunk", ids("chunk").alias("ids")
    )


def encode_texts(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text", to: str = "ids", end: bool = True
) -> DataFrame:
    """Add the piece ids of each whole text as ``array<int>``, followed by the model's end id unless ``end`` is false.

    No piece reaches across a space, so the ids of a text are those of its words in order. The table of frequent
    words is joined to each text's words by their position; it has a bounded size and travels with the tasks. Rarer
    words are segmented in place. A null text counts as empty. A column that already has the name ``to`` is replaced;
    an empty table stays empty.
    """
    spark = docs.sparkSession
    text_batches(spark)
    content = read_model(model_path)
    finish = np.array([load_model(content).eos_id()] if end else [], "<i4").tobytes()
    table = [(row.chunk, bytes(row.ids)) for row in word_table(docs, content, text_col).toLocalIterator()]
    shared = spark.sparkContext.broadcast((content, table))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _Words(SentencePieceProcessor(model_proto=shared.value[0]), shared.value[1])
        for batch in batches:
            yield pd.Series([
                np.frombuffer(b"".join(map(words.__getitem__, chunks(text or ""))) + finish, "<i4") for text in batch
            ], dtype=object)

    return docs.withColumn(to, encode(text_col))


def decode_ids(docs: DataFrame, model_path: str | None = None, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that the library decodes from the ids. Null gives null."""
    content = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = SentencePieceProcessor(model_proto=content.value)
        for batch in batches:
            yield pd.Series([None if ids is None else model.decode(ids.tolist()) for ids in batch], dtype=object)

    return docs.withColumn(to, decode(ids_col))
