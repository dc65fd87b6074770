"""Byte-level BPE encoding of whole texts, and decoding back to the same bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.storage import text_batches

# The vocabulary's split pattern: each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always begins a match, so a text may be cut in front of it.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 100_000


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces that encode to the same ids as the whole.

    A piece has at least ``size`` characters and ends at the next safe boundary; without one, the rest is a piece.
    """
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; the default is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoder without special tokens, so that text which looks like one is ordinary text."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})



def encode_texts(docs: DataFrame, rank_path: str | None = None, text_col: str = "text", to: str = "tokens") -> DataFrame:
    """Add the ids of each whole text as one binary value of little-endian unsigned 32-bit integers.

    The rank file (under a megabyte) is read once by the caller and travels with the tasks. A null text counts as
    empty and gives no ids. A column that already has the name ``to`` is replaced; an empty table stays empty.
    """
    text_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoding(ranks.value)
        for batch in texts:
            yield pd.Series([
                b"".join(np.array(coder.encode_ordinary(piece), "<u4").tobytes() for piece in pieces(text or ""))
                for text in batch
            ], dtype=object)

    return docs.withColumn(to, F.pandas_udf(encode, T.BinaryType())(text_col))


def decode_tokens(docs: DataFrame, rank_path: str | None = None, tokens_col: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add the raw bytes that the ids stand for; they need not be valid UTF-8. Null gives null."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def decode(tokens: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoding(ranks.value)
        for batch in tokens:
            yield pd.Series([
                None if x is None else coder.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in batch
            ], dtype=object)

    return docs.withColumn(to, F.pandas_udf(decode, T.BinaryType())(tokens_col))
