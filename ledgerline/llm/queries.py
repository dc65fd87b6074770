"""Named corpus jobs: each takes the session and a source root and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe,
    fingerprints,
    html_text,
    license_scan,
    line_templates,
    mixing,
    near_duplicates,
    piece_ids,
    quality_rules,
    repeated_spans,
    sharding,
)
from ledgerline.llm.storage import read_table

WORD = r"[^\x20\x09-\x0D]+"


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document, and how it changes when half of the text is overwritten."""
    return fingerprints.compare_with_edits(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix_sources(sized_documents(read_table(spark, root, "documents")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, source and number of words of each document; a null text has none."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    return docs.select("doc_id", "source", words.cast("long").alias("size"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in the documents."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    docs = byte_bpe.decode_tokens(byte_bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text")))
    return docs.select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def training_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with equal row counts and the same mixture of sources in each shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, shards).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return repeated_spans.remove_repeated_spans(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether it passes the rules for itself and its host."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    docs = piece_ids.decode_ids(piece_ids.encode_texts(read_table(spark, root, "documents").select("doc_id", "text")))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
