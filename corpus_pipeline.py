"""From raw documents to token ids: the corpus pipeline as a list of stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; its rows are written as Parquet and read again as the
next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, line_templates, mixing, near_duplicates, quality_rules
from ledgerline.llm.queries import sized_documents
from ledgerline.llm.storage import materialize, read_table, shared_folder


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``decided_row``, a hash of the whole row: rows that share an id, or have none, are decided one by one."""
    nulls = [F.col(f"`{name}`").isNull() for name in docs.columns]  # the hash skips null values
    return docs.withColumn("decided_row", F.xxhash64(F.struct("*"), *nulls))


def _once(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """Join decisions to their rows, each different row once.

    ``decided`` has ``decided_row`` and ``decided_rows``, how many equal rows there are. Only repeated rows are grouped.
    """
    decided, keyed = materialize(decided), _keyed(docs)
    repeated = keyed.join(decided.filter("decided_rows > 1"), "decided_row").dropDuplicates(["decided_row"])
    return keyed.join(decided.filter("decided_rows = 1"), "decided_row").unionByName(repeated)


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source mostly does. Repeated rows share their verdict."""
    keyed = _keyed(docs)
    kept = quality_rules.judge_documents(keyed, id_col="decided_row").filter("kept")
    return keyed.join(kept.select(F.col("doc_id").alias("decided_row")).distinct(), "decided_row", "left_semi").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove recurring lines; every document stays, with what is left of its text."""
    others = tuple(name for name in docs.columns if name != "text")
    edited = line_templates.drop_recurring_lines(docs, carry=others).select("carried.*", "text")
    return edited.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id. Of repeated rows one stays."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "decided_row")
    keyed = _keyed(docs).select(key.alias("decided_key"), "text")
    kept = near_duplicates.near_duplicate_groups(keyed, id_col="decided_key").filter("kept")
    decided = kept.groupBy(F.col("doc_id.decided_row").alias("decided_row")).agg(F.count("*").alias("decided_rows"))
    return _once(docs, decided).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights: a document appears as often as the mix takes it, repeated rows together."""
    keyed = _keyed(docs).select(F.col("decided_row").alias("doc_id"), "source", "text")
    taken = mixing.mix_sources(sized_documents(keyed)).filter("size > 0").groupBy(F.col("doc_id").alias("decided_row")).agg(
        F.count("*").alias("decided_rows"), F.sum("copies").cast("int").alias("decided_copies")
    )
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("decided_copies")))
    return _once(docs, taken.filter("decided_copies > 0")).select(*docs.columns, repeated.alias("decided_copy")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode each text as token ids, checked by decoding them to the same bytes."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "source", "text"))
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return byte_bpe.decode_tokens(encoded).select(
        "doc_id", "source", F.floor(F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens", exact.alias("exact")
    )


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate removal", near_duplicate),
    ("source mix", mix),
    ("token ids", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the source root's documents; what each stage keeps stays in the shared checkpoint folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
