"""Scans of the raw sources and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def source_path(root: str, name: str) -> str:
    """Location of one source table under a source root (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw source with its declared schema.

    The explicit schema skips inference, and the scan stays lazy so Catalyst
    can prune its columns and push filters into the Parquet reader.
    """
    return spark.read.schema(schemas.SOURCES[name]).parquet(source_path(root, name))


def _same_fields(actual, declared) -> bool:
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    return a == d


def load_seed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Load a table (Parquet, or CSV with a header) and insist on its declared schema.

    Only the file footer (or header line) is read to compare the schema, so the
    check costs no scan of the data.
    """
    if path.endswith(".csv"):
        df = spark.read.csv(path, header=True, schema=schema, enforceSchema=False, mode="FAILFAST")
        return df
    found = spark.read.parquet(path).schema
    if not _same_fields(found, schema):
        raise SchemaMismatch(f"{path}: expected {schema.simpleString()}, found {found.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def load_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw source after checking that its files hold exactly the declared columns and types."""
    return load_seed(spark, source_path(root, name), schemas.SOURCES[name])


def load_seeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both lookups of a source root: the channel map and the churn thresholds."""
    channel_map = load_seed(spark, source_path(root, "traffic_source_map"), schemas.CHANNEL_MAP)
    thresholds = load_seed(spark, source_path(root, "churn_thresholds"), schemas.CHURN_THRESHOLDS)
    return channel_map, thresholds


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their names without storing them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
