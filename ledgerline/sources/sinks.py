"""Table writers: full replace, partition overwrite, keyed upsert and run-keyed replace.

Plain Parquet has no MERGE or DELETE, and Spark refuses to overwrite a path it
is reading.  Writers that must combine a table with a batch therefore write
the new state of the affected partitions beside the table first, and then
overwrite only those partitions with ``partitionOverwriteMode=dynamic``.  If
they stop in between, the next writer finishes the replacement from there.
They assume a single writer per table; readers can see some partitions
replaced before others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import list_in_few_tasks

# Replacements under way, inside the table's folder: Spark doesn't read names that begin with an underscore.
CHANGES = "_changes"

# On a local disk, Hadoop starts a process for each permission it sets, and most of them are for checksum files beside the
# data. A table by day has thousands of files, whose Parquet pages carry checksums of their own. Other stores ignore this.
WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


class RepeatedKey(ValueError):
    """A merge batch names one key more than once."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write of a Parquet table at ``path`` has been committed; what a stopped first load leaves doesn't count."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _version_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table's versions, newest first, whether or not their write was committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return sorted((f"{path}/{name}" for name in names if name.startswith("version=")), reverse=True)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a table written by ``write_version``; None before the first one.

    A table that was written in place, without versions, is its own oldest version.
    """
    return next((folder for folder in [*_version_folders(spark, path), path] if table_exists(spark, folder)), None)


def write_version(df: DataFrame, path: str, cluster_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the table's next version, sorted on the given columns over all files, and return its folder.

    Earlier versions are never touched, so a stopped write leaves the last committed one in place.
    """
    folders = _version_folders(df.sparkSession, path)
    number = int(folders[0].rpartition("=")[2]) + 1 if folders else 1
    folder = f"{path}/version={number:08d}"
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table written by these writers.

    With a schema, partition columns come back typed by it and every column in
    its order (Spark otherwise appends partition columns at the end).
    """
    list_in_few_tasks(spark)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """A stored table's columns and types, read from one of its partitions instead of listing them all."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(root)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if "=" in name and not name.endswith("=__HIVE_DEFAULT_PARTITION__"):
            return spark.read.option("basePath", path).parquet(f"{path}/{name}").schema
    return spark.read.parquet(path).schema


def _layout(df: DataFrame, partition_by: tuple[str, ...], cluster_by: tuple[str, ...]) -> DataFrame:
    """Deal out whole partitions, in the order of their hash, and sort on partition then cluster keys within tasks.

    Every task then gets about as many partitions as it gets rows (few files
    per date), although quiet dates follow each other, and a hot date is still
    split across tasks by the cluster keys.  Sorted files give Parquet min/max
    statistics that skip row groups on the cluster keys.
    """
    keys = [*partition_by, *cluster_by]
    if not keys:
        return df
    if partition_by:
        df = df.repartitionByRange(F.xxhash64(*partition_by), *keys)
    return df.sortWithinPartitions(*keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    cluster_by: tuple[str, ...] = (),
) -> None:
    """Replace the table at ``path`` with ``df`` (optionally partitioned and clustered)."""
    writer = _layout(df, tuple(partition_by), tuple(cluster_by)).write.mode("overwrite")
    if partition_by:
        writer = writer.options(**WITHOUT_CHECKSUM_FILES).partitionBy(*partition_by)
    writer.parquet(path)


def staged(df: DataFrame, staging_root: str | None = None) -> tuple[DataFrame, str | None]:
    """Materialise ``df`` so that later writes no longer read its inputs.

    Uses ``checkpoint()`` into the session's reliable checkpoint folder;
    without one, writes a new staging table under ``staging_root`` and reads
    it back.  Returns the frame and the staging folder made (or None), which
    the caller removes once its final write is done.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True), None
    if staging_root is None:
        raise ValueError("set a checkpoint directory (spark.checkpoint.dir) or pass a staging folder")
    path = f"{staging_root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def cut_lineage(df: DataFrame, staging_root: str | None = None) -> DataFrame:
    """``staged`` without tracking the staging folder."""
    return staged(df, staging_root)[0]


def remove_staging(spark: SparkSession, path: str | None) -> None:
    """Delete a staging folder that ``staged`` made in this run (nothing else)."""
    if not path or "/_staging/" not in path:
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def overwrite_partitions(batch: DataFrame, path: str, partition_by: tuple[str, ...], cluster_by: tuple[str, ...] = ()) -> None:
    """Replace only the partitions present in ``batch``; other partitions stay as they are.

    On the first load (no table yet) this writes the whole batch.  Rerunning
    the same batch gives the same table.
    """
    if not table_exists(batch.sparkSession, path):
        write_table(batch, path, partition_by, cluster_by)
        return
    writer = (
        _layout(batch, tuple(partition_by), tuple(cluster_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WITHOUT_CHECKSUM_FILES)
        .partitionBy(*partition_by)
    )
    writer.parquet(path)


def merge_upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: list[str],
    partition_col: str,
    cluster_by: tuple[str, ...] = (),
    staging_root: str | None = None,
) -> None:
    """Keyed merge into a partitioned table: matched keys replaced, new keys inserted, none deleted.

    Affected partitions are those of the batch rows plus the *old* partitions
    of batch keys (a key may move to another date).  Each affected partition
    is rewritten as its old rows without the batch keys plus the batch rows
    that belong to it; a partition left with no rows is overwritten empty.
    A batch that holds a key more than once raises ``RepeatedKey`` before anything is written.
    """
    batch, batch_staging = staged(batch, staging_root)
    repeated = batch.groupBy(*key).count().filter("count > 1").limit(1).collect()
    if repeated:
        remove_staging(spark, batch_staging)
        raise RepeatedKey(f"{path}: the batch holds a key more than once, such as {repeated[0]}")
    if not table_exists(spark, path):
        overwrite_partitions(batch, path, (partition_col,), cluster_by)
        remove_staging(spark, batch_staging)
        return
    finish_change(spark, path, partition_col, cluster_by)
    target = read_table(spark, path, batch.schema)
    batch_keys = batch.select(*key)
    # One narrow scan of keys and dates finds the affected partitions; as literals they prune the wide read.
    old_parts = target.select(*key, partition_col).join(batch_keys, key, "left_semi").select(partition_col)
    affected = {row[0] for row in old_parts.union(batch.select(partition_col)).distinct().collect()}
    kept = in_partitions(target, partition_col, affected).join(batch_keys, key, "left_anti")
    replace_partitions(kept.unionByName(batch), path, partition_col, affected, cluster_by)
    remove_staging(spark, batch_staging)


def replace_partitions(
    rows: DataFrame, path: str, partition_col: str, values: set, cluster_by: tuple[str, ...] = ()
) -> None:
    """Replace the partitions ``values`` of a stored table by ``rows``; those without a row become empty.

    ``rows`` may read the table itself.  They are written beside it before any partition is touched, then the list of
    partitions commits the change.  A stop before that leaves the table as it was; after it, ``finish_change`` or the
    next writer completes the replacement, so no stored date is lost.
    """
    spark = rows.sparkSession
    change = f"{path}/{CHANGES}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{change}/rows")
    column = T.StructType([T.StructField(partition_col, rows.schema[partition_col].dataType)])
    spark.createDataFrame([(v,) for v in values], column).coalesce(1).write.parquet(f"{change}/partitions")
    apply_change(spark, path, change, partition_col, cluster_by)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(change)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def apply_change(spark: SparkSession, path: str, change: str, partition_col: str, cluster_by: tuple[str, ...] = ()) -> None:
    """Overwrite the table's partitions with those of one committed change, and mark it as done; may be repeated."""
    rows = spark.read.parquet(f"{change}/rows")
    written = {row[0] for row in rows.select(partition_col).distinct().collect()}
    if written:
        overwrite_partitions(rows, path, (partition_col,), cluster_by)
    for row in spark.read.parquet(f"{change}/partitions").collect():
        if row[0] not in written:
            _overwrite_partition_empty(spark, path, rows.schema, partition_col, row[0])
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(change, "_APPLIED")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done, True).close()


def finish_change(spark: SparkSession, path: str, partition_col: str, cluster_by: tuple[str, ...] = ()) -> bool:
    """Complete a replacement of partitions that stopped after its commit; returns whether there was one."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path, CHANGES)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    changes = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    open_ = [
        c for c in changes
        if fs.exists(jvm.org.apache.hadoop.fs.Path(c, "partitions/_SUCCESS")) and not fs.exists(jvm.org.apache.hadoop.fs.Path(c, "_APPLIED"))
    ]
    for change in open_:
        apply_change(spark, path, change.toString(), partition_col, cluster_by)
    return bool(open_)


def in_partitions(df: DataFrame, partition_col: str, values: set) -> DataFrame:
    """Rows of the given partitions (None is one); the literal values prune the scan to their folders."""
    column = F.col(partition_col)
    named = column.isin([v for v in values if v is not None])
    return df.filter(named | column.isNull() if None in values else named)


def _overwrite_partition_empty(spark: SparkSession, path: str, schema, partition_col: str, value) -> None:
    """Overwrite one partition directory with an empty file of the table's data columns."""
    data_cols = [f for f in schema.fields if f.name != partition_col]
    empty = spark.createDataFrame([], schema=type(schema)(data_cols))
    part_value = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={part_value}")


def replace_by_key(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """Delete-then-insert by ``key``: every old row whose key occurs in the batch is replaced by the batch.

    The result is the table's next version and is returned, so a stopped load leaves the earlier rows in place.
    Idempotent: loading the same batch twice gives the same rows.
    """
    stored = newest_version(spark, path)
    new_state = batch
    if stored:
        target = read_table(spark, stored, batch.schema)
        new_state = target.join(batch.select(key).distinct(), key, "left_anti").unionByName(batch)
    return read_table(spark, write_version(new_state, path), batch.schema)
