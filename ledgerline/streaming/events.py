"""Continuous clickstream ingestion and session aggregation with Structured Streaming.

``start_events_bronze`` appends every delivered event to a day-partitioned
Parquet table through the file sink: its commit log and the query checkpoint
make a restarted query continue after the last committed micro-batch, so no
row is lost or written twice.  No watermark is set: late rows are kept.

``start_session_aggregates`` keeps the session aggregates of the batch fact in
Spark's state store (``update`` mode, no watermark, so late events still
update their session).  Each micro-batch's updated sessions are written to a
change table under a folder named by the batch id, replacing that folder on a
replay; the current sessions are the latest change per session key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.functions import clean_string, utc_date
from ledgerline.operators import clean, marts
from ledgerline.sources import bronze

SESSION_KEY = "session_sk"


def read_event_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clickstream landing folder (Parquet files) as an append-only stream."""
    reader = spark.readStream.schema(schemas.SOURCES["web_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_events_bronze(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending raw events (``id`` as ``event_id``, UTC ``event_date``) to a partitioned table."""
    events = bronze.events_bronze_columns(read_event_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        events.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("event_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_path)


def read_events_bronze(spark: SparkSession, output_path: str) -> DataFrame:
    """The streamed bronze events as committed (the sink's log hides partial batches)."""
    return spark.read.parquet(output_path)


def _write_changes(changes_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_session_aggregates(
    spark: SparkSession,
    landing_dir: str,
    channel_map: DataFrame,
    changes_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining per-session aggregates from the event stream.

    The per-session work is the batch fact's own ``session_aggregates``; the
    event rank window of the cleaned events is not needed for it and is
    left out, since windows over a stream are not supported.
    """
    raw = read_event_stream(spark, landing_dir, max_files_per_trigger)
    events = clean.map_channel(raw.withColumnRenamed("id", "event_id"), "traffic_source", channel_map).select(
        "event_id",
        "user_id",
        "session_id",
        "sequence_number",
        clean_string("event_type").alias("event_type"),
        "browser",
        "acquisition_channel",
        "city",
        "state",
        "created_at",
        utc_date("created_at").alias("event_date"),
    )
    sessions = marts.session_aggregates(events)
    writer = (
        sessions.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_write_changes(changes_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest aggregate of every session from the change table."""
    changes = spark.read.parquet(changes_path)
    payload = [c for c in marts.SESSION_COLUMNS if c != SESSION_KEY]
    latest = changes.groupBy(SESSION_KEY).agg(F.max_by(F.struct(*payload), "batch_id").alias("_r"))
    return latest.select(SESSION_KEY, "_r.*").select(*marts.SESSION_COLUMNS)
