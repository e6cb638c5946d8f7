"""Structured Streaming over the registry change feed.

The feed lands as Parquet files in a folder; ``read_feed`` turns the folder
into a stream (optionally a few files per micro-batch). Redelivered copies
are dropped by their delivery id, whose state is kept for the life of the query,
so messages may arrive in any order and at any delay.

Every query keeps its progress in a checkpoint folder and writes to a sink
that is idempotent per micro-batch:

* ``ingest_deliveries`` appends published changes with the file sink, whose
  metadata log commits each batch exactly once; a restarted query replays an
  unfinished batch and readers never see its partial files;
* ``running_counts`` rewrites the complete counts as a new committed version
  of a stored table on every batch;
* ``upsert_stream`` merges each batch into a ``RegistryStore`` or a ``HistoryStore``; both
  merges are idempotent, so a replayed batch changes nothing;
* ``windowed_changes`` counts changes per hour of change time in append mode:
  a window is written once the watermark has passed its end, and messages
  later than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from building_analytics.functions.parsing import decade
from building_analytics.operators.changes import published_changes
from building_analytics.plans.history_store import HistoryStore
from building_analytics.plans.registry_store import RegistryStore
from building_analytics.schema import DELIVERY_SCHEMA
from building_analytics.sources import tables


def read_feed(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change-feed files in ``folder`` (and files added later) as a stream."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Messages with redelivered copies removed, however late a message arrives.

    The query's state holds every delivery id seen, about a dozen bytes each, so no message is
    taken for late and dropped. Long-running streams should keep it in the
    RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
    """
    return feed.dropDuplicates(["delivery_id"])


def _start(writer, checkpoint: str, interval: str | None, path: str | None = None) -> StreamingQuery:
    """Start with a checkpoint; without ``interval`` process what is available, then stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start(path) if path else writer.start()


def ingest_deliveries(
    feed: DataFrame,
    sink: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean and publish every upsert message, appending it once to the Parquet table at ``sink``."""
    published = published_changes(distinct_messages(feed))
    writer = published.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, interval, sink)


def running_counts(
    feed: DataFrame,
    by: str,
    table_root: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Running count of published changes per ``by`` (``region`` or ``decade``).

    Every micro-batch replaces the stored counts table at ``table_root`` with
    the complete current counts (see ``sources.tables.replace_table``).
    """
    published = published_changes(distinct_messages(feed))
    if by == "decade":
        published = published.withColumn("decade", decade(F.col("maintenance_year").cast("int")))
    counts = published.groupBy(by).agg(F.count(F.lit(1)).alias("changes"))

    def store(batch: DataFrame, batch_id: int) -> None:
        tables.replace_table(batch, table_root, order_by=by)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store)
    return _start(writer, checkpoint, interval)


def upsert_stream(
    feed: DataFrame,
    store: RegistryStore | HistoryStore,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge the feed into ``store`` batch by batch, late messages included."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    writer = feed.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, interval)


def windowed_changes(
    feed: DataFrame,
    sink: str,
    checkpoint: str,
    window: str = "1 hour",
    delay: str = "6 hours",
    interval: str | None = None,
) -> StreamingQuery:
    """Changes per ``window`` of change time; the watermark closes windows and drops late messages."""
    timed = feed.withColumn("_changed", F.col("changed_at").cast("timestamp")).withWatermark("_changed", delay)
    distinct = timed.dropDuplicatesWithinWatermark(["delivery_id"])
    counts = distinct.groupBy(F.window("_changed", window).alias("w")).agg(F.count(F.lit(1)).alias("changes"))
    out = counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "changes",
    )
    writer = out.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, interval, sink)
