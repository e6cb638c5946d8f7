"""Streaming ingest of registry CSV files as they arrive.

The input is a stream with one row per arriving file (``file_id``,
``encoding``, ``content``): either the ``binaryFile`` source over a landing
folder or a stream of delivered-file records. Each file is parsed with the
same declared all-text schema and header binding as the batch reader, then
cleaned and published. The Parquet file sink and the checkpoint make every
file's rows appear exactly once, also when the query is stopped and started
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from building_analytics.operators.cleaning import clean, publish
from building_analytics.schema import SOURCE_FILE_SCHEMA
from building_analytics.sources.csv_files import scan_registry_files

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_file_records(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of delivered-file records stored as Parquet files in ``folder``."""
    reader = spark.readStream.schema(SOURCE_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_landing_folder(
    spark: SparkSession, folder: str, encoding: str = "UTF-16", glob: str = "*.csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw CSV files landing in ``folder``, one row per file, keyed by path."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)
    return files.select(F.col("path").alias("file_name"), F.lit(encoding).alias("encoding"), "content")


def published_file_rows(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Published registry rows of every file, with the file's ``key`` in front."""
    raw = scan_registry_files(files, keep=[key])
    return publish(clean(raw, keep=[key]), keep=[key])


def ingest_files(
    files: DataFrame,
    sink: str,
    checkpoint: str,
    key: str = "file_id",
    interval: str | None = None,
) -> StreamingQuery:
    """Append the published rows of every arriving file to the Parquet table at ``sink``."""
    writer = (
        published_file_rows(files, key)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start(sink)
