"""Streaming jobs over a feed folder equal their batch counterparts; the watermark drops late changes."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from building_analytics.operators import changes, reports
from building_analytics.plans import jobs
from building_analytics.schema import DELIVERY_SCHEMA
from building_analytics.sources import tables
from building_analytics.streaming import feed as stream


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def land(spark, d, root, slices=3):
    """Write the feed to a landing folder in delivery order, a few files."""
    f = jobs.house_deliveries(spark, d)
    ordered = f.withColumn("_slice", F.ntile(slices).over(Window.orderBy("delivered_at", "delivery_id")))
    for i in range(1, slices + 1):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(f"{root}/landing")
    return f


def test_ingest_equals_batch_publish(spark, sf01):
    root = tables.work_path(spark, "test_stream_ingest")
    batch = land(spark, sf01, root)
    q = stream.ingest_deliveries(stream.read_feed(spark, f"{root}/landing", max_files_per_trigger=1), f"{root}/out", f"{root}/cp")
    q.awaitTermination()
    want = changes.published_changes(changes.dedup_deliveries(batch))
    assert rows(spark.read.parquet(f"{root}/out")) == rows(want)


def test_running_region_counts(spark, sf01):
    root = tables.work_path(spark, "test_stream_counts")
    batch = land(spark, sf01, root)
    q = stream.running_counts(stream.read_feed(spark, f"{root}/landing", max_files_per_trigger=1), "region", f"{root}/t", f"{root}/cp")
    q.awaitTermination()
    want = reports.count_by(changes.published_changes(changes.dedup_deliveries(batch)), "region", name="changes")
    assert rows(tables.read_table(spark, f"{root}/t")) == rows(want)


def test_messages_far_out_of_order_are_kept(spark, odd):
    """Files in table order hold messages many days behind the newest one already seen."""
    root = tables.work_path(spark, "test_stream_disorder")
    feed = jobs.house_deliveries(spark, odd).withColumn("_row", F.monotonically_increasing_id())
    total = feed.count()
    for i in range(3):
        part = feed.filter((F.col("_row") * 3 / total).cast("int") == i).drop("_row")
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    landed = lambda: stream.read_feed(spark, f"{root}/landing", max_files_per_trigger=1)
    stream.ingest_deliveries(landed(), f"{root}/out", f"{root}/cp").awaitTermination()
    want = changes.published_changes(changes.dedup_deliveries(jobs.house_deliveries(spark, odd)))
    assert rows(spark.read.parquet(f"{root}/out")) == rows(want)
    stream.running_counts(landed(), "region", f"{root}/counts", f"{root}/cp2").awaitTermination()
    assert rows(tables.read_table(spark, f"{root}/counts")) == rows(reports.count_by(want, "region", name="changes"))


def test_watermark_drops_late_changes(spark):
    root = tables.work_path(spark, "test_stream_windows")
    base = dt.datetime(2026, 1, 1)

    def msg(did, changed_h, delivered_h):
        return (did, str(did), "upsert", base + dt.timedelta(hours=changed_h), base + dt.timedelta(hours=delivered_h)) + (None,) * 11

    # Made-up feed: two batches; the second carries a change 3 days older than the watermark allows.
    first = [msg(1, 0.5, 1), msg(2, 1.5, 2), msg(3, 100.5, 101)]
    second = [msg(4, 1.2, 102), msg(5, 101.5, 102), msg(6, 130.0, 131)]
    spark.createDataFrame(first, DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/a")
    q = stream.windowed_changes(
        stream.read_feed(spark, f"{root}/landing/*"), f"{root}/out", f"{root}/cp", delay="6 hours"
    )
    q.awaitTermination()
    spark.createDataFrame(second, DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/b")
    q = stream.windowed_changes(
        stream.read_feed(spark, f"{root}/landing/*"), f"{root}/out", f"{root}/cp", delay="6 hours"
    )
    q.awaitTermination()
    out = {r["window_start"].hour + 24 * (r["window_start"].day - 1): r["changes"] for r in spark.read.parquet(f"{root}/out").collect()}
    assert out.get(0) == 1 and out.get(1) == 1
    assert out.get(100) == 1


def test_landing_folder_of_csv_files(spark, sf01):
    import codecs
    import csv
    import io
    import os

    from building_analytics.operators import cleaning
    from building_analytics.schema import REGISTRY_COLUMNS
    from building_analytics.sources import csv_files
    from building_analytics.streaming import files as file_stream

    root = tables.work_path(spark, "test_landing")
    landing = f"{root}/landing"
    os.makedirs(landing)
    raw = jobs.house_records(spark, sf01)
    for i, part in enumerate(raw.randomSplit([1.0, 1.0], seed=2)):
        buf = io.StringIO(newline="")
        w = csv.writer(buf, lineterminator="\r\n")
        w.writerow(list(reversed(REGISTRY_COLUMNS)))
        for r in part.collect():
            w.writerow(["" if v is None else v for v in reversed(r)])
        with open(os.path.join(landing, f"batch{i}.csv"), "wb") as fh:
            fh.write(codecs.BOM_UTF16_LE + buf.getvalue().encode("utf-16-le"))
    q = file_stream.ingest_files(
        file_stream.read_landing_folder(spark, landing, max_files_per_trigger=1), f"{root}/out", f"{root}/cp", key="file_name"
    )
    q.awaitTermination()
    batch = csv_files.read_registry_folder(spark, landing)
    want = cleaning.publish(cleaning.clean(batch, keep=["file_name"]), keep=["file_name"])
    assert rows(spark.read.parquet(f"{root}/out")) == rows(want)
    as_written = raw.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in REGISTRY_COLUMNS])
    assert spark.read.parquet(f"{root}/out").count() == cleaning.publish(cleaning.clean(as_written)).count()


def test_ingest_restart_from_checkpoint(spark, sf01):
    import time

    root = tables.work_path(spark, "test_stream_restart")
    batch = land(spark, sf01, root, slices=4)

    def source():
        return stream.read_feed(spark, f"{root}/landing", max_files_per_trigger=1)

    q = stream.ingest_deliveries(source(), f"{root}/out", f"{root}/cp", interval="0 seconds")
    deadline = time.monotonic() + 120
    while q.isActive and not q.recentProgress and time.monotonic() < deadline:
        time.sleep(0.05)
    q.stop()
    stream.ingest_deliveries(source(), f"{root}/out", f"{root}/cp").awaitTermination()
    want = changes.published_changes(changes.dedup_deliveries(batch))
    assert rows(spark.read.parquet(f"{root}/out")) == rows(want)


@pytest.mark.parametrize("job", ["streaming_decade_counts", "streaming_delivery_ingest", "streaming_file_ingest", "streaming_region_counts", "streaming_windowed_changes"])
def test_tables_stored_as_folders_of_files(spark, sf001, job):
    root = tables.work_path(spark, "test_stream_folders")
    for table in ("house_deliveries", "source_files"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    got = rows(getattr(jobs, job)(spark, root))
    assert got and got == rows(getattr(jobs, job)(spark, sf001))
