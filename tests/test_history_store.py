"""The stored history equals the history of the whole feed, however its messages arrive."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from building_analytics.operators.changes import house_history
from building_analytics.plans import jobs
from building_analytics.plans.history_store import HistoryStore
from building_analytics.sources import tables
from building_analytics.streaming.feed import read_feed, upsert_stream


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_repetition(spark, sf001, seed):
    feed = jobs.house_deliveries(spark, sf001)
    store = HistoryStore(spark, tables.work_path(spark, "history_test"), compact_every=3)
    portion = F.pmod(F.xxhash64("delivery_id", F.lit(seed)), F.lit(4))
    for i in (2, 0, 3, 2, 1):
        store.merge(feed.filter(portion == i))
    assert rows(store.read()) == rows(house_history(feed))
    assert store.merge(feed) == 0


def test_late_change_splits_an_interval(spark):
    columns = "delivery_id bigint, house_id string, op string, changed_at timestamp_ntz"
    message = lambda *m: spark.createDataFrame([m], "delivery_id bigint, house_id string, op string, day string").select(
        "delivery_id", "house_id", "op", F.col("day").cast("timestamp_ntz").alias("changed_at")
    )
    store = HistoryStore(spark, tables.work_path(spark, "history_test"))
    assert store.read().count() == 0
    store.merge(spark.createDataFrame([], columns))
    store.merge(message(1, "7", "upsert", "2026-01-01"))
    store.merge(message(2, " 7.0", "DELETE", "2026-03-01"))
    store.merge(message(9, "7", "upsert", "2026-02-01"))
    store.merge(message(10, "none", "upsert", "2026-02-01"))
    text = lambda c: F.date_format(c, "MM-dd")
    got = store.read().orderBy("valid_from").select("house_id", "delivery_id", "op", text("valid_from"), text("valid_to"), "is_current")
    assert [tuple(r) for r in got.collect()] == [
        (7, 1, "upsert", "01-01", "02-01", False), (7, 9, "upsert", "02-01", "03-01", False), (7, 2, "delete", "03-01", None, True),
    ]


def test_stream_with_restarts(spark, sf001):
    root = tables.work_path(spark, "history_stream_test")
    feed = jobs.house_deliveries(spark, sf001)
    late_first = feed.repartition(3, "delivery_id")
    store = HistoryStore(spark, f"{root}/history")
    for part in (late_first.filter("delivery_id % 2 = 1"), late_first, late_first.limit(50)):
        part.write.mode("append").parquet(f"{root}/feed")
        upsert_stream(read_feed(spark, f"{root}/feed", max_files_per_trigger=2), store, f"{root}/checkpoint").awaitTermination()
    assert rows(store.read()) == rows(house_history(feed))


def test_job(spark, odd):
    assert rows(jobs.streaming_house_history(spark, odd)) == rows(jobs.house_history(spark, odd))
