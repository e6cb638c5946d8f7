"""Updates of the published table against publishing the merged registry as a whole."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from building_analytics.operators import changes, cleaning
from building_analytics.plans import jobs
from building_analytics.plans.published_store import PublishedStore
from building_analytics.sources import tables


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def registry(spark, odd):
    """Registry rows, the feed, and the table that publishing everything anew gives."""
    houses, feed = jobs.house_records(spark, odd).cache(), jobs.house_deliveries(spark, odd).cache()
    merged = changes.upsert_registry(houses, feed).withColumn("house_id", F.col("house_id").cast("string"))
    return houses, feed, rows(cleaning.publish(cleaning.clean(merged)))


def test_portions_in_any_order_and_repeated(spark, registry, tmp_path):
    houses, feed, expected = registry
    store = PublishedStore(spark, str(tmp_path / "table"), houses, parts=8)
    assert rows(store.read()) == rows(cleaning.publish(cleaning.clean(houses)))
    for portion in (2, 0, 2, 1):
        store.update(feed.filter(F.pmod(F.hash("delivery_id"), F.lit(3)) == portion))
    assert rows(PublishedStore(spark, store.root).read()) == expected
    assert store.update(feed) == 0


def test_small_update_leaves_other_parts_alone(spark, registry, tmp_path):
    houses, feed, _ = registry
    store = PublishedStore(spark, str(tmp_path / "table"), houses, parts=16)
    before = store.part_files()
    one = feed.filter(changes.read_house_id("house_id") == feed.select(F.max(changes.read_house_id("house_id"))).first()[0])
    assert store.update(one) == 1
    after = store.part_files()
    assert sum(before[p] != after[p] for p in before) <= 1 and len(before) > 10


def test_stopped_update_leaves_the_table_complete(spark, registry, tmp_path, monkeypatch):
    houses, feed, expected = registry
    store = PublishedStore(spark, str(tmp_path / "table"), houses, parts=4)
    before = rows(store.read())

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, "commit_version", stop)
        with pytest.raises(KeyboardInterrupt):
            store.update(feed)
    assert rows(store.read()) == before
    store.update(feed)
    assert rows(store.read()) == expected


def test_empty_registry_and_feed(spark, registry, tmp_path):
    houses, feed, _ = registry
    store = PublishedStore(spark, str(tmp_path / "table"), houses.limit(0))
    assert store.read().count() == 0 and store.update(feed.limit(0)) == 0
    store.update(feed)
    assert rows(store.read()) == rows(cleaning.publish(cleaning.clean(changes.upsert_registry(houses.limit(0), feed).withColumn("house_id", F.col("house_id").cast("string")))))


def test_messages_for_house_0_leave_rows_without_an_id(spark, registry, tmp_path):
    houses, feed, _ = registry
    good = houses.filter(cleaning.valid_year("maintenance_year") > 1970).filter(cleaning.has_keys()).limit(1)
    ids = good.drop("house_id").crossJoin(spark.createDataFrame([("0",), (None,), ("?",)], "house_id string"))
    store = PublishedStore(spark, str(tmp_path / "table"), ids.select(*houses.columns))
    store.update(feed.limit(1).withColumns({"house_id": F.lit("0"), "op": F.lit("delete")}))
    assert store.read().count() == 2


def test_job(spark, registry, odd):
    assert rows(jobs.published_table_update(spark, odd)) == registry[2]
