"""Change-feed merges: winners, deletes, late messages, reruns and batching."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from building_analytics.operators import changes
from building_analytics.plans import jobs
from building_analytics.plans.registry_store import RegistryStore
from building_analytics.schema import DELIVERY_SCHEMA, RAW_SCHEMA
from building_analytics.sources import tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def msg(did, house, op, changed, delivered, region="R"):
    fields = ("1.0", "2.0", "1980", "70", "5", region, "L", "A", "F", "1.0", "d")
    return (did, house, op, changed, delivered, *fields)


@pytest.fixture(scope="module")
def base(spark):
    # Made-up registry: house 1 twice (a reused id), house 2, and a row with no readable id.
    rows_ = [("1", *["x"] * 11), ("1", *["x"] * 11), ("2", *["y"] * 11), ("", *["z"] * 11)]
    return spark.createDataFrame(rows_, RAW_SCHEMA)


def feed(spark, msgs):
    return spark.createDataFrame(msgs, DELIVERY_SCHEMA)


def test_latest_change_wins_and_delete_removes(spark, base):
    f = feed(
        spark,
        [
            msg(1, "1", "upsert", t(1), t(1), "old"),
            msg(2, " 1", "UPSERT", t(2), t(9), "new"),
            msg(3, "2", "delete", t(3), t(3)),
            msg(4, "3", "upsert", t(4), t(4), "added"),
            msg(4, "3", "upsert", t(4), t(4), "added"),
            msg(5, None, "upsert", t(5), t(5)),
        ],
    )
    out = changes.upsert_registry(base, f).collect()
    by_id = Counter(r["house_id"] for r in out)
    assert by_id == Counter({1: 1, 3: 1, None: 1})
    assert {r["house_id"]: r["region"] for r in out}[1] == "new"


def test_tie_on_change_time_goes_to_larger_delivery(spark, base):
    f = feed(spark, [msg(7, "1", "upsert", t(2), t(2), "seven"), msg(9, "1", "upsert", t(2), t(2), "nine")])
    out = {r["house_id"]: r["region"] for r in changes.upsert_registry(base, f).collect()}
    assert out[1] == "nine"


def test_late_older_message_never_overwrites(spark, base):
    root = tables.work_path(spark, "test_late")
    store = RegistryStore(spark, root, base)
    store.merge(feed(spark, [msg(1, "1", "delete", t(5), t(5))]))
    store.merge(feed(spark, [msg(2, "1", "upsert", t(3), t(20), "late")]))
    assert 1 not in {r["house_id"] for r in store.read().collect()}


def test_batching_and_reruns_do_not_matter(spark, sf01):
    reg, f = jobs.house_records(spark, sf01), jobs.house_deliveries(spark, sf01)
    whole = rows(changes.upsert_registry(reg, f))
    root = tables.work_path(spark, "test_batches")
    store = RegistryStore(spark, root, reg, compact_every=2)
    for k in (2, 0, 1, 1, 0):
        store.merge(f.filter(F.col("delivery_id") % 3 == k))
        assert len(tables.layers(spark, store.winners_path)) <= 3
    assert rows(store.read()) == whole
    assert any(tables.version_kind(v) == "full" for v in tables.committed_versions(spark, store.winners_path))


def test_as_of_end_equals_upsert(spark, sf01):
    reg, f = jobs.house_records(spark, sf01), jobs.house_deliveries(spark, sf01)
    late = f.agg(F.max("delivered_at")).first()[0]
    assert rows(changes.registry_as_of(reg, f, late)) == rows(changes.upsert_registry(reg, f))


def test_history_intervals_chain(spark, sf01):
    hist = changes.house_history(jobs.house_deliveries(spark, sf01))
    current = hist.groupBy("house_id").agg(F.count_if("is_current").alias("c")).filter("c != 1").count()
    assert current == 0
    assert hist.filter("valid_to < valid_from").count() == 0


def test_snapshot_diff_of_equal_snapshots_is_empty(spark, sf01):
    reg = jobs.house_records(spark, sf01)
    s = changes.registry_as_of(reg, jobs.house_deliveries(spark, sf01), "2026-03-01 00:00:00")
    assert changes.snapshot_diff(s, s).count() == 0


def test_delivery_lag_by_region(spark, sf01):
    f = jobs.house_deliveries(spark, sf01)
    lag = changes.delivery_lag_by_region(f).collect()
    d = changes.dedup_deliveries(f)
    assert sum(r["messages"] for r in lag) == d.count()
    assert sum(r["late_messages"] for r in lag) == changes.late_deliveries(f).count()
    for r in lag:
        assert r["p50_delay_hours"] <= r["p90_delay_hours"]
        assert 0 <= r["late_messages"] <= r["messages"]


def test_diff_between_equals_full_comparison(spark, odd):
    reg, f = jobs.house_records(spark, odd), jobs.house_deliveries(spark, odd)
    t1, t2 = "2026-02-01 00:00:00", "2026-05-01 00:00:00"
    full = changes.snapshot_diff(changes.registry_as_of(reg, f, t1), changes.registry_as_of(reg, f, t2))
    assert rows(changes.diff_between(reg, f, t1, t2)) == rows(full)


def test_compacted_base_keeps_order_of_changes(spark, base):
    # Made-up messages: house 2 is deleted, house 1 changes twice, and older messages arrive last.
    store = RegistryStore(spark, tables.work_path(spark, "test_compact_base"), base)
    store.merge(feed(spark, [msg(1, "2", "delete", t(5), t(5)), msg(2, "1", "upsert", t(5), t(5), "new")]))
    assert store.compact_base()["rows"] == 2
    assert store.compact_base() is None
    merged = rows(store.read())
    assert rows(tables.read_table(spark, store.base_path)) == merged

    store.merge(feed(spark, [msg(3, "2", "upsert", t(3), t(9)), msg(4, "1", "upsert", t(4), t(9), "old")]))
    assert rows(store.read()) == merged
    store.compact_base()
    assert rows(tables.read_table(spark, store.base_path)) == merged
    assert len(tables.committed_versions(spark, store.base_path)) == 2


def test_merge_during_compaction_is_kept(spark, base, monkeypatch):
    store = RegistryStore(spark, tables.work_path(spark, "test_compact_merge"), base)
    store.merge(feed(spark, [msg(1, "2", "delete", t(5), t(5))]))
    write = store._write_base

    def merge_meanwhile(rows, folded):
        store.merge(feed(spark, [msg(2, "7", "upsert", t(6), t(6))]))
        return write(rows, folded)

    monkeypatch.setattr(store, "_write_base", merge_meanwhile)
    store.compact_base()
    assert 7 not in {r["house_id"] for r in tables.read_table(spark, store.base_path).collect()}
    assert 7 in {r["house_id"] for r in store.read().collect()}


def test_replay_logs_each_message_once(spark, base):
    store = RegistryStore(spark, tables.work_path(spark, "test_applied"), base)
    first, second = msg(1, "1", "upsert", t(1), t(1)), msg(2, "1", "upsert", t(2), t(2))
    for batch in ([first, first], [second], [first, second]):
        store.merge(feed(spark, batch))
    assert Counter(r["delivery_id"] for r in spark.read.parquet(store.applied_path).collect()) == Counter([1, 2])
