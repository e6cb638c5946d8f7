"""Connected components against a brute-force union-find; models and clusters by their purpose."""

import logging
import random

from pyspark.sql import functions as F

from building_analytics.operators import components, duplicates, geo
from building_analytics.plans import jobs


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_chain_and_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 100)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [100, 101, 102, 500]], "id long")
    got = {r["id"]: r["label"] for r in components.connected_components(vertices, edges).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert got[101] == got[102] == 100
    assert got[500] == 500


def test_connected_components_long_chain_of_shuffled_ids(spark, caplog):
    ids = list(range(2000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    with caplog.at_level(logging.INFO, logger=components.__name__):
        got = components.star_components(edges).collect()
    assert len(got) == 2000 and {r["component"] for r in got} == {0}
    assert len(caplog.records) <= 20


def test_same_building_groups_brute_force(spark, odd):
    raw = jobs.house_records(spark, odd)
    got = {r["house_id"]: r["group_id"] for r in duplicates.same_building_groups(raw).collect()}
    keyed = raw.select(jobs.cleaning.NUMERIC_READERS["house_id"](F.col("house_id")).alias("id"), "full_address").collect()
    by_address = {}
    pairs = []
    for r in keyed:
        if r["id"] is None:
            continue
        pairs.append((r["id"], r["id"]))
        if r["full_address"] is not None:
            first = by_address.setdefault(r["full_address"], r["id"])
            pairs.append((first, r["id"]))
    assert got == union_find_groups(pairs)


def test_duplicate_ids_tell_repeats_from_conflicts(spark, sf01):
    raw = jobs.house_records(spark, sf01)
    dup = duplicates.duplicate_ids(raw)
    assert dup.filter("row_count < 2 OR distinct_rows > row_count OR distinct_rows < 1").count() == 0
    repeated = duplicates.repeated_rows(raw).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert raw.count() - duplicates.distinct_rows(raw).count() == repeated


def test_clusters_two_towns_and_noise(spark):
    # Made-up coordinates: two dense towns, a building of town T placed far away, one with zero coordinates.
    rows = [(i, "A", "T", 55.0 + i * 0.001, 37.0) for i in range(10)]
    rows += [(100 + i, "B", "U", 60.0, 30.0 + i * 0.001) for i in range(10)]
    rows += [(200, "A", "T", 45.0, 45.0), (202, "A", "T", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "house_id int, region string, locality_name string, latitude double, longitude double")
    out = {r["house_id"]: r for r in geo.coordinate_clusters(df).collect()}
    assert out[0]["cluster_id"] == out[9]["cluster_id"] != out[100]["cluster_id"]
    assert out[200]["is_noise"] and out[200]["misplaced"] and out[202]["misplaced"]
    assert not any(out[i]["misplaced"] for i in list(range(10)) + list(range(100, 110)))
