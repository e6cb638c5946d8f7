"""Stored tables: whole-table replacement, ordering, incomplete loads and JDBC loads."""

import uuid
from collections import Counter

from pyspark.sql import functions as F

from building_analytics.plans import jobs
from building_analytics.schema import JDBC_COLUMN_TYPES
from building_analytics.sources import tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_replace_twice_leaves_one_copy(spark, sf01):
    pub = jobs.published_registry(spark, sf01)
    root = tables.work_path(spark, "test_replace")
    first = tables.replace_table(pub, root)
    second = tables.replace_table(pub, root)
    stored = tables.read_table(spark, root)
    assert rows(stored) == rows(pub)
    assert first["rows"] == second["rows"] == stored.count()
    assert tables.current_version(spark, root) == second["version"]
    assert tables.committed_rows(spark, root) == second["rows"]


def test_rows_stored_in_house_id_order(spark, sf01):
    root = tables.work_path(spark, "test_order")
    tables.replace_table(jobs.published_registry(spark, sf01), root)
    stored = tables.read_table(spark, root).select("house_id", F.input_file_name().alias("f"))
    per_file = stored.groupBy("f").agg(F.min("house_id").alias("lo"), F.max("house_id").alias("hi"), F.collect_list("house_id").alias("ids"))
    spans = sorted((r["f"], r["lo"], r["hi"], r["ids"]) for r in per_file.collect())
    for _, _, _, ids in spans:
        assert ids == sorted(ids)
    for (_, _, hi, _), (_, lo, _, _) in zip(spans, spans[1:]):
        assert hi <= lo


def test_uncommitted_load_is_invisible_and_detected(spark, sf01):
    pub = jobs.published_registry(spark, sf01)
    root = tables.work_path(spark, "test_partial")
    tables.replace_table(pub, root)
    version = tables._new_version()
    tables._write_marker(spark, f"{root}/started", version, None)
    pub.limit(10).write.parquet(f"{root}/versions/{version}")
    assert rows(tables.read_table(spark, root)) == rows(pub)
    assert tables.incomplete_loads(spark, root) == [version]
    again = tables.replace_table(pub, root)
    assert again["previous_incomplete"] == [version]
    assert rows(tables.read_table(spark, root)) == rows(pub)


def test_stored_table_pushes_area_filter_and_prunes_columns(spark, sf01):
    root = tables.work_path(spark, "test_pushdown")
    tables.replace_table(jobs.published_registry(spark, sf01), root)
    q = tables.read_table(spark, root).filter(F.col("square") > 60).select("house_id", "square")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(square), GreaterThan(square,60.0)]" in plan
    assert "ReadSchema: struct<house_id:int,square:double>" in plan


def test_jdbc_round_trip_keeps_negatives(spark):
    # Made-up rows with a negative id and population.
    df = spark.createDataFrame(
        [(-5, 1.5, 2.5, "1980", 70.0, -3, "R", "L", "A", "F", 0.0, "d" * 20000)],
        "house_id int, latitude double, longitude double, maintenance_year string, square double, population int, "
        "region string, locality_name string, address string, full_address string, communal_service_id double, description string",
    )
    url = f"jdbc:derby:memory:t_{uuid.uuid4().hex[:8]};create=true"
    tables.write_jdbc(df, url, "REGISTRY", column_types=JDBC_COLUMN_TYPES)
    assert tables.jdbc_row_count(spark, url, "REGISTRY") == 1
    back = {k.lower(): v for k, v in tables.read_jdbc(spark, url, "REGISTRY").first().asDict().items()}
    assert back["house_id"] == -5 and back["population"] == -3 and len(back["description"]) == 20000


def test_delta_committed_during_a_compaction_stays(spark):
    """The delta is named before the new full version but was not part of what that version was built from."""
    root = tables.work_path(spark, "test_compaction")
    write = lambda ids, **kw: tables.replace_table(spark.createDataFrame([(i,) for i in ids], "house_id int"), root, order_by=None, **kw)
    write([1])
    write([2], kind="delta")
    covered = tables.committed_versions(spark, root)
    late = write([3], kind="delta")
    write([1, 2], covers=covered)
    assert sorted(r[0] for r in tables.read_layers(spark, root).collect()) == [1, 2, 3]
    assert late["version"] in tables.layers(spark, root)


def test_stored_table_by_name(spark):
    root = tables.work_path(spark, "test_named")
    for rows in (3, 5):
        tables.replace_table(spark.range(rows).toDF("house_id"), root)
        tables.name_table(spark, root, "named_registry")
        assert spark.sql("SELECT count(*) FROM named_registry WHERE house_id >= 0").first()[0] == rows
    spark.sql("DROP VIEW named_registry")


def test_queries_use_an_existing_stored_table(spark, sf001):
    root = tables.work_path(spark, "test_existing")
    tables.replace_table(jobs.published_registry(spark, sf001).limit(40), root)
    assert jobs.stored_row_count(spark, sf001, stored=root).first()[0] == 40
    assert jobs.table_query(spark, sf001, stored=root).count() == 40
    assert len(tables.committed_versions(spark, root)) == 1
