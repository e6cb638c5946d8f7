"""The format check shows the table's own columns, and a table that lacks one is refused."""

import pytest

from building_analytics.plans import jobs
from building_analytics.sources import tables


def test_renamed_and_retyped_columns(spark, sf001):
    folder = tables.work_path(spark, "test_columns")
    raw = jobs.house_records(spark, sf001)
    changed = raw.withColumn("house_id", raw["house_id"].try_cast("int")).withColumnRenamed("region", "area_name")
    changed.write.parquet(f"{folder}/house_records.parquet")
    report = {r["column_name"]: r["data_type"] for r in jobs.schema_report(spark, folder).filter("stage = 'raw'").collect()}
    assert report["house_id"] == "int" and report["area_name"] == "string" and "region" not in report
    with pytest.raises(ValueError, match="house_id is int, region is absent"):
        jobs.clean_houses(spark, folder)


def test_report_of_a_sound_table(spark, sf001):
    rows = jobs.schema_report(spark, sf001).collect()
    assert [sum(r["stage"] == s for r in rows) for s in ("raw", "clean", "published")] == [12, 13, 12]
    assert {r["data_type"] for r in rows if r["stage"] == "raw"} == {"string"}
