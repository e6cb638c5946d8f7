"""Physical plans: built-in expressions only, pruned scans, one pass where one pass suffices."""

import re

import pytest

from building_analytics.operators import reports
from building_analytics.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_houses", "published_houses", "region_report", "median_year", "top_localities", "input_quality",
     "parse_failures", "duplicate_house_ids", "registry_as_of", "house_history"],
)
def test_no_python_in_plan(spark, sf01, name):
    p = plan(getattr(jobs, name)(spark, sf01))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_region_report_reads_registry_once(spark, sf01):
    p = jobs.region_report(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[", p)) == 1


def test_scan_reads_only_needed_columns(spark, sf01):
    p = plan(jobs.count_by_region(spark, sf01))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"maintenance_year", "square", "region", "full_address"}


def test_top_k_is_per_task(spark, sf01):
    for name in ("top_regions", "top_localities", "top_houses_over_60", "largest_houses_over_60"):
        assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf01)), name


def test_per_region_top_k_limits_before_the_shuffle(spark, sf01):
    p = plan(jobs.top_localities_per_region(spark, sf01))
    assert "WindowGroupLimit" in p


def test_area_extremes_do_not_shuffle_the_registry(spark, sf01):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(reports.rows_at_extreme(jobs.clean_registry(spark, sf01), "min"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in p and "hashpartitioning" not in p.split("BroadcastExchange")[0]
