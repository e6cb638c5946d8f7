"""Approximate statistics stay within their error bounds of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from building_analytics.operators import reports
from building_analytics.plans import jobs

YEAR = "maintenance_year_int"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(spark, data_root, request):
    df = jobs.clean_registry(spark, f"{data_root}/{request.param}").cache()
    yield df
    df.unpersist()


def rank_bounds(years, y):
    below = sum(1 for v in years if v < y)
    upto = sum(1 for v in years if v <= y)
    return below, upto


def test_approx_median_rank_error(clean):
    years = [r[0] for r in clean.select(YEAR).collect()]
    n = len(years)
    m = reports.approx_median_year(clean).first()[0]
    below, upto = rank_bounds(years, m)
    assert m in set(years)
    assert below <= (0.5 + 0.0001) * n and upto >= (0.5 - 0.0001) * n


def test_approx_quartiles_by_region(clean):
    by_region = {}
    for r in clean.select("region", YEAR).collect():
        by_region.setdefault(r[0], []).append(r[1])
    for row in reports.approx_year_quantiles_by_region(clean).collect():
        years = by_region[row["region"]]
        m = len(years)
        assert row["q25"] <= row["q50"] <= row["q75"]
        for q, y in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            below, upto = rank_bounds(years, y)
            assert below <= (q + 0.01) * m and upto >= (q - 0.01) * m


def test_approx_distinct_towns(clean):
    exact = {r[0]: r[1] for r in clean.groupBy("region").agg(F.countDistinct("locality_name")).collect()}
    got = {r[0]: r[1] for r in reports.approx_locality_count_by_region(clean).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k in exact if abs(got[k] - exact[k]) <= math.ceil(0.05 * exact[k]))
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - exact[k]) <= math.ceil(0.15 * exact[k]) for k in exact)


def check_top(rows, exact, n, k=10):
    """The listed groups and counts keep within 0.001 of all rows, and none that is clearly frequent is missing."""
    counts = sorted(exact.values(), reverse=True)
    least = counts[k - 1] if len(counts) >= k else 0
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
    assert [r["est_count"] for r in rows] == sorted((r["est_count"] for r in rows), reverse=True)
    listed = {r["locality_name"]: r["est_count"] for r in rows}
    assert len(listed) == len(rows)
    assert all(abs(c - exact[name]) <= 0.001 * n and exact[name] >= least - 0.002 * n for name, c in listed.items())
    assert {name for name, c in exact.items() if c > least + 0.002 * n} <= set(listed)


def test_top_localities(spark, data_root):
    for folder in ("sf0.01", "odd"):
        exact = {r["locality_name"]: r["count"] for r in jobs.count_by_locality(spark, f"{data_root}/{folder}").collect()}
        check_top(jobs.approx_top_localities(spark, f"{data_root}/{folder}").collect(), exact, sum(exact.values()))


def test_top_groups_among_millions_of_names(spark):
    n = 3_000_000
    name = F.when(F.col("id") % 10 == 0, F.concat(F.lit("town "), F.floor(F.sqrt(F.col("id") % 900)))).when(F.col("id") % 50 != 1, F.concat(F.lit("="), "id"))
    rows = spark.range(n).select(name.alias("locality_name"))
    frequent = {r[0]: r[1] for r in rows.groupBy("locality_name").count().filter("count > 1").collect()}
    assert frequent[None] == n // 50
    check_top(reports.approx_top_groups(rows, "locality_name").collect(), frequent, n)
