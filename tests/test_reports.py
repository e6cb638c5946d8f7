"""Reports over a small registry with boundaries, ties and NULL groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from building_analytics.operators import cleaning, reports
from building_analytics.schema import RAW_SCHEMA

# house_id, maintenance_year, square, region, locality_name, full_address (other columns NULL).
EDGE_ROWS = [
    ("1", "1975", "1 234.50", "A", "X", "a1"),
    ("2", "1970", "60.00", "A", "X", "a2"),
    ("3", "1969", "60.00", "A", "Y", "a3"),
    ("4", "2025", "1 234.50", "A", None, "a4"),
    ("5", "2026", "80", "B", "Z", "b1"),
    ("6", "1800", "45.5", "B", "Z", "b2"),
    ("7", "1799", "12,5", "B", "Z", "b3"),
    ("8", "н/д", "—", "C", "W", "c1"),
    (None, "1999", "60.01", "D", "V", "d1"),
    ("10", "2001", "—", "D", "V", "d2"),
    ("11", None, "70", "A", "X", "a5"),
    ("12", "1980", None, "A", "X", "a6"),
    ("13", "1980", "70", None, "X", "a7"),
    ("14", "1980", "70", "A", "X", None),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (h, None, None, y, s, None, r, l, None, a, None, None) for h, y, s, r, l, a in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean(raw)


def test_stage_counts(raw, clean):
    assert raw.count() == 14
    assert clean.count() == 10
    assert cleaning.publish(clean).count() == 5
    assert cleaning.rejected_rows(raw).count() == 4


def test_year_statistics(clean):
    assert reports.avg_year(clean).first()[0] == pytest.approx(1943.9)
    assert reports.median_year(clean).first()[0] == 1969
    assert reports.approx_median_year(clean).first()[0] == 1969


def test_year_statistics_in_one_pass(clean):
    row = reports.year_statistics(clean).first()
    assert row["avg_year"] == pytest.approx(1943.9) and row["median_year"] == 1969
    empty = reports.year_statistics(clean.limit(0)).first()
    assert empty["avg_year"] is None and empty["median_year"] is None


def test_lower_median_of_even_count(spark):
    df = spark.createDataFrame([(y,) for y in (1950, 1960, 1970, 1980)], "maintenance_year_int int")
    assert reports.median_year(df).first()[0] == 1960


def test_empty_input_gives_null_statistics(spark, clean):
    empty = clean.limit(0)
    assert reports.avg_year(empty).first()[0] is None
    assert reports.median_year(empty).first()[0] is None
    assert reports.year_quantiles(empty).count() == 0


def test_group_counts(clean):
    regions = {r["region"]: r["count"] for r in reports.count_by(clean, "region").collect()}
    assert regions == {"A": 4, "B": 3, "D": 2, "C": 1}
    towns = {r["locality_name"]: r["count"] for r in reports.count_by(clean, "locality_name").collect()}
    assert towns == {"Z": 3, "V": 2, "X": 2, "W": 1, "Y": 1, None: 1}


def test_top_groups_order_ties_by_key_nulls_last(clean):
    top = reports.top_groups(reports.count_by(clean, "locality_name"), "locality_name", k=10).collect()
    assert [(r["rank"], r["locality_name"]) for r in top] == [(1, "Z"), (2, "V"), (3, "X"), (4, "W"), (5, "Y"), (6, None)]


def test_decades(clean):
    got = {r["decade"]: r["building_count"] for r in reports.decade_counts(clean).collect()}
    assert got == {1800: 1, 1900: 3, 1960: 1, 1970: 2, 1990: 1, 2000: 1, 2020: 1}


def test_extremes_pairs_every_tie(clean):
    lo = reports.rows_at_extreme(clean, "min")
    hi = reports.rows_at_extreme(clean, "max")
    pairs = reports.extremes_all_pairs(lo, hi).collect()
    assert len(pairs) == 6
    a = sorted((r["min_square_address"], r["max_square_address"]) for r in pairs if r["region"] == "A")
    assert a == [("a2", "a1"), ("a2", "a4"), ("a3", "a1"), ("a3", "a4")]
    assert {r["region"] for r in pairs} == {"A", "B", "D"}


def test_pair_count_without_pairs(clean):
    lo = reports.rows_at_extreme(clean, "min")
    hi = reports.rows_at_extreme(clean, "max")
    assert reports.extremes_pair_count(lo, hi).first()["pairs"] == reports.extremes_all_pairs(lo, hi).count() == 6


def test_tie_counts_match_pairs(clean):
    lo = reports.rows_at_extreme(clean, "min")
    hi = reports.rows_at_extreme(clean, "max")
    counts = {r["region"]: r for r in reports.extremes_tie_counts(lo, hi).collect()}
    assert (counts["A"]["min_ties"], counts["A"]["max_ties"], counts["A"]["pairs"]) == (2, 2, 4)
    assert sum(r["pairs"] for r in counts.values()) == reports.extremes_all_pairs(lo, hi).count()


def test_extremes_first_one_row_per_region(clean):
    rows = {r["region"]: r for r in reports.extremes_first(clean).collect()}
    assert set(rows) == {"A", "B", "D"}
    assert (rows["A"]["min_square_address"], rows["A"]["max_square_address"]) == ("a2", "a1")
    assert rows["D"]["min_square"] == rows["D"]["max_square"] == 60.01


def test_extremes_equal_rank_one(clean):
    w = Window.partitionBy("region").orderBy("square")
    ranked = clean.filter(F.col("square").isNotNull()).withColumn("r", F.rank().over(w)).filter("r = 1")
    want = sorted((r["region"], r["full_address"]) for r in ranked.collect())
    got = sorted((r["region"], r["full_address"]) for r in reports.rows_at_extreme(clean, "min").collect())
    assert got == want
    via_rank = sorted(
        (r["region"], r["full_address"]) for r in reports.rank_within(clean).filter("area_rank = 1").collect()
    )
    assert via_rank == want


def test_top_rows_over_60(clean):
    pub = cleaning.publish(clean).filter(F.col("square") > 60)
    asc = [F.col("square").asc(), F.col("house_id").asc(), F.col("description").asc()]
    desc = [F.col("square").desc(), F.col("house_id").asc(), F.col("description").asc()]
    assert [r["house_id"] for r in reports.top_rows(pub, "square", asc, 25).collect()] == [0, 1, 4]
    assert [r["house_id"] for r in reports.top_rows(pub, "square", desc, 25).collect()] == [1, 4, 0]


def test_quantiles_exact(spark):
    df = spark.createDataFrame([(y,) for y in range(1901, 2001)], "maintenance_year_int int")
    got = {r["quantile"]: r["year"] for r in reports.year_quantiles(df).collect()}
    assert got == {round(0.1 * k, 1): 1900 + 10 * k for k in range(1, 10)}


def test_top_k_plan_is_take_ordered(clean):
    plan = reports.count_by(clean, "region").orderBy(F.desc("count")).limit(10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
