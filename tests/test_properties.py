"""Properties of the reports that must hold on any registry, and readers against a plain reading."""

import random
import re

from pyspark.sql import functions as F

from building_analytics.functions import parsing
from building_analytics.operators import cleaning, reports
from building_analytics.plans import jobs


def test_counts_sum_to_clean_rows(spark, odd):
    clean = jobs.clean_registry(spark, odd)
    n = clean.count()
    for df, col in (
        (reports.decade_counts(clean), "building_count"),
        (reports.count_by(clean, "region"), "count"),
        (reports.count_by(clean, "locality_name"), "count"),
        (reports.count_by_region_normalized(clean), "building_count"),
        (reports.decade_counts(clean, by=["region"]), "building_count"),
    ):
        assert df.agg(F.sum(col)).first()[0] == n


def test_rejected_plus_clean_is_raw(spark, odd):
    raw = jobs.house_records(spark, odd)
    assert cleaning.rejected_rows(raw).count() + cleaning.clean(raw).count() == raw.count()


def test_published_rows_hold_no_null(spark, odd):
    pub = jobs.published_registry(spark, odd)
    nulls = pub.select([F.count_if(F.col(c).isNull() | (F.isnan(c) if t == "double" else F.lit(False))).alias(c) for c, t in pub.dtypes])
    assert all(v == 0 for v in nulls.first())
    assert pub.filter(~F.col("maintenance_year").cast("int").between(1970, 2025)).count() == 0


def _canon(rows):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = jobs.house_records(spark, odd)
    one = cleaning.clean(raw.repartition(1))
    many = cleaning.clean(raw.repartition(7, "region"))
    for f in (reports.region_report, reports.median_year_by_region, reports.extremes_first, reports.rank_within):
        assert _canon(f(one).collect()) == _canon(f(many).collect()), f.__name__


def _integer(text):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _decimal(text):
    if text == "NaN" or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text)
    return None


def test_readers_match_plain_reading_on_random_text(spark):
    rnd = random.Random(5)
    alphabet = "0123456789..--++ee,  aN"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parsing.parse_integer("t").alias("i"), parsing.parse_decimal("t").alias("d")).collect()
    for r in got:
        assert r["i"] == _integer(r["t"]), r["t"]
        want = _decimal(r["t"])
        assert (r["d"] is None and want is None) or (r["d"] == want) or (r["d"] != r["d"] and want != want), r["t"]
