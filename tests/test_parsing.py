"""Readers of dirty text fields, with ANSI mode on and off."""

import math

import pytest
from pyspark.sql import functions as F

from building_analytics.functions import parsing

CASES = [
    # text, integer reading, decimal reading
    ("12", 12, 12.0),
    ("12.7", 12, 12.7),
    ("-12.7", -12, -12.7),
    ("-0.5", 0, -0.5),
    ("1e3", None, 1000.0),
    ("1_000", None, None),
    ("0x10", None, None),
    ("99999999999", None, 99999999999.0),
    ("NaN", None, float("nan")),
    ("12,5", None, None),
    ("—", None, None),
    ("", None, None),
    ("1 204", None, None),
    ("12.5 м²", None, None),
    ("Infinity", None, None),
    ("1.5d", None, None),
    (None, None, None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _same(a, b):
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    return a == b


def test_integer_and_decimal_readers(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(parsing.parse_integer("t").alias("i"), parsing.parse_decimal("t").alias("d")).collect()
    for (text, want_i, want_d), row in zip(CASES, got):
        assert row["i"] == want_i, text
        assert _same(row["d"], want_d), text


def test_grouping_spaces_only_u0020(spark, ansi):
    df = spark.createDataFrame([("1 234.50",), ("1 234.50",), ("1 204",), (" 7 ",)], "t string")
    rows = df.select(parsing.read_square("t").alias("s"), parsing.read_population("t").alias("p")).collect()
    assert [r["s"] for r in rows] == [1234.5, None, 1204.0, 7.0]
    assert [r["p"] for r in rows] == [1234, None, 1204, 7]


def test_house_id_trims_edges_only(spark, ansi):
    df = spark.createDataFrame([(" 12",), ("12.0",), ("1 2",), ("",), ("\t5\n",), ("2147483648",)], "t string")
    assert [r[0] for r in df.select(parsing.read_house_id("t")).collect()] == [12, 12, None, None, 5, None]


def test_coordinates_trimmed_decimal(spark, ansi):
    df = spark.createDataFrame([(" 55.75 ",), ("55,75",), ("0",), ("-",)], "t string")
    assert [r[0] for r in df.select(parsing.read_coordinate("t")).collect()] == [55.75, None, 0.0, None]


def test_valid_year_rule(spark, ansi):
    texts = ["1975", "1975\n", "1975\r\n", " 1975", "1975.0", "1975 г.", "１９75", "1799", "1800", "2025", "2026", "19", "н/д", "1965-1970", None]
    want = [1975, 1975, 1900, 1900, 1900, 1900, 1900, 1900, 1800, 2025, 1900, 1900, 1900, 1900, 1900]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parsing.valid_year("t")).collect()]
    assert got == want
    flags = [r[0] for r in df.select(parsing.is_valid_year("t")).collect()]
    assert flags == [w != 1900 for w in want]


def test_fallback_none_gives_null(spark):
    df = spark.createDataFrame([("abc",)], "t string")
    assert df.select(parsing.valid_year("t", fallback=None)).first()[0] is None


def test_decade(spark):
    df = spark.createDataFrame([(1975,), (1900,), (2020,), (1809,)], "y int")
    assert [r[0] for r in df.select(parsing.decade("y")).collect()] == [1970, 1900, 2020, 1800]


def test_readers_stay_in_codegen(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("t"))
    plan = df.select(parsing.read_square("t"), parsing.valid_year("t"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
