"""Balanced per-group lead and prefix counts equal plain windows, also for one huge group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from building_analytics.operators import ordered


def skewed(spark):
    # Group 1 holds 90% of the rows; the others are small; ties in the order value occur.
    hot = spark.range(0, 9000).select(F.lit(1).alias("g"), (F.col("id") % 3000).alias("t"), F.col("id").alias("k"))
    cold = spark.range(9000, 10000).select((F.col("id") % 50 + 2).alias("g"), (F.col("id") % 7).alias("t"), F.col("id").alias("k"))
    return hot.unionByName(cold)


def test_hot_group_is_split(spark):
    df = ordered._chunked(skewed(spark), "g", ["t", "k"], 8)
    assert df.filter("g = 1").select("_chunk").distinct().count() > 1


def test_lead_equals_window(spark):
    df = skewed(spark)
    w = Window.partitionBy("g").orderBy("t", "k")
    want = df.select("g", "k", F.lead("t").over(w).alias("nt"), F.lead("k").over(w).alias("nk"))
    got = ordered.lead_in_group(df, "g", ["t", "k"], ["t", "k"], partitions=8).select("g", "k", "next_t", "next_k")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_count_before_equals_window(spark):
    counts = skewed(spark).groupBy("g", "t").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = counts.select("g", "t", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("b"))
    got = ordered.count_before_in_group(counts, "g", "t", "n", partitions=8).select("g", "t", "weight_before")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
