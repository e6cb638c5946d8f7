"""Reports over the clean registry: counts, year statistics, top-k and area extremes.

Every report is a grouped aggregation that Spark evaluates in two phases: a
partial aggregate inside each scan task, then a final aggregate after a
shuffle of one row per group and task. A region holding a large share of the
registry therefore never lands in one task as raw rows; only its partial
aggregates are shuffled.

Exact medians and quantiles of the construction year are taken from year
counts: the registry has at most a few hundred distinct years (1800..2025
plus the fallback), so the cumulative counts are tiny whatever the size of
the registry.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.functions.parsing import decade, is_valid_year
from building_analytics.functions.text import name_key
from building_analytics.operators.ordered import count_before_in_group
from building_analytics.sources.tables import shared_dir

YEAR = "maintenance_year_int"
#: Most groups whose bounds are sent to every executor (some tens of MB).
BROADCAST_GROUPS = 500_000


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df``, repeats included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct value of ``keys``; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def avg_year(df: DataFrame, col: str = YEAR) -> DataFrame:
    """Mean construction year, fallback years counted as 1900; NULL for no rows."""
    return df.agg(F.avg(col).alias("avg_year"))


def approx_median_year(df: DataFrame, col: str = YEAR, accuracy: int = 10000) -> DataFrame:
    """Approximate median year in one pass (relative rank error 1/accuracy)."""
    return df.agg(F.percentile_approx(col, 0.5, accuracy).cast("int").alias("median_year"))


def _as_fraction(q: float) -> Fraction:
    return Fraction(q).limit_denominator(100000)


def _first_reaching(cum: Column, total: Column, q: float) -> Column:
    """True when the cumulative count reaches at least q times the total, in exact arithmetic."""
    f = _as_fraction(q)
    return cum * F.lit(f.denominator) >= total * F.lit(f.numerator)


def lower_quantiles(
    df: DataFrame,
    fractions: list[float],
    col: str = YEAR,
    by: list[str] | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """For each q, the smallest value y with at least q of the group's rows <= y.

    q = 0.5 gives the lower median, an observed value. The values are counted
    first (one row per group and distinct value), then a running sum over
    those counts finds each quantile, so the window only ever sees the
    distinct values of ``col``; this suits bounded domains such as years.
    Without ``by`` the result is one row, NULL for empty input.
    """
    by = by or []
    names = names or [f"q{i}" for i in range(len(fractions))]
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    counts = counts.select(
        *by,
        col,
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    aggs = [
        F.min(F.when(_first_reaching(F.col("_cum"), F.col("_total"), q), F.col(col))).alias(name)
        for q, name in zip(fractions, names)
    ]
    if by:
        return counts.groupBy(*by).agg(*aggs)
    return counts.agg(*aggs)


def median_year(df: DataFrame, col: str = YEAR) -> DataFrame:
    """Exact lower median of the construction year; one row, NULL for no rows."""
    return lower_quantiles(df, [0.5], col, names=["median_year"])


def median_year_by_region(df: DataFrame, col: str = YEAR, by: str = "region") -> DataFrame:
    """Exact lower median year of each region."""
    return lower_quantiles(df, [0.5], col, by=[by], names=["median_year"])


def year_statistics(df: DataFrame, col: str = YEAR) -> DataFrame:
    """Mean and exact lower median of the year in one aggregation over year counts; one row."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select(col, "_n", F.sum("_n").over(running).alias("_cum"), F.sum("_n").over(Window.partitionBy()).alias("_total"))
    return counts.agg(
        (F.sum(F.col(col).cast("bigint") * F.col("_n")) / F.sum("_n")).alias("avg_year"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col(col))).alias("median_year"),
    )


def year_quantiles(df: DataFrame, col: str = YEAR, fractions: list[float] | None = None) -> DataFrame:
    """Exact deciles of the construction year: rows (quantile, year); none for empty input."""
    fractions = fractions or [round(0.1 * k, 1) for k in range(1, 10)]
    names = [f"q{k}" for k in range(len(fractions))]
    wide = lower_quantiles(df, fractions, col, names=names)
    rows = F.inline(
        F.array(*[F.struct(F.lit(q).cast("double").alias("quantile"), F.col(n).alias("year")) for q, n in zip(fractions, names)])
    )
    return wide.select(rows).filter(F.col("year").isNotNull())


def approx_year_quantiles_by_region(
    df: DataFrame, col: str = YEAR, by: str = "region", accuracy: int = 1000
) -> DataFrame:
    """Approximate quartiles of the year per region in one pass (rank error 1/accuracy)."""
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(by)
        .agg(q.alias("_q"))
        .select(by, *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    )


def approx_locality_count_by_region(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct non-NULL locality names per region (HyperLogLog++)."""
    return df.groupBy("region").agg(F.approx_count_distinct("locality_name", rsd).alias("locality_count"))


def approx_top_groups(df: DataFrame, key: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The k most frequent texts of ``key`` with estimated counts, in memory that doesn't grow with the table.

    Each task keeps a frequency sketch of at most ``tracked`` texts, and the sketches are merged. Estimates are off by at most
    about 3.5 / ``tracked`` of the rows; texts rarer than that may be missing, so there can be fewer than k
    rows. NULL is a group like any other.
    """
    # The sketch leaves out NULL, so every text gets a sign in front and NULL is the empty text.
    marked = F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit(""))
    found = df.agg(F.call_function("approx_top_k", marked, F.lit(k), F.lit(tracked)).alias("found"))
    items = found.select(F.explode("found").alias("f")).select(
        F.when(F.col("f.item") != "", F.substr(F.col("f.item"), F.lit(2))).alias(key), F.col("f.count").alias("est_count")
    )
    return top_groups(items, key, count_col="est_count", k=k)


def decade_counts(df: DataFrame, col: str = YEAR, by: list[str] | None = None, name: str = "building_count") -> DataFrame:
    """Rows per decade of ``col`` (optionally per extra keys); empty decades are absent."""
    by = by or []
    return df.groupBy(*by, decade(col).alias("decade")).agg(F.count(F.lit(1)).alias(name))


def top_groups(counts: DataFrame, key: str, count_col: str = "count", k: int = 10) -> DataFrame:
    """The k groups with the largest count; ties by key ascending, NULL key last.

    Spark plans ``orderBy().limit()`` as a top-k (TakeOrderedAndProject): each
    task keeps its k best rows, so only k rows per task reach the final sort.
    """
    order = [F.col(count_col).desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), key, count_col)


def top_groups_per(counts: DataFrame, by: str, key: str, count_col: str, k: int = 10) -> DataFrame:
    """The k groups with the largest count within each ``by`` value, ranked from 1."""
    w = Window.partitionBy(by).orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(by, "rank", key, count_col)


def top_rows(df: DataFrame, value: str, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order``, with their 1-based rank."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def area_bounds(df: DataFrame, by: str = "region", value: str = "square") -> DataFrame:
    """Smallest and largest non-NULL value per group (NaN is larger than any number)."""
    return df.groupBy(by).agg(F.min(value).alias("min_square"), F.max(value).alias("max_square"))


def rows_at_extreme(df: DataFrame, which: str, by: str = "region", value: str = "square", label: str = "full_address") -> DataFrame:
    """Every row whose value equals its group's minimum (``which='min'``) or maximum.

    All ties and repeats are kept. The bounds, one row per group, are
    checkpointed and counted: up to ``BROADCAST_GROUPS`` of them are broadcast, so
    the rows themselves are not shuffled. More of them meet the rows in a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    shared_dir(df.sparkSession)
    fn = F.min if which == "min" else F.max
    name = f"{which}_square"
    bounds = df.groupBy(F.col(by).alias("_group")).agg(fn(value).alias(name)).filter(F.col(name).isNotNull()).checkpoint()
    if bounds.count() <= BROADCAST_GROUPS:
        bounds = F.broadcast(bounds)
    rows = df.select(by, label, value).filter(F.col(value).isNotNull())
    joined = rows.join(bounds, (F.col(by) == F.col("_group")) & (F.col(value) == F.col(name)), "inner")
    return joined.select(by, label, name)


def rows_at_extremes(df: DataFrame, by: str = "region", value: str = "square", label: str = "full_address") -> tuple[DataFrame, DataFrame]:
    """What ``rows_at_extreme`` gives for the minimum and for the maximum, from one aggregation and one more scan."""
    shared_dir(df.sparkSession)
    bounds = area_bounds(df, by, value).filter("min_square is not null").withColumnRenamed(by, "_group").checkpoint()
    if bounds.count() <= BROADCAST_GROUPS:
        bounds = F.broadcast(bounds)
    extreme = (F.col(value) == F.col("min_square")) | (F.col(value) == F.col("max_square"))
    ties = df.select(by, label, value).join(bounds, (F.col(by) == F.col("_group")) & extreme).checkpoint()
    return tuple(ties.filter(F.col(value) == F.col(name)).select(by, label, name) for name in ("min_square", "max_square"))


def extremes_all_pairs(smallest: DataFrame, largest: DataFrame, by: str = "region") -> DataFrame:
    """Pair every smallest row of a group with every largest row of it (m x n rows).

    Both sides hold exactly the groups with a non-NULL value, so an inner
    join on the group gives the same rows as a full one, and adaptive
    execution can split a skewed group of an inner join.

    Every tie is paired with every tie, so the output size is the product of
    the tie counts per region; ``extremes_first`` is the bounded form for
    registries where many buildings share a placeholder area.
    """
    lo = smallest.select(F.col(by), "min_square", F.col("full_address").alias("min_square_address"))
    hi = largest.select(F.col(by), "max_square", F.col("full_address").alias("max_square_address"))
    return lo.join(hi, by, "inner").select(by, "min_square", "min_square_address", "max_square", "max_square_address")


def extremes_pair_count(smallest: DataFrame, largest: DataFrame, by: str = "region") -> DataFrame:
    """Number of rows ``extremes_all_pairs`` gives, from per-group tie counts, without forming pairs."""
    m = smallest.groupBy(by).agg(F.count(F.lit(1)).alias("_m"))
    n = largest.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    return m.join(n, by).agg(F.coalesce(F.sum(F.col("_m") * F.col("_n")), F.lit(0)).cast("bigint").alias("pairs"))


def extremes_tie_counts(smallest: DataFrame, largest: DataFrame, by: str = "region") -> DataFrame:
    """Per group: the extreme values, how many rows tie at each, and the pairs they make."""
    m = smallest.groupBy(by).agg(F.first("min_square").alias("min_square"), F.count(F.lit(1)).alias("min_ties"))
    n = largest.groupBy(by).agg(F.first("max_square").alias("max_square"), F.count(F.lit(1)).alias("max_ties"))
    return m.join(n, by).withColumn("pairs", F.col("min_ties") * F.col("max_ties"))


def extremes_first(df: DataFrame, by: str = "region", value: str = "square", label: str = "full_address") -> DataFrame:
    """One row per group: smallest and largest value, each with the smallest label among its ties.

    A single aggregation of ``min`` over structs, so ties are resolved during
    partial aggregation and no join is needed. For the maximum the struct
    orders NaN first, then by negated value, then by label.
    """
    v = F.col(value)
    rows = df.filter(v.isNotNull())
    lo = F.min(F.struct(v.alias("v"), F.col(label).alias("a")))
    hi_key = F.struct(
        F.when(F.isnan(v), 0).otherwise(1).alias("nan_last"),
        F.when(F.isnan(v), F.lit(0.0)).otherwise(-v).alias("neg"),
        F.col(label).alias("a"),
    )
    agg = rows.groupBy(by).agg(
        F.min(v).alias("min_square"),
        lo.alias("_lo"),
        F.max(v).alias("max_square"),
        F.min(hi_key).alias("_hi"),
    )
    return agg.select(
        by,
        "min_square",
        F.col("_lo.a").alias("min_square_address"),
        "max_square",
        F.col("_hi.a").alias("max_square_address"),
    )


def rank_within(df: DataFrame, by: str = "region", value: str = "square") -> DataFrame:
    """``rank()`` of every row's value within its group, ascending, NULL values dropped.

    The rank is computed on distinct (group, value) pairs: 1 plus the number
    of rows with a smaller value, a prefix sum of the pairs' counts taken with
    ``ordered.count_before_in_group`` (balanced even for a group with most of
    the rows). The ranks join back to the rows on (group, value).
    """
    rows = df.filter(F.col(value).isNotNull())
    counts = rows.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    before = count_before_in_group(counts, by, value, "_n")
    ranks = before.select(by, value, (F.col("weight_before") + 1).alias("area_rank"))
    return rows.join(ranks, [by, value], "inner")


def region_report(df: DataFrame, by: str = "region") -> DataFrame:
    """One row per region: count, mean and lower-median year, area range, residents.

    A single scan: rows are aggregated per (region, year) first, with the
    area bounds and resident sums of each pair; every statistic of a region,
    the exact median included, then follows from its few year rows.
    """
    per_year = df.groupBy(by, YEAR).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("square").alias("_lo"),
        F.max("square").alias("_hi"),
        F.sum(F.col("population").cast("bigint")).alias("_pop"),
    )
    running = Window.partitionBy(by).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_year = per_year.withColumns(
        {"_cum": F.sum("_n").over(running), "_total": F.sum("_n").over(Window.partitionBy(by))}
    )
    return per_year.groupBy(by).agg(
        F.sum("_n").cast("bigint").alias("building_count"),
        (F.sum(F.col(YEAR).cast("bigint") * F.col("_n")) / F.sum("_n")).alias("avg_year"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col(YEAR))).alias("median_year"),
        F.min("_lo").alias("min_square"),
        F.max("_hi").alias("max_square"),
        F.coalesce(F.sum("_pop"), F.lit(0)).cast("bigint").alias("total_population"),
    )


def population_by_region(df: DataFrame, by: str = "region") -> DataFrame:
    """Residents per region and the number of buildings that report residents."""
    return df.groupBy(by).agg(
        F.coalesce(F.sum(F.col("population").cast("bigint")), F.lit(0)).cast("bigint").alias("total_population"),
        F.count("population").alias("reporting_buildings"),
    )


def coordinate_bounds(df: DataFrame, by: str = "region") -> DataFrame:
    """Bounding box of each region's coordinates; NULLs ignored per column."""
    return df.groupBy(by).agg(
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )


def year_fallback_by_region(df: DataFrame, by: str = "region") -> DataFrame:
    """Per region: clean rows, rows whose year falls back to 1900, and their share."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(~is_valid_year("maintenance_year")).alias("fallback_rows"),
    )
    return agg.withColumn("fallback_share", F.col("fallback_rows") / F.col("clean_rows"))


def region_name_variants(raw: DataFrame, by: str = "region") -> DataFrame:
    """Each spelling of a region with its normalised key, rows and spellings of that key.

    Rows are counted per spelling first; the normalisation (a pandas UDF)
    runs only on those few aggregated rows.
    """
    per_text = raw.filter(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("row_count"))
    keyed = per_text.withColumn("region_key", name_key(by))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("region_key"))
    return keyed.select(by, "region_key", "row_count", spellings.alias("spellings"))


def count_by_region_normalized(df: DataFrame, by: str = "region") -> DataFrame:
    """Clean rows per normalised region key, spelling variants merged."""
    per_text = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_text.select(name_key(by).alias("region_key"), "_n")
    return keyed.groupBy("region_key").agg(F.sum("_n").cast("bigint").alias("building_count"))
