"""Order-dependent values within groups that stay balanced when one group is huge.

A window partitioned by a group key sends every row of a group to one task,
so a group holding a large share of the data (one house that changes
constantly, one region with most buildings) becomes a straggler. Here the
rows are instead range-partitioned on (group, order columns): Spark samples
the key range, so a huge group is cut into several consecutive chunks held
by different tasks. Each chunk computes its part locally (a window over
(chunk, group)), and a small table with one row per chunk and group carries
what crosses chunk boundaries: the first row of the next chunk for ``lead``,
the running totals of earlier chunks for prefix counts. That table has at
most one row per chunk for any group, so its own window stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.sources.tables import shared_dir


def _chunked(df: DataFrame, by: str, order: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on (group, order) with their partition number as ``_chunk``.

    The range bounds come from a sample, and a recomputation could sample
    differently (shuffle blocks may arrive in another order), so the chunked
    rows are checkpointed once: every later use sees the same chunk numbers.
    """
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, by, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)


def lead_in_group(
    df: DataFrame,
    by: str,
    order: list[str],
    values: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``next_<v>`` for each ``v`` in ``values``: the value of the next row of the group.

    The order columns must order the rows of a group totally. ``next_*`` is
    NULL for the last row of a group.
    """
    chunks = _chunked(df, by, order, partitions)
    local = Window.partitionBy("_chunk", by).orderBy(*order)
    with_next = chunks.select(
        "*",
        *[F.lead(v).over(local).alias(f"_next_{v}") for v in values],
        F.lead(F.lit(1)).over(local).isNull().alias("_chunk_last"),
    )
    head = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)],
    )
    heads = chunks.groupBy("_chunk", by).agg(F.min(head).alias("_head"))
    by_chunk = Window.partitionBy(by).orderBy("_chunk")
    carry = heads.select(
        "_chunk", by, *[F.lead(F.col(f"_head._v{i}")).over(by_chunk).alias(f"_carry_{v}") for i, v in enumerate(values)]
    )
    joined = with_next.join(carry, ["_chunk", by], "left")
    out = [
        F.when(F.col("_chunk_last"), F.col(f"_carry_{v}")).otherwise(F.col(f"_next_{v}")).alias(f"next_{v}")
        for v in values
    ]
    return joined.select(*df.columns, *out)


def count_before_in_group(
    counts: DataFrame,
    by: str,
    value: str,
    weight: str,
    partitions: int | None = None,
) -> DataFrame:
    """For rows of distinct (group, value) with a ``weight``, the total weight of smaller values.

    Adds ``weight_before``: the sum of ``weight`` over rows of the same group
    with a strictly smaller ``value`` (values are distinct within a group).
    """
    chunks = _chunked(counts, by, [value], partitions)
    local = Window.partitionBy("_chunk", by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local_before = chunks.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    totals = chunks.groupBy("_chunk", by).agg(F.sum(weight).alias("_total"))
    earlier = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", by, F.sum("_total").over(earlier).alias("_offset"))
    joined = local_before.join(offsets, ["_chunk", by], "left")
    total: Column = F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))
    return joined.select(*counts.columns, total.cast("bigint").alias("weight_before"))
