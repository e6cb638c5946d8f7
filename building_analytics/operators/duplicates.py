"""Repeated rows, reused ids and records that describe one building.

Exact repeats are found with grouped aggregations over all twelve raw
columns (Spark groups NULL with NULL). Copies collapse in the partial
aggregate of each task, so a row repeated a huge number of times costs one
row per task in the shuffle.

Records of one building are linked when they share an id or a full address;
the groups are the connected components of that relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.functions.parsing import read_house_id
from building_analytics.operators.components import connected_components
from building_analytics.schema import REGISTRY_COLUMNS


def distinct_rows(raw: DataFrame) -> DataFrame:
    """The raw registry with exact repeated rows removed (NULL equal to NULL)."""
    return raw.select(*REGISTRY_COLUMNS).distinct()


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Every distinct row that occurs two or more times, with its number of copies."""
    counted = raw.groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2)


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids carried by two or more raw rows: row count and number of distinct rows.

    Two aggregations: rows are first counted per (id, SHA-256 of the whole row),
    then per id, so long descriptions are never shuffled. Both aggregate partially
    inside each task, so neither a reused id nor a row with many copies
    concentrates raw rows in one task.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*REGISTRY_COLUMNS)), 256))
    keyed = raw.select(read_house_id("house_id").alias("_id"), digest.alias("_row")).filter(F.col("_id").isNotNull())
    per_row = keyed.groupBy("_id", "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("_id").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_id.filter(F.col("row_count") >= 2).select(F.col("_id").alias("house_id"), "row_count", "distinct_rows")


def same_building_groups(raw: DataFrame) -> DataFrame:
    """Group ids that share a full address, transitively; ``group_id`` is the group's smallest id.

    Ids sharing an address are linked to that address's smallest id (a star
    per address, never all pairs), so the edge list grows linearly with the
    registry even when many records share a placeholder address.
    """
    keyed = raw.select(read_house_id("house_id").alias("id"), "full_address").filter(F.col("id").isNotNull())
    vertices = keyed.select("id").distinct()
    pairs = keyed.filter(F.col("full_address").isNotNull()).distinct()
    hubs = pairs.groupBy("full_address").agg(F.min("id").alias("dst"))
    edges = pairs.join(hubs, "full_address").select(F.col("id").alias("src"), "dst").filter(F.col("src") != F.col("dst"))
    labels = connected_components(vertices, edges)
    return labels.select(F.col("id").cast("int").alias("house_id"), F.col("label").cast("int").alias("group_id"))
