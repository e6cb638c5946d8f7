"""Density clustering of building coordinates on a grid.

Coordinates are snapped to square grid cells. A cell with at least
``min_points`` buildings is dense; dense cells that touch (the eight
neighbours) form one cluster, found with the connected-components routine.
Each dense cell emits its eight neighbour keys, so the edge list grows
linearly with the number of dense cells and never pairs buildings.

Buildings outside dense cells are noise. Independently of the grid, each
town's robust centre (median latitude and longitude) and radius (median
distance from the centre) are computed; a building far outside its town's
radius, or one with missing or zero coordinates, is flagged as possibly
misplaced. This flag does not depend on how far the grid clusters spread as
the registry grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.operators.components import connected_components

_SPAN = 10_000_000  # cell keys: lat_index * _SPAN + lon_index


def cell_key(lat: F.Column, lon: F.Column, size: float) -> F.Column:
    """Integer key of the grid cell holding (lat, lon)."""
    li = F.floor((lat + 90.0) / size).cast("long")
    lo = F.floor((lon + 180.0) / size).cast("long")
    return li * _SPAN + lo


def town_centres(located: DataFrame, min_rows: int = 5) -> DataFrame:
    """Median position and median distance from it for every town with ``min_rows`` located buildings."""
    rows = located.filter("_has_xy")
    centre = rows.groupBy("region", "locality_name").agg(
        F.percentile_approx("latitude", 0.5, 1000).alias("_lat0"),
        F.percentile_approx("longitude", 0.5, 1000).alias("_lon0"),
        F.count(F.lit(1)).alias("_rows"),
    ).filter(F.col("_rows") >= min_rows)
    with_centre = rows.join(centre, ["region", "locality_name"])
    dx = (F.col("longitude") - F.col("_lon0")) * F.cos(F.radians("_lat0"))
    dy = F.col("latitude") - F.col("_lat0")
    radius = with_centre.groupBy("region", "locality_name").agg(
        F.percentile_approx(F.sqrt(dx * dx + dy * dy), 0.5, 1000).alias("_radius")
    )
    return centre.join(radius, ["region", "locality_name"]).select("region", "locality_name", "_lat0", "_lon0", "_radius")


def coordinate_clusters(
    clean_df: DataFrame,
    cell_size: float = 0.25,
    min_points: int = 3,
    far_factor: float = 5.0,
    min_radius: float = 0.05,
) -> DataFrame:
    """Cluster id, cluster size and misplacement flag for every clean building.

    ``far_factor`` times a town's radius (but at least ``min_radius`` degrees)
    is how far from its town's centre a building may lie before it counts as
    misplaced.
    """
    located = clean_df.withColumn(
        "_has_xy",
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
        & ~((F.col("latitude") == 0) | (F.col("longitude") == 0)),
    ).withColumn("_cell", F.when(F.col("_has_xy"), cell_key(F.col("latitude"), F.col("longitude"), cell_size)))

    cells = located.filter(F.col("_cell").isNotNull()).groupBy("_cell").agg(F.count(F.lit(1)).alias("_points"))
    dense = cells.filter(F.col("_points") >= min_points).select(F.col("_cell").alias("id"))
    offsets = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)]
    neighbours = dense.select(
        F.col("id").alias("src"),
        F.explode(F.array(*[F.col("id") + F.lit(a * _SPAN + b) for a, b in offsets])).alias("dst"),
    )
    edges = neighbours.join(dense.withColumnRenamed("id", "dst"), "dst").select("src", "dst")
    labels = connected_components(dense, edges).select(F.col("id").alias("_cell"), F.col("label").alias("cluster_id"))

    clustered = located.join(labels, "_cell", "left")
    sizes = clustered.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id", "region").agg(F.count(F.lit(1)).alias("_n"))
    dominant = sizes.groupBy("cluster_id").agg(
        F.sum("_n").cast("bigint").alias("cluster_size"),
        F.max(F.struct("_n", "region")).getField("region").alias("cluster_region"),
    )
    out = clustered.join(dominant, "cluster_id", "left").join(town_centres(located), ["region", "locality_name"], "left")
    lat0 = F.col("_lat0")
    dx = (F.col("longitude") - F.col("_lon0")) * F.cos(F.radians(lat0))
    dy = F.col("latitude") - lat0
    far = F.sqrt(dx * dx + dy * dy) > F.greatest(F.col("_radius") * F.lit(far_factor), F.lit(min_radius))
    misplaced = ~F.col("_has_xy") | (F.col("_has_xy") & F.col("_radius").isNotNull() & far)
    return out.select(
        "house_id",
        "region",
        "latitude",
        "longitude",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(0)).cast("bigint").alias("cluster_size"),
        "cluster_region",
        F.col("cluster_id").isNull().alias("is_noise"),
        misplaced.alias("misplaced"),
    )
