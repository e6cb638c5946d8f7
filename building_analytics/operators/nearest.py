"""Nearest neighbours on the sphere, found by narrowing down grid cells.

Positions become points of the unit sphere in three dimensions, where the date line and the
poles are places like any other. The space is divided into cubes, each of them into smaller
cubes, and so on. Every cube knows the box around its points and one of them.

A search starts at the whole sphere and goes down level by level. A point inside a cube bounds
the distance to the nearest one from above, the boxes bound it from below, and only
cubes that can still hold the nearest point are opened. So each search looks at a few cubes
per level, be its surroundings dense or empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.sources.tables import shared_dir

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")
#: Each cube has 8 parts per axis. The smallest cubes, of level 6, are about 50 metres wide.
_BITS, _LEVELS = 3, 6
#: Levels up to this one have at most a few ten thousand cubes on the sphere's surface, so they are broadcast.
_SMALL_LEVELS = 2


def has_position(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Whether a row has usable coordinates; 0 marks a missing one."""
    usable = lambda c, limit: F.coalesce(F.col(c).between(-limit, limit) & (F.col(c) != 0) & ~F.isnan(c), F.lit(False))
    return usable(lat, 90.0) & usable(lon, 180.0)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_KM)


def _on_sphere(df: DataFrame, lat: str, lon: str) -> DataFrame:
    phi, lam = F.radians(lat), F.radians(lon)
    return df.withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)})


def _cube(level: int) -> Column:
    """Number of the cube of ``level`` that holds the point."""
    parts = 1 << (_BITS * level)
    place = lambda axis: F.least(F.floor((F.col(axis) + 1.0) * (parts / 2)), F.lit(parts - 1)).cast("long")
    return reduce(lambda key, axis: key * parts + place(axis), _AXES, F.lit(0).cast("long"))


def _squares(terms: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [t * t for t in terms]))


def _openings(points: DataFrame, level: int) -> DataFrame:
    """Each cube above ``level`` with the cubes in it: ``parts`` of number, box and one point."""
    box = [f(a).alias(f"{n}_{a}") for a in _AXES for n, f in (("low", F.min), ("high", F.max))]
    cubes = points.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("part")).agg(*box, F.min(F.struct(*_AXES)).alias("one"))
    return cubes.groupBy("cube").agg(F.collect_list(F.struct("part", "one", *[f"{n}_{a}" for a in _AXES for n in ("low", "high")])).alias("parts"))


def nearest(searches: DataFrame, points: DataFrame, value: str, margin_km: float = 0.0, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """The nearest of ``points`` for every distinct position in ``searches``, exactly and however far.

    Returns the position, ``distance_km`` and ``value``, the smallest one among all points that are at most ``margin_km``
    farther away than the nearest. Both tables need usable coordinates (``has_position``). Without
    points there are no rows.
    """
    shared_dir(searches.sparkSession)
    margin = margin_km / EARTH_KM + 1e-12
    known = _on_sphere(points.groupBy(lat, lon).agg(F.min(value).alias(value)), lat, lon).checkpoint()
    asked = _on_sphere(searches.select(lat, lon).distinct(), lat, lon)
    position = [lat, lon, *_AXES]
    open_cubes = asked.select(*position, F.lit(0).cast("long").alias("cube"), F.lit(3.0).alias("bound"))
    for level in range(1, _LEVELS + 1):
        openings = _openings(known, level)
        parts = open_cubes.join(F.broadcast(openings) if level <= _SMALL_LEVELS else openings, "cube")
        away = lambda p: _squares([F.greatest(p[f"low_{a}"] - F.col(a), F.col(a) - p[f"high_{a}"], F.lit(0.0)) for a in _AXES])
        to_one = lambda p: _squares([p["one"][a] - F.col(a) for a in _AXES])
        seen = parts.withColumn("bound", F.least("bound", F.array_min(F.transform("parts", to_one))))
        near = F.filter(F.transform("parts", lambda p: F.struct(away(p).alias("away"), p["part"].alias("part"))), lambda p: p["away"] <= F.col("bound") + margin)
        merged = seen.withColumn("near", near).groupBy(*position).agg(F.min("bound").alias("bound"), F.flatten(F.collect_list("near")).alias("near"))
        left = F.filter("near", lambda p: p["away"] <= F.col("bound") + margin)
        open_cubes = merged.select(*position, "bound", F.explode(F.transform(left, lambda p: p["part"])).alias("cube"))
        if level > _SMALL_LEVELS:
            open_cubes = open_cubes.checkpoint()

    inside = known.select(_cube(_LEVELS).alias("cube"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), value)
    pairs = open_cubes.join(inside, "cube").select(lat, lon, value, distance_km(F.col(lat), F.col(lon), F.col("_lat"), F.col("_lon")).alias("distance_km"))
    closest = pairs.withColumn("_least", F.min("distance_km").over(Window.partitionBy(lat, lon)))
    level_with = closest.filter(F.col("distance_km") <= F.col("_least") + margin_km)
    return level_with.groupBy(lat, lon).agg(F.min("distance_km").alias("distance_km"), F.min(value).alias(value))


def towns_from_neighbours(clean_df: DataFrame) -> DataFrame:
    """A town for every building that has a position but no town: that of the nearest building with one.

    Buildings within a metre of the nearest count as equally near; of their towns the first in
    code-point order is taken. Without any neighbour, town and distance are NULL.
    """
    placed = clean_df.filter(has_position()).select("house_id", "full_address", "latitude", "longitude", "locality_name")
    named = F.coalesce(F.col("locality_name").rlike(r"(?U)[^\s]"), F.lit(False))
    missing = placed.filter(~named).drop("locality_name")
    found = nearest(missing, placed.filter(named), "locality_name", margin_km=0.001)
    return missing.join(found, ["latitude", "longitude"], "left").select(
        "house_id", "full_address", "latitude", "longitude", "locality_name", "distance_km"
    )
