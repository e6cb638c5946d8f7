"""Consolidated buildings, and rows that cleaning drops but whose missing field their other fields tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from building_analytics.functions.parsing import valid_year
from building_analytics.functions.text import address_key, name_key
from building_analytics.operators.cleaning import NUMERIC_READERS, missing_fields, parse_fields, rejected_rows
from building_analytics.schema import REGISTRY_COLUMNS

_EDGES = r"(?U)^\s+|\s+\z"


def _stripped(c: str) -> Column:
    return F.regexp_replace(c, _EDGES, "")


def building_master(registry: DataFrame) -> DataFrame:
    """One record per address from all registry rows there.

    ``registry`` is the merged registry with ``last_changed_at``. Every column comes from the row changed last (then the one
    with the largest id) that has a value in it; of rows equal in both, the smallest value counts. Zero,
    NaN, blank texts and unusable years are no values. A position is one value. Rows without an address, or
    with one without digits, are left out.
    """
    number = lambda c: F.nullif(F.nanvl(NUMERIC_READERS[c](F.col(c).cast("string")).cast("double"), F.lit(0.0)), F.lit(0.0))
    text = lambda c: F.when(_stripped(c) != "", F.col(c))
    latitude, longitude = number("latitude"), number("longitude")
    values = {
        "house_id": number("house_id").cast("int"),
        "full_address": text("full_address"),
        "region": text("region"),
        "locality_name": text("locality_name"),
        "position": F.when(latitude.isNotNull() & longitude.isNotNull(), F.struct(latitude.alias("latitude"), longitude.alias("longitude"))),
        "maintenance_year": valid_year("maintenance_year", fallback=None),
        "square": number("square"),
        "population": number("population").cast("int"),
        "description": text("description"),
    }
    rank = [F.col("last_changed_at").alias("_changed"), F.col("house_id").alias("_house")]
    keyed = registry.select(address_key("full_address").alias("address_key"), *rank, *[v.alias(c) for c, v in values.items()])
    keyed = keyed.filter(F.col("address_key").rlike("[0-9]"))
    per_rank = keyed.groupBy("address_key", "_changed", "_house").agg(F.count(F.lit(1)).alias("records"), *[F.min(c).alias(c) for c in values])
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("_changed", "_house", F.col(c).alias("value"))))["value"].alias(c)
    merged = per_rank.groupBy("address_key").agg(F.sum("records").alias("records"), *[latest(c) for c in values])
    columns = [c for name in values for c in (["position.latitude", "position.longitude"] if name == "position" else [name])]
    return merged.select("address_key", "records", *columns)


def region_spellings(registry: DataFrame) -> DataFrame:
    """The most frequent spelling of every region (of equally frequent ones the smallest), by region key."""
    counts = registry.filter("region is not null").groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    keyed = counts.select(name_key("region").alias("region_key"), F.struct((-F.col("n")).alias("n"), "region").alias("spelling"))
    return keyed.filter("region_key != ''").groupBy("region_key").agg(F.min("spelling")["region"].alias("found_region"))


def fill_missing_field(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that lack only the region or only the full address, completed where their other fields tell it; and the others.

    A region is the start of the full address, behind the postcode, if the registry knows a region
    of that name. An address is made of region, town and street if the row has all three. Returns raw rows with
    ``filled_field``, and the remaining rejected rows as ``rejected_rows`` gives them.
    """
    rejected = rejected_rows(registry)
    start = F.regexp_extract("full_address", r"(?U)^\s*(?:[0-9]{6},)?([^,]*)", 1)
    placed = rejected.withColumn("_key", F.when(F.col("missing_fields") == "region", name_key(start)))
    # Rows without a key bypass the join.
    found = placed.filter("_key is not null").join(region_spellings(registry).withColumnRenamed("region_key", "_key"), "_key", "left")
    named = found.unionByName(placed.filter("_key is null"), allowMissingColumns=True)

    places = ["region", "locality_name", "address"]
    whole = F.when(F.forall(F.array(*[F.coalesce(_stripped(c), F.lit("")) for c in places]), lambda t: t != ""), F.concat_ws(", ", *[_stripped(c) for c in places]))
    filled = named.withColumns(
        {
            "region": F.coalesce("region", "found_region"),
            "full_address": F.when(F.col("missing_fields") == "full_address", whole).otherwise(F.col("full_address")),
        }
    )
    complete = missing_fields().isNull()
    recovered = filled.filter(complete).select(F.col("missing_fields").alias("filled_field"), *REGISTRY_COLUMNS)
    return recovered, filled.filter(~complete).select(*REGISTRY_COLUMNS, "missing_fields")


def recovered_rows(filled: DataFrame) -> DataFrame:
    """Completed rows as cleaning reads them."""
    return parse_fields(filled, keep=["filled_field"])
