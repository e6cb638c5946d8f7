"""Cleaning and publishing of registry rows.

``clean`` keeps rows that carry every key field and parses the numeric text
fields; ``publish`` turns clean rows into the NULL-free typed table that is
stored. Both are single narrow projections (one ``select`` each), so they
fuse with the scan into one code-generated stage and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from building_analytics.functions.parsing import (
    is_valid_year,
    read_coordinate,
    read_house_id,
    read_population,
    read_square,
    valid_year,
)
from building_analytics.schema import (
    CLEAN_COLUMNS,
    KEY_COLUMNS,
    PUBLISH_DEFAULTS,
    PUBLISH_YEAR_MAX,
    PUBLISH_YEAR_MIN,
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
    REGISTRY_COLUMNS,
    TEXT_COLUMNS,
)

# Readers of the numeric registry fields, by column.
NUMERIC_READERS = {
    "house_id": read_house_id,
    "latitude": read_coordinate,
    "longitude": read_coordinate,
    "square": read_square,
    "population": read_population,
    "communal_service_id": read_coordinate,
}


def has_keys(cols: list[str] = KEY_COLUMNS) -> Column:
    """True when every column in ``cols`` is non-NULL (empty text counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_missing(df: DataFrame, cols: list[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; repeated rows stay."""
    return df.filter(has_keys(cols))


def parse_fields(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse the registry's text fields into the clean registry's thirteen typed columns.

    The raw year is kept as text and its validated reading is added as
    ``maintenance_year_int``; free-text columns are copied unchanged. Columns
    named in ``keep`` are carried in front unchanged.
    """
    exprs = {
        "maintenance_year": F.col("maintenance_year"),
        "maintenance_year_int": valid_year("maintenance_year"),
    }
    for c, reader in NUMERIC_READERS.items():
        exprs[c] = reader(F.col(c))
    return df.select(*(keep or []), *[exprs.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def clean(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The clean registry: rows with all key fields, parsed into typed columns."""
    return parse_fields(drop_missing(raw), keep)


NUMERIC_PUBLISHED = ("latitude", "longitude", "square", "communal_service_id")


def select_published(clean_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The twelve published columns in order, the validated year in place of the raw one."""
    cols = [F.col("maintenance_year_int").alias(c) if c == "maintenance_year" else F.col(c) for c in PUBLISHED_COLUMNS]
    return clean_df.select(*(keep or []), *cols)


def keep_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Rows whose ``col`` lies within lo..hi inclusive."""
    return df.filter(F.col(col).between(lo, hi))


def keep_above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``threshold``."""
    return df.filter(F.col(col) > threshold)


def fill_numeric_defaults(df: DataFrame) -> DataFrame:
    """NULL (and NaN for doubles) becomes 0 in the six numeric published columns."""
    exprs = {}
    for c in ("house_id", "population", *NUMERIC_PUBLISHED):
        e = F.nanvl(F.col(c), F.lit(None).cast("double")) if c in NUMERIC_PUBLISHED else F.col(c)
        exprs[c] = F.coalesce(e, F.lit(PUBLISH_DEFAULTS[c]))
    return df.withColumns(exprs)


def fill_text_defaults(df: DataFrame) -> DataFrame:
    """NULL becomes empty text in the five free-text columns; nothing is trimmed."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS})


def conform_types(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cast to the stored types: ints, doubles, and the year as plain decimal text."""
    exprs = []
    for f in PUBLISHED_SCHEMA.fields:
        e = F.col(f.name).cast(f.dataType)
        if f.name == "maintenance_year":
            e = F.coalesce(e, F.lit(""))
        exprs.append(e.alias(f.name))
    return df.select(*(keep or []), *exprs)


def publish(clean_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The publishable table: years 1970..2025 only, year as text, no NULLs.

    Numeric NULL and NaN become 0, text NULL becomes empty text; nothing is
    trimmed or re-cased. Rows whose year fell back to 1900 are never kept.
    The steps are separate operators; Catalyst collapses them into one
    filter and one projection.
    """
    projected = select_published(clean_df, keep)
    kept = keep_range(projected, "maintenance_year", PUBLISH_YEAR_MIN, PUBLISH_YEAR_MAX)
    return conform_types(fill_text_defaults(fill_numeric_defaults(kept)), keep)


def missing_fields(cols: list[str] = KEY_COLUMNS) -> Column:
    """Names of the NULL columns among ``cols``, comma-joined in that order; NULL if none."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.when(names != "", names)


def rejected_rows(raw: DataFrame, cols: list[str] = KEY_COLUMNS) -> DataFrame:
    """Rows that cleaning drops, unchanged, with the names of their missing key fields."""
    return raw.filter(~has_keys(cols)).select(*REGISTRY_COLUMNS, missing_fields(cols).alias("missing_fields"))


def _year_failed(c: str = "maintenance_year") -> Column:
    return F.col(c).isNotNull() & ~is_valid_year(c)


def _number_failed(c: str) -> Column:
    return F.col(c).isNotNull() & NUMERIC_READERS[c](F.col(c)).isNull()


def parse_failures(raw_clean: DataFrame) -> DataFrame:
    """Present values that could not be read, by column and raw text, with counts.

    ``raw_clean`` is the raw registry after ``drop_missing`` (text columns).
    The check for all six numeric columns and the year happens in one pass:
    each row yields an array of its failures, which is exploded and counted
    with a partial (map-side) aggregation.
    """
    checked = ["house_id", "latitude", "longitude", "maintenance_year", "square", "population", "communal_service_id"]
    failures = []
    for c in checked:
        failed = _year_failed(c) if c == "maintenance_year" else _number_failed(c)
        failures.append(F.when(failed, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))))
    per_row = raw_clean.select(F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("f"))
    return (
        per_row.groupBy(F.col("f.column_name").alias("column_name"), F.col("f.raw_value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def input_quality(raw: DataFrame) -> DataFrame:
    """Per column of the raw registry: NULL values and present values that cannot be read.

    One aggregation computes all 24 counts in a single scan; ``unpivot`` then
    turns the one wide row into twelve rows.
    """
    aggs = []
    for c in REGISTRY_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if c == "maintenance_year":
            bad = _year_failed(c)
        elif c in NUMERIC_READERS:
            bad = _number_failed(c)
        else:
            bad = F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{c}__invalid"))
    wide = raw.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("pos"),
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_count"),
                    F.col(f"{c}__invalid").alias("invalid_count"),
                )
                for i, c in enumerate(REGISTRY_COLUMNS)
            ]
        )
    )
    return wide.select(stacked).select("column_name", "null_count", "invalid_count")


def region_quality(raw_clean: DataFrame, by: str = "region") -> DataFrame:
    """Per region of the kept rows: how many buildings lack a usable year, area, residents or position.

    ``raw_clean`` is the raw registry after ``drop_missing`` (text columns), so
    a value that is present but unreadable can be told from a missing one.
    One grouped aggregation; every count is a partial aggregate.
    """
    lat, lon = read_coordinate_pair()
    unusable_position = lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0)
    return raw_clean.groupBy(by).agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count_if(~is_valid_year("maintenance_year")).alias("fallback_years"),
        F.count_if(read_square(F.col("square")).isNull()).alias("unreadable_areas"),
        F.count_if(F.col("population").isNull()).alias("missing_residents"),
        F.count_if(F.col("population").isNotNull() & read_population(F.col("population")).isNull()).alias("unreadable_residents"),
        F.count_if(unusable_position).alias("unusable_positions"),
    )


def read_coordinate_pair() -> tuple[Column, Column]:
    """The parsed latitude and longitude of a raw row."""
    return read_coordinate(F.col("latitude")), read_coordinate(F.col("longitude"))
