"""Column lists and Spark schemas of the building registry at each stage.

The registry is one flat table with a row per building record. It passes
through three stages:

* raw: the twelve registry fields exactly as delivered, all text;
* clean: rows with the key fields present, numbers and the year parsed;
* published: the typed table that is stored, free of NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve registry fields, in the order of the registry export.
REGISTRY_COLUMNS = [
    "house_id",
    "latitude",
    "longitude",
    "maintenance_year",
    "square",
    "population",
    "region",
    "locality_name",
    "address",
    "full_address",
    "communal_service_id",
    "description",
]

# The eleven fields a change message carries besides the house id.
FIELD_COLUMNS = REGISTRY_COLUMNS[1:]

# A row missing any of these is dropped by cleaning.
KEY_COLUMNS = ["maintenance_year", "square", "region", "full_address"]

# Free-text columns that are copied, never parsed.
TEXT_COLUMNS = ["region", "locality_name", "address", "full_address", "description"]

# Construction years outside this range fall back to FALLBACK_YEAR.
VALID_YEAR_MIN = 1800
VALID_YEAR_MAX = 2025
FALLBACK_YEAR = 1900

# Only buildings from these years are published.
PUBLISH_YEAR_MIN = 1970
PUBLISH_YEAR_MAX = 2025

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTRY_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.IntegerType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("maintenance_year", T.StringType(), True),
        T.StructField("maintenance_year_int", T.IntegerType(), True),
        T.StructField("square", T.DoubleType(), True),
        T.StructField("population", T.IntegerType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("locality_name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("full_address", T.StringType(), True),
        T.StructField("communal_service_id", T.DoubleType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.IntegerType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("maintenance_year", T.StringType(), False),
        T.StructField("square", T.DoubleType(), False),
        T.StructField("population", T.IntegerType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("locality_name", T.StringType(), False),
        T.StructField("address", T.StringType(), False),
        T.StructField("full_address", T.StringType(), False),
        T.StructField("communal_service_id", T.DoubleType(), False),
        T.StructField("description", T.StringType(), False),
    ]
)

PUBLISHED_COLUMNS = [f.name for f in PUBLISHED_SCHEMA.fields]
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Value that replaces NULL (and NaN) in each published column.
PUBLISH_DEFAULTS = {
    "house_id": 0,
    "latitude": 0.0,
    "longitude": 0.0,
    "square": 0.0,
    "population": 0,
    "communal_service_id": 0.0,
    "region": "",
    "locality_name": "",
    "address": "",
    "full_address": "",
    "description": "",
}

# Database column types of the stored table where the JDBC dialect's default
# mapping is not wanted; unlisted text columns get the dialect's unbounded text type.
JDBC_COLUMN_TYPES = "house_id INTEGER, population INTEGER, maintenance_year VARCHAR(16)"

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("house_id", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in FIELD_COLUMNS]
)

SOURCE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("encoding", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)
