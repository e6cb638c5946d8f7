"""Column-level readers and normalisers for registry text fields."""

from building_analytics.functions.parsing import (
    decade,
    is_valid_year,
    parse_decimal,
    parse_integer,
    read_coordinate,
    read_house_id,
    read_population,
    read_square,
    strip_chars,
    trim_edges,
    valid_year,
)

__all__ = [
    "decade",
    "is_valid_year",
    "parse_decimal",
    "parse_integer",
    "read_coordinate",
    "read_house_id",
    "read_population",
    "read_square",
    "strip_chars",
    "trim_edges",
    "valid_year",
]
