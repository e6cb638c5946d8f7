"""Column expressions that read the registry's dirty text fields.

All readers are built from Spark built-ins (regular expressions and
``try_cast``), so they run inside whole-stage code generation and behave the
same with ANSI mode on or off. Each reader first checks the text against an
explicit pattern and only then casts it: Spark's own casts accept more than
the registry's rules allow (edge tabs and line feeds, ``1.5d``, ``Infinity``)
and, with ANSI on, throw on junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from building_analytics.schema import FALLBACK_YEAR, VALID_YEAR_MAX, VALID_YEAR_MIN

# Exactly four ASCII digits, optionally followed by one line feed.
YEAR_PATTERN = r"^[0-9]{4}\n?\z"

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# An integer with an optional fraction; group 1 is the integer part.
INTEGER_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]*)?\z"

# White space at either end of a text.
EDGE_SPACE_PATTERN = r"^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: Column | str, chars: str = " ") -> Column:
    """Delete every occurrence of each character in ``chars``."""
    pattern = "[" + "".join("\\x{%x}" % ord(ch) for ch in chars) + "]"
    return F.regexp_replace(_col(c), pattern, "")


def trim_edges(c: Column | str) -> Column:
    """Remove white space (space, tab, line breaks, form feed) at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def is_valid_year(c: Column | str, lo: int = VALID_YEAR_MIN, hi: int = VALID_YEAR_MAX) -> Column:
    """True when the text is four ASCII digits (one trailing line feed allowed) within lo..hi.

    NULL text gives false, never NULL, so the result can be summed or filtered.
    """
    c = _col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    return F.coalesce(c.rlike(YEAR_PATTERN) & year.between(lo, hi), F.lit(False))


def valid_year(
    c: Column | str,
    lo: int = VALID_YEAR_MIN,
    hi: int = VALID_YEAR_MAX,
    fallback: int | None = FALLBACK_YEAR,
) -> Column:
    """The construction year if the text is a valid year, else ``fallback``.

    A malformed year, a two-digit year, a range such as ``1965-1970``, a year
    with a suffix or full-width digits and a year outside lo..hi all give the
    fallback (1900 by default, so such buildings still count in the statistics).
    """
    c = _col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    fb = F.lit(fallback).cast("int")
    return F.when(is_valid_year(c, lo, hi), year).otherwise(fb)


def parse_decimal(c: Column | str, strip: str | None = None, trim: bool = False) -> Column:
    """Read a decimal number (or the text ``NaN``) as a double; anything else is NULL.

    ``strip`` lists characters deleted everywhere first (the registry deletes
    U+0020 digit grouping from areas); ``trim`` removes edge white space.
    Decimal commas, no-break spaces, dashes and unit suffixes give NULL.
    """
    c = _col(c)
    if strip:
        c = strip_chars(c, strip)
    if trim:
        c = trim_edges(c)
    readable = c.rlike(DECIMAL_PATTERN) | (c == F.lit("NaN"))
    return F.when(readable, c.try_cast("double"))


def parse_integer(c: Column | str, strip: str | None = None, trim: bool = False) -> Column:
    """Read an integer with an optional fraction, truncated toward zero, as a 32-bit int.

    NULL when the text is unreadable or the integer part does not fit 32 bits.
    """
    c = _col(c)
    if strip:
        c = strip_chars(c, strip)
    if trim:
        c = trim_edges(c)
    return F.regexp_extract(c, INTEGER_PATTERN, 1).try_cast("int")


def read_house_id(c: Column | str = "house_id") -> Column:
    """The integer reading of a house id: edge white space trimmed, inner spaces kept.

    ``' 12'`` and ``'12.0'`` both read as 12; a blank id reads as NULL.
    """
    return parse_integer(c, trim=True)


def read_square(c: Column | str = "square") -> Column:
    """Floor area: U+0020 grouping removed, then a decimal number or NaN."""
    return parse_decimal(c, strip=" ")


def read_population(c: Column | str = "population") -> Column:
    """Residents: U+0020 grouping removed, then an integer (fraction truncated)."""
    return parse_integer(c, strip=" ")


def read_coordinate(c: Column | str) -> Column:
    """A coordinate or account number: trimmed text read as a decimal number."""
    return parse_decimal(c, trim=True)


def decade(c: Column | str, width: int = 10) -> Column:
    """The value rounded down to a multiple of ``width``, as an int."""
    return (F.floor(_col(c) / width) * width).cast("int")
