"""Strict parsers for raw strings. Each returns null for null or malformed input and never raises.

Leading and trailing spaces are ignored. Values are validated with a regex before casting, because
Spark's casts also accept signs, exponents, tabs and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gondola.schemas import DATE, DOUBLE, LONG, MONEY

# Patterns for the accepted input formats.
CODE = r"[0-9]{1,18}([.]0)?"
AMOUNT_PATTERN = r"-?[0-9]{1,15}([.,][0-9]+)?"
QUANTITY_PATTERN = r"[0-9]+([.][0-9]+)?"
DAY_FIRST_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
OPTIONAL_TIME_PATTERN = r"( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def parse_code(text: Column) -> Column:
    """Parse an integer code. ``12``, ``0012`` and ``12.0`` (from spreadsheet exports) all parse to 12."""
    return F.when(
        _matches_pattern(text, CODE), F.substring_index(text, ".", 1).try_cast(LONG)
    )


def parse_price(text: Column) -> Column:
    """Parse a price with a decimal comma or point, rounding half up to cents. ``1.234,56`` returns null."""
    return F.when(
        _matches_pattern(text, AMOUNT_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast(MONEY),
    )


def _parse_day_first_date(text: Column) -> Column:
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.concat_ws("-", year, month, F.substring_index(text, "/", 1)).try_cast(DATE)


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in ``d/M/yyyy`` format."""
    return F.when(
        _matches_pattern(text, DAY_FIRST_DATE_PATTERN),
        _parse_day_first_date(F.trim(text)),
    )


def parse_dump_day(text: Column) -> Column:
    """Parse a valid calendar date in ``d/M/yyyy`` or ``yyyy-MM-dd`` format, dropping any trailing time."""
    date_text = F.substring_index(F.trim(text), " ", 1)
    return F.when(
        _matches_pattern(text, DAY_FIRST_DATE_PATTERN + OPTIONAL_TIME_PATTERN),
        _parse_day_first_date(date_text),
    ).when(
        _matches_pattern(text, ISO_DATE_PATTERN + OPTIONAL_TIME_PATTERN),
        date_text.try_cast(DATE),
    )


def _trim_pack_size(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t"))


def parse_pack_quantity(text: Column) -> Column:
    """Parse the quantity before a pack size's two-letter unit, e.g. 500 for ``500GR`` and 1.5 for ``1.5LT``."""
    pack_size = _trim_pack_size(text)
    quantity = F.left(pack_size, F.length(pack_size) - 2)
    return F.when(quantity.rlike(rf"\A{QUANTITY_PATTERN}\z"), quantity.try_cast(DOUBLE))


def parse_pack_unit(text: Column) -> Column:
    """Extract the two-letter unit suffix of a pack size, in upper case."""
    return F.upper(F.right(_trim_pack_size(text), F.lit(2)))
