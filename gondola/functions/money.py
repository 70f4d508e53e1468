"""Arithmetic and formatting for prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_from_total(total: Column, count: Column) -> Column:
    """Compute the mean from an exact sum of prices. Returns null if the count is 0.

    Uses a single division on whole cents, so the result is independent of row order and groups
    with mathematically equal means compare equal.
    """
    return F.try_divide((total * 100).cast("double"), count * 100)


def mean_price(price: Column | str) -> Column:
    """Return an aggregate expression for the unweighted mean of the non-null prices."""
    return mean_from_total(F.sum(price), F.count(price))


def decimal_literal(value: float | Decimal) -> Column:
    """Build a decimal literal, avoiding floating-point error in thresholds such as 0.9 times a price."""
    return F.lit(Decimal(str(value)))


def currency_text(price: Column) -> Column:
    """Format a price as Brazilian currency, e.g. 1234.5 becomes ``R$ 1.234,50``."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(price, 2), ",.", ".,"))
