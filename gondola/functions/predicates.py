"""Null-safe predicates that always evaluate to true or false."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_positive(*column_names: str) -> Column:
    """Check that all columns are non-null and positive. For surrogate keys, this excludes reserved members."""
    return all_of(F.col(name).isNotNull() & (F.col(name) > 0) for name in column_names)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case. ``%`` and ``_`` are matched literally."""
    return text.isNotNull() & F.lower(text).contains(F.lower(F.lit(substring)))


def _isin_null_safe(column: Column, values: Collection) -> Column:
    is_listed = column.isNotNull() & column.isin(
        [value for value in values if value is not None]
    )
    return is_listed | column.isNull() if None in values else is_listed


@dataclass(frozen=True)
class Selection:
    """A report filter that includes or excludes the listed values. Null is treated as a regular value."""

    values: tuple = ()
    exclude: bool = True

    def keeps(self, column_name: str) -> Column:
        if not self.values:
            return F.lit(self.exclude)
        is_listed = _isin_null_safe(F.col(column_name), self.values)
        return ~is_listed if self.exclude else is_listed


ALL = Selection()


def only(*values) -> Selection:
    return Selection(values, exclude=False)


def all_except(*values) -> Selection:
    return Selection(values, exclude=True)
