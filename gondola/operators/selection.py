"""Column projection, row filtering and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import month_start


def extract(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str] | None = None,
    where: Column | str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Filter a DataFrame and select ``columns``, given as a list or as a mapping from old names to new ones.

    The filter is applied first, so it may reference columns that are not returned.
    """
    if where is not None:
        df = df.filter(where)
    if isinstance(columns, Mapping):
        df = df.select(*(F.col(old).alias(new) for old, new in columns.items()))
    elif columns is not None:
        df = df.select(*columns)
    return df.distinct() if distinct else df


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Each task shuffles one row per key, regardless of skew."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.max)


def collect_distinct_months(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the start date of each distinct month in a date column, in ascending order."""
    return sorted(
        row.month_start
        for row in df.select(month_start(date_col)).distinct().dropna().collect()
    )
