"""Exact quantiles computed without collecting a group's rows in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.money import decimal_literal
from gondola.operators.numbering import number_rows


def compute_price_quantiles(
    df: DataFrame, keys: Sequence[str], price_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``observations``, ``min_price``, ``max_price`` and one exact decimal per named quantile.

    Quantile q lies at position q * (n - 1) of the sorted prices, with linear interpolation.
    The rows are first reduced to a count per price. Prices are whole cents, so that histogram does
    not grow with the number of rows, and only the histogram is sorted.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(price_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.orderBy(price_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        df.filter(F.col(price_col).isNotNull())
        .groupBy(*keys, price_col)
        .agg(F.count("*").alias("_copies"))
        .select(
            "*",
            F.sum("_copies").over(cumulative_window).alias("_through"),
            F.sum("_copies").over(full_window).alias("_total"),
        )
    )

    def quantile(q: float) -> Column:
        # Scale positions by the quantile's denominator to keep the per-price arithmetic in integers.
        numerator, denominator = Decimal(str(q)).as_integer_ratio()
        position = (F.col("_total") - 1) * numerator
        cumulative_count = F.col("_through") * denominator
        lower = F.min(F.when(cumulative_count > position, F.col(price_col)))
        upper = F.min(
            F.when(cumulative_count - denominator >= position, F.col(price_col))
        )
        return lower + (upper - lower) * F.max(position % denominator).cast(
            "int"
        ) * decimal_literal(1 / Decimal(denominator))

    return histogram.groupBy(*keys).agg(
        F.sum("_copies").alias("observations"),
        F.min(price_col).alias("min_price"),
        F.max(price_col).alias("max_price"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median``, for high-cardinality values where a histogram would not help.

    All rows are numbered in one distributed sort, and each group's middle rows are selected by row number.
    """
    numbered = number_rows(
        df.filter(F.col(value_col).isNotNull()).select(*keys, value_col),
        [*keys, value_col],
        "_number",
    )
    bounds_sum = F.min("_number") + F.max("_number")
    midpoints = numbered.groupBy(*keys).agg(
        F.array(F.shiftright(bounds_sum, 1), F.shiftright(bounds_sum + 1, 1)).alias(
            "_middles"
        )
    )
    middle_rows = numbered.join(
        midpoints.select(F.explode("_middles").alias("_number")), "_number"
    )
    return middle_rows.groupBy(*keys).agg(F.avg(value_col).alias("median"))
