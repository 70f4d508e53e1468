"""Distributed row numbering and prefix sums.

An unpartitioned window would move every row to a single task. Instead, the rows are range-partitioned
and sorted, and each partition's local result is offset by the totals of the preceding partitions. The
sorted rows are materialized first, so a task retry cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gondola.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID above them.
ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Sort and add the ``_partition`` ID, local ``_row`` index and total weight of earlier partitions (``_before``)."""
    observation = Observation()
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_partition": F.spark_partition_id(), "_row": row_index_in_partition()}
    )
    sorted_df = materialize(
        sorted_df.observe(observation, F.max("_partition").alias("last"))
    )
    last_partition = observation.get["last"]
    totals = (
        dict(sorted_df.groupBy("_partition").agg(F.sum(weight)).collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (totals.get(partition, 0) for partition in range(last_partition or 0)),
        initial=0,
    )
    sorted_df = sorted_df.withColumn(
        "_before",
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"),
    )
    # limit(0) tells the optimizer that the result is empty, which saves the caller a job.
    return sorted_df.limit(0) if last_partition is None else sorted_df


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add the bigint column ``output_col``, with consecutive row numbers from ``start`` in the given order."""
    row_number = F.col("_before") + F.col("_row") + start
    return _sort_with_partition_offsets(df, order_by, F.lit(1)).select(
        *df.columns, row_number.alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add the bigint column ``output_col``: the sum of a non-null integer ``weight`` over all preceding rows."""
    running_total = F.sum(weight).over(Window.partitionBy("_partition").orderBy("_row"))
    return _sort_with_partition_offsets(df, order_by, weight).select(
        *df.columns, (F.col("_before") + running_total - weight).alias(output_col)
    )
