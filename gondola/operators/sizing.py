"""Size-based heuristics for broadcasting and partitioning."""

from __future__ import annotations

import math
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum compressed input per task. Below this, task overhead outweighs the gain in parallelism.
_MIN_TASK_BYTES = 256 * 1024
# A task can sort or aggregate this many rows in memory, even with every dimension's string columns joined.
_ROWS_PER_TASK = 500_000
_BLOCK_BITS = 9
_TEXT_BYTES_CACHE: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, or an upper bound for derived data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _measure_text_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of the columns containing strings. Cached per DataFrame because it runs a job."""
    if df not in _TEXT_BYTES_CACHE:
        size_exprs = [
            F.sum(F.octet_length(df[name].cast("string")))
            for name, dtype in df.dtypes
            if "string" in dtype
        ]
        _TEXT_BYTES_CACHE[df] = (
            sum(filter(None, df.agg(*size_exprs).first())) if size_exprs else 0
        )
    return _TEXT_BYTES_CACHE[df]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the estimated size and the uncompressed strings fit the broadcast threshold.

    File size alone is not enough, because repetitive strings can compress 1000x.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return estimate_size_bytes(df) <= threshold and _measure_text_bytes(df) <= threshold


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan only filters, projects and unions file scans, making it cheap to recompute."""

    def is_scan_only(plan) -> bool:
        if plan.nodeName() not in ("Project", "Filter", "Union"):
            return plan.nodeName() == "LogicalRelation"
        children = plan.children()
        return all(
            is_scan_only(children.apply(index)) for index in range(children.size())
        )

    return is_scan_only(df._jdf.queryExecution().optimizedPlan())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def partitions_for(df: DataFrame, weight_col: str | None = None) -> int:
    """Return a partition count that uses the available cores and caps rows per partition. Runs a job to count rows.

    The session's shuffle partition count does not scale with the data, and prices compress too well to size by bytes.
    If ``weight_col`` is given, its sum is used as the row count.
    """
    spark = df.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    row_count = (
        (df.agg(F.sum(weight_col)).first()[0] or 0) if weight_col else df.count()
    )
    return max(min_partitions, math.ceil(row_count / _ROWS_PER_TASK))


def coalesce_small_scan(df: DataFrame) -> DataFrame:
    """Coalesce a small file scan to one partition so it can be aggregated and sorted without a shuffle.

    Any other input is returned unchanged.
    """
    return (
        df.coalesce(1)
        if estimate_size_bytes(df) <= _MIN_TASK_BYTES and is_plain_scan(df)
        else df
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with far fewer splits than cores, ahead of expensive per-row work.

    The typical case is a single highly compressed file; any other input is returned unchanged. Rows are
    distributed in contiguous blocks, which avoids a sort and preserves locality for compression.
    """
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_TASK_BYTES,
    )
    if (
        num_tasks <= 2
        or not is_plain_scan(df)
        or num_tasks <= 2 * df.rdd.getNumPartitions()
    ):
        return df
    return df.repartition(
        num_tasks, F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    )
