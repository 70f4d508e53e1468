"""Small DataFrames built from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed log lines or job metrics in the plan as literals; ``createDataFrame`` would start Python workers."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(schema)
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
