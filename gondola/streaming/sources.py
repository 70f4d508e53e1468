"""Streaming file sources. Files must appear atomically, for example by being renamed into place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gondola.schemas import STAGED_SURVEY_SCHEMA
from gondola.sources.delimited import line_columns


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_staged_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream staged price rows from Parquet files under ``input_dir``, oldest file first."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(STAGED_SURVEY_SCHEMA)
        .parquet(input_dir)
    )


def read_raw_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from raw text files under ``input_dir``, oldest file first."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .select(*line_columns(), split_start)
    )
