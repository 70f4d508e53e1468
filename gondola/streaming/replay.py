"""Replay a staged table through a streaming job to backfill the job's tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gondola.concurrency import run_in_parallel
from gondola.functions.dates import timestamp_ntz_literal
from gondola.sources import files
from gondola.sources.scratch import new_scratch_path
from gondola.streaming.sources import read_staged_stream

# Each chunk is split into one file per core for parallel reads, unless files would have fewer rows than this.
_MIN_ROWS_PER_FILE = 20_000


def await_streams(query_or_queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for streaming queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        query_or_queries if isinstance(query_or_queries, list) else [query_or_queries]
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    staged: DataFrame,
    job: Callable[[DataFrame], StreamingQuery | list[StreamingQuery]],
    num_chunks: int = 2,
) -> None:
    """Replay the rows unchanged as a file stream, split into ``num_chunks`` equal intervals of ``received_at``.

    ``job`` is started once per chunk and terminates when it has caught up, so every run after the first
    resumes from the checkpoint.
    """
    spark = staged.sparkSession
    received_at = F.col("received_at")
    min_ts, max_ts, row_count = staged.agg(
        F.min(received_at), F.max(received_at), F.count("*")
    ).first()
    if min_ts == max_ts:
        num_chunks = 1
    boundaries = [
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * chunk / num_chunks)
        for chunk in range(1, num_chunks)
    ]
    rows_per_file = max(
        row_count // (num_chunks * spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )
    replay_dir = new_scratch_path(spark, "replay")

    def write_chunk(chunk: int) -> None:
        chunk_df = (
            staged.filter(received_at >= boundaries[chunk - 1]) if chunk else staged
        )
        chunk_df = (
            chunk_df.filter(received_at < boundaries[chunk])
            if chunk < len(boundaries)
            else chunk_df
        )
        chunk_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{replay_dir}/waiting/{chunk}"
        )

    run_in_parallel(
        spark, *(partial(write_chunk, chunk) for chunk in range(num_chunks))
    )
    for chunk in range(num_chunks):
        files.rename(
            spark, f"{replay_dir}/waiting/{chunk}", f"{replay_dir}/inbox/{chunk}"
        )
        await_streams(job(read_staged_stream(spark, f"{replay_dir}/inbox")))
