"""SparkSession builder with default settings tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from gondola.sources.scratch import is_local_mode

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed price shuffle blocks are small relative to their processing cost, so coalesce less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single load has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``SETTINGS``, overridden by ``settings``.

    These settings do not affect job results, so jobs can run on any other session.
    Omit ``master`` under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("gondola").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # The default of 200 is too high in local mode, especially for streams, which keep a state store per partition.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
