"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gondola.sources import files

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gondola-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder, under the active ``scratch_scope`` if there is one."""
    parent = (
        _SCOPE.get()
        or f"{get_shared_root(spark)}/gondola-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also allows downstream column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    rows.write.options(**files.NO_SUCCESS_MARKER).parquet(
        folder, partitionBy=list(partition_by)
    )
    return spark.read.schema(rows.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so that executors can delete the shuffle files of materialized steps.

    Spark cleans up shuffle files only after a driver GC, which may not run for another 30 minutes.
    A job with several consecutive large shuffles would otherwise retain them all until then.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the context, and delete it on exit.

    DataFrames materialized inside the context must not be used after it exits.
    """
    scope_folder = new_scratch_path(spark, "scope")
    token = _SCOPE.set(scope_folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        fs, path = files.get_fs_and_path(spark, scope_folder)
        fs.delete(path, True)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    folder = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return materialize(build_df(), folder)
