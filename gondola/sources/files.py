"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Write options that skip the _SUCCESS marker, for outputs where no consumer polls for it.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they do not exist, and return its path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly under ``path``, sorted; none if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the sorted, deduplicated input files Spark finds for the given files, folders and glob patterns."""
    return sorted({unquote(uri) for uri in spark.read.text(list(paths)).inputFiles()})


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    sorted_matches = fs.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().toString() if sorted_matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file. Fails if the file already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Fails if ``new_path`` already exists."""
    fs, source = get_fs_and_path(spark, path)
    _, target = get_fs_and_path(spark, new_path)
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(
            f"cannot rename {path} to {new_path}; is another job writing there?"
        )
