"""Compare queries with their reference SQL in background threads, because one small query leaves most cores idle.

The comparisons use their own sessions and directories to isolate them from other tests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from gondola.catalog import discover_queries
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, get_sample_dir, write_tables

QUERIES = discover_queries()


def _get_reference_sql(query_name: str) -> str | None:
    module_name = QUERIES[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in QUERIES if (statement := _get_reference_sql(name))
}


class Comparison(NamedTuple):
    """A query on the ``sample``, ``empty`` or ``odd`` (edge case) tables. Size ``large`` disables most broadcasts."""

    tables: str
    size: str
    query: str


@contextmanager
def running(
    spark: SparkSession, folder: Path, cases: Iterable[Comparison]
) -> Iterator[dict[Comparison, Future]]:
    sessions = {"small": spark.newSession(), "large": spark.newSession()}
    sessions["large"].conf.set("spark.sql.autoBroadcastJoinThreshold", "500")
    sessions["large"].conf.set("spark.sql.shuffle.partitions", "3")
    data_dirs = {
        "odd": write_tables(folder / "odd", **generate_edge_case_tables()),
        "empty": write_tables(folder / "empty"),
        "sample": get_sample_dir("sf0.001"),
    }

    def run_comparison(case: Comparison) -> None:
        data_dir = data_dirs[case.tables]
        assert_matches_sql(
            QUERIES[case.query](sessions[case.size], data_dir),
            REFERENCE_SQL[case.query],
            data_dir,
        )

    pool = ThreadPoolExecutor(3)
    try:
        yield {case: pool.submit(run_comparison, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
