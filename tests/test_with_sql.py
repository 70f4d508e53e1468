"""Tests that every query expressible in SQL matches DuckDB's result on the same tables."""

import pytest

from tests.comparisons import QUERIES, REFERENCE_SQL, Comparison
from tests.support import write_tables

SCENARIOS = [
    ("sample", "small"),
    ("empty", "small"),
    ("odd", "small"),
    ("odd", "large"),
]


@pytest.mark.parametrize(
    "comparison",
    [Comparison(*scenario, name) for scenario in SCENARIOS for name in REFERENCE_SQL],
    ids="-".join,
)
def test_query_matches_reference_sql(comparisons, comparison):
    comparisons[comparison].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_query_without_reference_sql_runs_on_empty_tables(spark, tmp_path, name):
    rows = QUERIES[name](spark, write_tables(tmp_path)).collect()
    if name == "approx_snapshot_cardinalities":
        assert [tuple(row[1:]) for row in rows] == [(0, 0)] * 11
    else:
        assert rows == []
