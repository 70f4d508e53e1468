"""Tests for physical plan properties that results on small tables cannot reveal."""

import re

import pytest
from gondola.catalog import discover_queries
from tests.support import get_sample_dir

QUERIES = discover_queries()
ANALYTICAL_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if re.search("reports|analytics", query.__module__)
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize("name", ANALYTICAL_QUERY_NAMES)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(spark, name):
    plan = get_physical_plan(QUERIES[name](spark, get_sample_dir("sf0.001")))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", ["audit_sample_by_chain"])
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES[name](spark, get_sample_dir("sf0.001"))),
    )
