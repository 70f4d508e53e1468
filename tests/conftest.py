from __future__ import annotations

import pytest

from gondola import Warehouse, build_session
from tests.comparisons import running
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow two attempts per task, so tests can fail one to simulate a lost executor.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def comparisons(request, spark, tmp_path_factory):
    """Start the selected SQL comparisons before the first test; their tests only collect the results."""
    selected_cases = [
        item.callspec.params["comparison"]
        for item in request.session.items
        if "comparison" in item.fixturenames
    ]
    with running(
        spark, tmp_path_factory.mktemp("comparisons"), selected_cases
    ) as futures:
        yield futures


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def odd_warehouse(spark, tmp_path):
    """Return a warehouse populated by ``generate_edge_case_tables`` that the test may modify."""
    return Warehouse(
        spark, write_tables(tmp_path / "warehouse", **generate_edge_case_tables())
    )


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
