"""Tests that the wide snapshot is partitioned by month without buffering wide rows. All test data is synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from gondola import Warehouse
from gondola.publishing.extracts import WIDE_SNAPSHOT, refresh_snapshot
from gondola.publishing.sql import REFRESH_WIDE_SNAPSHOT
from gondola.schemas import DAY, FACTS, PRICE
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted, write_tables


@pytest.fixture(autouse=True, params=["10m", "-1"], ids=["broadcast", "shuffled"])
def dimension_sizes(request, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


def get_sort_node_columns(df) -> list[set[str]]:
    """Return the input column names of each Sort node in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", sort_node))
        for sort_node in re.findall(r"\) Sort\nInput.*", plan)
    ]


def test_facts_are_sorted_once_without_description_columns(odd_warehouse, monkeypatch):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    refresh_snapshot(odd_warehouse)
    sorted_for_write_df = written_dfs[-1].sortWithinPartitions("month")
    (fact_sort_columns,) = [
        columns
        for columns in get_sort_node_columns(sorted_for_write_df)
        if PRICE in columns
    ]
    assert not any(column.startswith("ds_") for column in fact_sort_columns)


def test_snapshot_matches_sql_with_edge_case_dates_null_keys_and_duplicate_dimension_rows(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    other_month = date(2017, 3, 9)
    overrides = [
        {},
        {DAY: None},
        {DAY: other_month},
        {"sk_data": None},
        {"sk_produto": None},
    ]
    tables[FACTS] = [
        {**fact, **override} for fact in tables[FACTS] for override in overrides
    ]
    tables["d_data"] = tables["d_data"] * 2
    warehouse = Warehouse(spark, write_tables(tmp_path, **tables))
    snapshot_df = refresh_snapshot(warehouse)
    assert_matches_sql(snapshot_df, REFRESH_WIDE_SNAPSHOT, warehouse.location)
    assert (None,) in collect_sorted(snapshot_df, DAY)
    march_df = warehouse.table(WIDE_SNAPSHOT, month_of=DAY).read_months(
        [date(2017, 3, 1)]
    )
    assert (
        collect_sorted(march_df)
        == collect_sorted(snapshot_df.filter(snapshot_df[DAY] == other_month))
        != []
    )
