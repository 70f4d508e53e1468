import gzip
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gondola import Warehouse
from gondola.schemas import DATE, LONG, struct
from gondola.sources.scratch import materialize, scratch_scope, get_shared_root
from tests.support import fail_once_before_publish, list_paths, make_df, collect_sorted

DATED_SCHEMA = struct(day=DATE, amount=LONG)
JUNE, JULY = date(2019, 6, 1), date(2019, 7, 1)


@pytest.fixture
def table(warehouse):
    return warehouse.table("sales", DATED_SCHEMA, month_of="day")


def test_reading_missing_table_raises_unless_missing_ok(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(missing_ok=True).dtypes == [("day", "date"), ("amount", "bigint")]
    assert table.latest_date() is None


def test_appends_accumulate_with_snapshot_isolation(spark, table):
    table.append(make_df(spark, [(JULY, 0)], DATED_SCHEMA))
    snapshot_df = table.read()
    for amount in range(1, 5):
        write_result = table.append(make_df(spark, [(JUNE, amount)], DATED_SCHEMA))
        assert table.manifest().version == amount + 1
    assert (
        write_result.count,
        write_result.first_date,
        collect_sorted(write_result.read()),
    ) == (1, JUNE, [(JUNE, 4)])
    assert (table.read().count(), snapshot_df.count(), table.latest_date()) == (
        5,
        1,
        JULY,
    )


def test_read_requires_only_latest_manifest(spark, table, tmp_path):
    for amount in range(3):
        table.append(make_df(spark, [(JULY, amount)], DATED_SCHEMA))
    ignore_old_manifests = shutil.ignore_patterns("*1.json*", "*2.json*")
    shutil.copytree(
        table.location, tmp_path / "moved here" / "sales", ignore=ignore_old_manifests
    )
    assert collect_sorted(
        Warehouse(spark, str(tmp_path / "moved here")).read("sales")
    ) == collect_sorted(table.read())


def test_empty_append_is_noop(spark, table):
    table.append(make_df(spark, [(JULY, 1)], DATED_SCHEMA))
    paths_before = list_paths(table.location)
    assert table.append(table.read().filter("amount < 0")).count == 0
    assert list_paths(table.location) == paths_before


def test_uncommitted_write_is_not_visible_to_readers(spark, table, monkeypatch):
    table.append(make_df(spark, [(JUNE, 1)], DATED_SCHEMA))
    fail_once_before_publish(monkeypatch, "sales")
    with pytest.raises(OSError):
        table.append(make_df(spark, [(JULY, 2)], DATED_SCHEMA))
    assert (
        collect_sorted(table.read()),
        table.latest_date(),
        len(table.unused_folders()),
    ) == ([(JUNE, 1)], JUNE, 1)


def test_replace_can_read_target_table_and_deletes_no_files(spark, table):
    table.append(make_df(spark, [(JUNE, 1)], DATED_SCHEMA))
    paths_before = list_paths(table.location)
    table.replace(table.read().withColumn("amount", F.col("amount") + 1))
    assert collect_sorted(table.read()) == [(JUNE, 2)]
    assert paths_before < list_paths(table.location)
    assert len(table.unused_folders()) == 1


def test_rewrite_months_preserves_other_partitions(spark, table):
    table.append(make_df(spark, [(JUNE, 1), (JULY, 1)], DATED_SCHEMA))
    june_dir, july_dir = table.folders()
    table.rewrite_months([JULY], lambda df: df.withColumn("amount", F.lit(9)))
    assert collect_sorted(table.read()) == [(JUNE, 1), (JULY, 9)]
    assert june_dir in table.folders() and july_dir not in table.folders()
    assert all(
        "month=2019-07" in path for path in table.read_months([JULY]).inputFiles()
    )


def test_month_partitioning_handles_three_digit_year(spark, table):
    mistyped_date = date(219, 7, 1)
    table.append(make_df(spark, [(mistyped_date, 1)], DATED_SCHEMA))
    assert (
        collect_sorted(table.read_months([mistyped_date])),
        table.latest_date(),
    ) == ([(mistyped_date, 1)], mistyped_date)


def test_concurrent_write_conflict_raises_without_data_loss(spark, table):
    table.append(make_df(spark, [(JUNE, 1)], DATED_SCHEMA))

    def append_during_rewrite(df):
        table.append(make_df(spark, [(JUNE, 2)], DATED_SCHEMA))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite_months([JUNE], append_during_rewrite)
    assert table.read().count() == 2


def test_working_copy_does_not_modify_plain_parquet_source(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    paths_before = list_paths(tmp_path)
    working_copy = Warehouse(spark, str(tmp_path)).working_copy("numbers")
    working_copy.table("numbers").append(spark.range(3, 5))
    assert collect_sorted(working_copy.read("numbers")) == [
        (number,) for number in range(5)
    ]
    assert list_paths(tmp_path) == paths_before


def test_partitioned_plain_parquet_source_preserves_partition_column(spark, table):
    make_df(spark, [(JUNE, 1)], DATED_SCHEMA).write.partitionBy("day").parquet(
        f"{table.location}.parquet"
    )
    assert collect_sorted(table.read()) == [(JUNE, 1)]
    table.append(make_df(spark, [(JUNE, 2), (JULY, 3)], DATED_SCHEMA))
    assert collect_sorted(table.read()) == [(JUNE, 1), (JUNE, 2), (JULY, 3)]


def test_scratch_scope_uses_shared_root_and_deletes_only_its_own_files(spark):
    outer_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
    assert inner_path.is_relative_to(urlparse(get_shared_root(spark)).path)
    assert outer_path.exists() and not inner_path.exists()


def test_get_shared_root_raises_on_cluster_without_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
