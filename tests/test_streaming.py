"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gondola.analytics.distribution import compute_median_prices
from gondola.schemas import DAY, FACTS, STAGED_SURVEY
from gondola.streaming import figures, load, prices, sql
from gondola.streaming.replay import await_streams
from gondola.streaming.sinks import MicroBatch
from gondola.streaming.sources import read_staged_stream
from tests.support import assert_matches_sql, collect_sorted, make_staged_survey_df


def fail_once_before_checkpoint(monkeypatch, table_name: str, batch_id: int) -> list:
    """Fail a stream once, after a batch is written but before its checkpoint is committed, to force a replay."""
    original_append = MicroBatch.append
    pending_failures = [True]
    table_path_suffix = f"/warehouse/{table_name}"

    def append_then_fail(batch, table, df):
        original_append(batch, table, df)
        if (
            batch.number == batch_id
            and table.location.endswith(table_path_suffix)
            and pending_failures
            and pending_failures.pop()
        ):
            raise OSError("stopped by the test")

    monkeypatch.setattr(MicroBatch, "append", append_then_fail)
    return pending_failures


def run_with_restart(start_streams) -> None:
    try:
        await_streams(start_streams())
    except StreamingQueryException as error:
        assert "stopped by the test" in str(error)
        await_streams(start_streams())


JOBS = {
    "latest_prices": (
        prices.track_latest_prices,
        lambda warehouse: prices.LATEST_PRICES.read(warehouse).drop("received_at"),
        sql.STREAM_LATEST_PRICES,
    ),
    "unique_observations": (prices.drop_resent_rows, None, sql.STREAM_DROP_RESENT_ROWS),
    "price_changes": (prices.track_price_changes, None, sql.STREAM_PRICE_CHANGES),
    "price_alerts": (
        lambda warehouse, stream_df: prices.raise_price_alerts(
            warehouse,
            stream_df,
            compute_median_prices(*map(warehouse.read, [FACTS, "d_produto"])),
        ),
        None,
        sql.STREAM_PRICE_ALERTS,
    ),
    "daily_category_prices": (
        lambda warehouse, stream_df: figures.track_daily_prices(
            warehouse, stream_df, warehouse.read("d_produto")
        ),
        figures.daily_prices,
        sql.STREAM_DAILY_CATEGORY_PRICES,
    ),
    "weekly_chain_coverage": (
        figures.track_weekly_coverage,
        figures.WEEKLY_COVERAGE.read,
        sql.STREAM_WEEKLY_CHAIN_COVERAGE,
    ),
}


@pytest.mark.parametrize("table", JOBS)
def test_stream_matches_sql_after_multiple_batches_and_replay(
    odd_warehouse, monkeypatch, table
):
    start_job, read_result, reference_sql = JOBS[table]
    pending_failures = fail_once_before_checkpoint(monkeypatch, table, 0)
    staged_df = odd_warehouse.read(STAGED_SURVEY)
    input_dir = f"{odd_warehouse.location}/inbox"
    for start, end in (
        ("2019-07-01", "2019-07-02"),
        ("2019-07-02", "2019-08-01"),
        ("2019-08-01", "2021-01-01"),
    ):
        staged_df.filter(
            f"received_at >= '{start}' AND received_at < '{end}'"
        ).write.mode("append").parquet(input_dir)
        run_with_restart(
            lambda: start_job(
                odd_warehouse, read_staged_stream(odd_warehouse.spark, input_dir)
            )
        )

    assert not pending_failures
    result_df = read_result(odd_warehouse) if read_result else odd_warehouse.read(table)
    assert_matches_sql(result_df, reference_sql, odd_warehouse.location)
    if "late_rows" in result_df.columns:
        assert odd_warehouse.read(figures.LATE_ROWS).count() == sum(
            row.late_rows for row in result_df.collect()
        )


def test_upsert_table_compaction_preserves_latest_rows(spark, warehouse):
    upsert_table = replace(prices.LATEST_PRICES, compact_after=2)
    for batch_id, day in [(0, 5), (1, 9), (2, 7), (2, 30)]:
        batch_df = prices.observations(
            make_staged_survey_df(
                spark, {"data_pesquisa": f"{day}/7/2019", "preco_pesquisado": str(day)}
            )
        )
        upsert_table.upsert(warehouse, MicroBatch("test", batch_id), batch_df)
    assert collect_sorted(upsert_table.stored(warehouse).read(), DAY, "price") == [
        (date(2019, 7, 9), 9)
    ]


def test_small_batches_avoid_full_scan_and_rewrite_of_large_state(
    spark, warehouse, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    upsert_table = replace(prices._ACCEPTED_PRICES, compact_after=2)
    initial_state_df = spark.range(600_000).selectExpr(
        "id % 10 AS chain",
        "id div 10 % 100 AS branch",
        "id div 1000 AS cd_produto",
        f"DATE '2019-07-01' AS {DAY}",
        "CAST(pmod(hash(id), 1000) AS decimal(18, 2)) AS price",
    )
    upsert_table.upsert(warehouse, MicroBatch("test", 0), initial_state_df)
    initial_files = set(upsert_table.stored(warehouse).read().inputFiles())
    single_store_df = initial_state_df.filter("chain = 4 AND branch = 50")
    for batch_id in (1, 2):
        upsert_table.upsert(
            warehouse,
            MicroBatch("test", batch_id),
            single_store_df.withColumn(DAY, F.date_add(DAY, batch_id)),
        )
    assert initial_files < set(upsert_table.stored(warehouse).read().inputFiles())

    filtered_state_df = prices._filter_to_batch_stores(
        upsert_table.stored(warehouse).read(), single_store_df
    )
    assert {row.cd_produto for row in filtered_state_df.collect()} == set(range(600))
    scan = filtered_state_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
