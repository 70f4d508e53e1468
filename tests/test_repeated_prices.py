"""Tests that duplicate price detection uses one shuffle and bounded partition sizes. All test data is synthetic."""

import pytest

from gondola.quality import facts as audits
from gondola.quality.queries import repeated_observations
from gondola.quality.sql import REPEATED_OBSERVATIONS
from gondola.schemas import DAY, PRICE
from tests.support import assert_matches_sql, make_fact, collect_sorted, write_tables
from tests.test_clustering import get_shuffle_columns

VISIT_FACTS = [
    make_fact(store, product, "2019-07-01", "1")
    for store in range(1, 501)
    for product in (1, 2)
]


def test_shuffles_once_and_scales_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, f_pesquisa=VISIT_FACTS)
    assert get_shuffle_columns(repeated_observations(spark, data_dir)) == [
        {DAY, "sk_estabelecimento", "sk_produto", PRICE}
    ]
    monkeypatch.setattr(audits, "_PRICES_PER_TASK", 20)
    assert repeated_observations(spark, data_dir).rdd.getNumPartitions() == max(
        50, spark.sparkContext.defaultParallelism
    )


def test_skewed_store_visit_is_not_sent_to_single_task(spark, tmp_path, monkeypatch):
    sort_inputs = []
    original_find_repeats = audits._repeats_by_sorting
    monkeypatch.setattr(
        audits,
        "_repeats_by_sorting",
        lambda prices_df: sort_inputs.append(prices_df)
        or original_find_repeats(prices_df),
    )
    monkeypatch.setattr(audits, "_PRICES_PER_TASK", 100)
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=VISIT_FACTS
        + VISIT_FACTS[:9]
        + [make_fact(900, 1, "2019-07-01", "2")] * 250,
    )
    assert_matches_sql(
        repeated_observations(spark, data_dir), REPEATED_OBSERVATIONS, data_dir
    )
    assert (900,) not in collect_sorted(*sort_inputs, "sk_estabelecimento")


@pytest.mark.parametrize("prices_per_task", [3, 1000])
def test_matches_sql_with_nulls_and_exact_duplicates(
    spark, tmp_path, monkeypatch, prices_per_task
):
    monkeypatch.setattr(audits, "_PRICES_PER_TASK", prices_per_task)
    price_groups = [
        ["1"],
        ["1", "1"],
        [None, None],
        [None, "0"],
        ["3", "1", "2", "3", None, "-1"],
    ]
    facts = [
        make_fact(store, product, day, price)
        for store, prices in [
            *enumerate(price_groups, 1),
            (None, ["1", "1"]),
            (-3, ["1", "2"]),
        ]
        for product in (1, 0, None)
        for day in ("2019-07-01", None)
        for price in prices
    ]
    for data_dir in (
        write_tables(tmp_path / "odd", f_pesquisa=facts),
        write_tables(tmp_path / "empty"),
    ):
        assert_matches_sql(
            repeated_observations(spark, data_dir), REPEATED_OBSERVATIONS, data_dir
        )
