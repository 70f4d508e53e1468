from collections import Counter
from datetime import date, timedelta

import pytest

from gondola.errors import BadInputError
from gondola.operators.joins import join_lookup
from gondola.quality.constraints import (
    REQUIRED_COLUMNS,
    COLUMN_WIDTHS,
    find_duplicate_keys,
)
from gondola.quality.deliveries import split_by_validity
from gondola.quality.facts import draw_audit_sample
from gondola.schemas import STAGED_SURVEY
from tests.support import make_fact, make_facts_df, make_df, collect_sorted


def test_constraints_define_30_required_columns_and_14_widths():
    assert (
        sum(map(len, REQUIRED_COLUMNS.values())),
        sum(map(len, COLUMN_WIDTHS.values())),
    ) == (30, 14)


def test_detects_duplicate_surrogate_key(odd_warehouse):
    table = odd_warehouse.table("d_bairro")
    table.append(table.read().filter("sk_bairro = -3"))
    assert collect_sorted(
        find_duplicate_keys(odd_warehouse).filter("key_kind = 'surrogate'")
    ) == [("d_bairro", "surrogate", "-3", 2)]


def test_split_by_validity_writes_each_row_to_exactly_one_table(odd_warehouse):
    staged_df = odd_warehouse.read(STAGED_SURVEY)
    valid_table = odd_warehouse.table("good")
    invalid_table = odd_warehouse.table("bad")
    with pytest.raises(BadInputError):
        split_by_validity(staged_df, valid_table, invalid_table, strict=True)
    assert not valid_table.exists() and not invalid_table.exists()

    split_by_validity(staged_df, valid_table, invalid_table)
    assert sorted(
        collect_sorted(valid_table.read(), "line_id")
        + collect_sorted(invalid_table.read(), "line_id")
    ) == collect_sorted(staged_df, "line_id")
    assert set(collect_sorted(invalid_table.read().drop("faults"))) < set(
        collect_sorted(staged_df)
    )
    assert {("dt_pesquisa", "date"), ("cd_produto", "bigint")} < set(
        valid_table.read().dtypes
    )


def test_audit_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(600)]
    rows = [make_fact(1, 1, day, price) for day in days for price in ("2", "2", "3")]
    rows += [
        make_fact(2, 1, days[0], "5"),
        make_fact(2, 2, days[0], "0"),
        make_fact(2, -3, days[0], "5"),
        make_fact(9, 1, days[0], "5"),
    ]
    stores_df = make_df(
        spark, [(1, "01"), (2, "02")], "sk_estabelecimento long, cd_rede string"
    )

    def collect_sample(facts, seed):
        return collect_sorted(
            draw_audit_sample(make_facts_df(spark, facts), stores_df, 200, seed),
            "cd_rede",
            "price",
            "weight",
            "dt_pesquisa",
        )

    sample = collect_sample(rows, 1)
    assert Counter(row[:3] for row in set(sample)) == {
        ("01", 2, 3.0): 200,
        ("02", 5, 1.0): 1,
    }
    assert collect_sample(rows[::-1], 1) == sample != collect_sample(rows, 2)
    assert 80 <= sum(row[3] < days[300] for row in sample) <= 120


def test_audit_sample_limits_rows_per_store_before_sampling_by_chain(
    spark, monkeypatch
):
    join_input_counts = []

    def spy_join_lookup(df, *args):
        join_input_counts.append(df.count())
        return join_lookup(df, *args)

    monkeypatch.setattr("gondola.quality.facts.join_lookup", spy_join_lookup)
    rows = [
        make_fact(store, product, "2019-01-01", "2")
        for store in range(1, 41)
        for product in range(1, 31)
    ]
    stores_df = make_df(
        spark,
        [(store, "01") for store in range(1, 41)],
        "sk_estabelecimento long, cd_rede string",
    )
    assert collect_sorted(
        draw_audit_sample(make_facts_df(spark, rows), stores_df, 2), "weight"
    ) == [(600.0,), (600.0,)]
    assert join_input_counts == [80]
