"""Tests for audits and dashboard metrics on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

from gondola.analytics import queries as analytics
from gondola.quality import queries as quality
from gondola.reports.queries import filter_member_domains
from tests.support import (
    assert_same_rows,
    make_fact,
    collect_sorted,
    make_survey_rows,
    write_tables,
)

JUNE_30 = date(2019, 6, 30)
JULY_1 = date(2019, 7, 1)
JULY_9 = date(2019, 7, 9)
DRINKS_CATEGORY = "SUCOS, CHÁS E AFINS"


def store(key: int, chain: str) -> dict:
    return {"sk_estabelecimento": key, "cd_rede": chain, "cd_filial": "0001"}


def product(
    key: int, category: str | None = "GRÃOS", name: str | None = "Arroz"
) -> dict:
    return {
        "sk_produto": key,
        "cd_produto": key,
        "ds_produto": name,
        "ds_categoria": category,
        "qtd_medida": 1.0,
    }


def catalogue(*rows: tuple) -> list[tuple]:
    return [
        (line_id, code, name, "GRÃOS", "SC", size)
        for line_id, (code, name, size) in enumerate(rows, 1)
    ]


def make_star_schema_tables(**overrides: list) -> dict:
    """Return the given tables, defaulting each omitted dimension to a single row with surrogate key 1."""
    return {
        "d_data": [{"sk_data": 1}],
        "d_produto": [product(1)],
        "d_bairro": [(1, 5, "CENTRO", "VILA NOVA")],
        "d_estabelecimento": [store(1, "03")],
        "d_embalagem": [(1, 1, "SACO", "SC")],
        "d_unidade_medida": [(1, 2, "QUILO", "KG")],
        **overrides,
    }


def test_filter_value_is_relevant_when_it_has_facts_matching_other_filters(
    spark, tmp_path
):
    tables = make_star_schema_tables(
        f_pesquisa=[
            make_fact(1, product_key, JULY_1, None, sk_bairro=neighbourhood_key)
            for product_key, neighbourhood_key in [(1, 2), (2, 1), (3, 99)]
        ],
        d_produto=[
            product(1, DRINKS_CATEGORY, "Suco"),
            product(2, None, None),
            product(3, DRINKS_CATEGORY, "Chá"),
        ],
        d_bairro=[(1, 5, "CENTRO", "VILA NOVA"), (2, 43, "PORTO", "VILA NOVA")],
    )
    assert collect_sorted(
        filter_member_domains(spark, write_tables(tmp_path, **tables))
    ) == [
        ("cd_bairro", "43", False, True),
        ("cd_bairro", "5", True, False),
        ("ds_categoria", None, False, True),
        ("ds_categoria", DRINKS_CATEGORY, True, False),
        ("ds_produto", None, True, False),
        ("ds_produto", "Suco", True, False),
    ]


def test_rival_chains_are_compared_on_min_price_per_neighbourhood_and_month(
    spark, tmp_path
):
    prices = [
        (1, 1, "9"),
        (1, 1, "2"),
        (2, 1, "3"),
        (1, 2, "4"),
        (2, 2, "4"),
        (1, 3, "0"),
        (2, 3, "1"),
        (1, 4, "5"),
    ]
    facts = [
        make_fact(store_key, product_key, JULY_1, price)
        for store_key, product_key, price in prices
    ]
    facts += [make_fact(2, 4, JUNE_30, "1"), make_fact(2, 4, JULY_1, "1", sk_bairro=2)]
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=facts,
        d_estabelecimento=[store(1, "01"), store(2, "02")],
        d_bairro=[(1, 5, "CENTRO", "VILA NOVA"), (2, 6, "PORTO", "VILA NOVA")],
    )
    assert collect_sorted(analytics.local_chain_rivals(spark, data_dir)) == [
        ("01", "02", 2, 1, 0, 1)
    ]


def test_rollup_counts_distinct_stores_and_separates_null_category_from_total(
    spark, tmp_path
):
    prices = [(1, 1, "0"), (1, 2, "3"), (2, 2, "9"), (3, 2, None)]
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=[
            make_fact(store_key, 1, JULY_1, price, sk_bairro=neighbourhood_key)
            for store_key, neighbourhood_key, price in prices
        ],
        d_produto=[product(1, None)],
        d_bairro=[(1, 5, "CENTRO", "VILA NOVA"), (2, 6, "PORTO", "VILA NOVA")],
    )
    assert_same_rows(
        analytics.price_rollup_by_place(spark, data_dir).collect(),
        [
            ("total", None, None, None, 3, 2, 4.0),
            ("category", None, None, None, 3, 2, 4.0),
            ("city", None, "VILA NOVA", None, 3, 2, 4.0),
            ("neighbourhood", None, "VILA NOVA", 5, 1, 1, 0.0),
            ("neighbourhood", None, "VILA NOVA", 6, 2, 2, 6.0),
        ],
    )


def test_seasonal_profile_normalizes_prices_by_product_mean(spark, tmp_path):
    prices = [(1, 1, "1"), (1, 2, "3"), (2, 1, "100"), (2, 2, "0")]
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=[
            make_fact(1, product_key, JULY_1, price, sk_data=date_key)
            for product_key, date_key, price in prices
        ],
        d_produto=[product(1), product(2)],
        d_data=[
            {"sk_data": 1, "ds_estacao": "Inverno", "ds_dia_da_semana": "Domingo"},
            {"sk_data": 2, "ds_estacao": "Verão", "ds_dia_da_semana": "Domingo"},
        ],
    )
    assert_same_rows(
        analytics.season_weekday_price_profile(spark, data_dir)
        .drop("ds_categoria")
        .collect(),
        [
            ("season", "Inverno", 2, 0.75),
            ("season", "Verão", 1, 1.5),
            ("weekday", "Domingo", 3, 1.0),
        ],
    )


def test_row_dated_on_arrival_date_is_not_future_dated(spark, tmp_path):
    overrides = (
        {"data_pesquisa": f"{day}/7/2019", "received_at": datetime(2019, 7, 8, 23, 59)}
        for day in (8, 9, 9)
    )
    future_dated_df = quality.future_dated_rows(
        spark, write_tables(tmp_path, stg_pesquisa=make_survey_rows(*overrides))
    )
    assert collect_sorted(future_dated_df) == [("delivery.csv", JULY_9, 2, 2, 1)]


def test_duplicate_catalogue_code_is_compared_with_first_occurrence(spark, tmp_path):
    rows = catalogue(
        ("7", "Arroz", None),
        (" 07", "Arroz", "1KG"),
        ("7.0", "Arroz", None),
        *[("7-B", "Sal", None)] * 2,
    )
    assert collect_sorted(
        quality.catalogue_code_collisions(
            spark, write_tables(tmp_path, stg_produto=rows)
        )
    ) == [
        (2, 7, 1, "Arroz", "Arroz", False),
        (3, 7, 1, "Arroz", "Arroz", True),
    ]


def test_product_code_is_unmatched_only_if_missing_from_both_catalogue_and_warehouse(
    spark, tmp_path
):
    staged_rows = make_survey_rows(
        *({"codigo_produto": code} for code in ("1", "2", "3", "3A")),
        {
            "codigo_produto": "3.0",
            "codigo_estabelecimento": "03",
            "data_pesquisa": "9/7/2019",
        },
        {
            "codigo_produto": "4",
            "codigo_estabelecimento": None,
            "data_pesquisa": "hoje",
        },
    )
    data_dir = write_tables(
        tmp_path,
        stg_pesquisa=staged_rows,
        d_produto=[product(1)],
        stg_produto=catalogue(("2", "", "KG")),
    )
    assert collect_sorted(quality.unmatched_product_codes(spark, data_dir)) == [
        (3, 2, 1, JULY_1, JULY_9),
        (4, 1, 0, None, None),
    ]


def test_lookup_fanout_multiplies_across_dimensions(spark, tmp_path):
    invalid_codes = {"codigo_bairro": None, "codigo_estabelecimento": "x"}
    tables = make_star_schema_tables(
        stg_pesquisa=make_survey_rows({}, {}, {"codigo_bairro": "9"}, invalid_codes),
        d_bairro=[(key, 5, "CENTRO", "VILA NOVA") for key in (1, 2)],
        d_estabelecimento=[store(key, "03") for key in (1, 2, 3)],
    )
    fanout_df = quality.lookup_fanout_audit(spark, write_tables(tmp_path, **tables))
    assert collect_sorted(fanout_df) == [(1, 1, 1), (3, 1, 3), (6, 2, 12)]


def test_product_code_with_exactly_one_percent_of_valid_rows_is_frequent(
    spark, tmp_path
):
    codes = ["1"] * 296 + ["2", "02", "2.0", "3"] + ["x"] * 50
    data_dir = write_tables(
        tmp_path,
        stg_pesquisa=make_survey_rows(*({"codigo_produto": code} for code in codes)),
    )
    assert collect_sorted(quality.frequent_product_codes(spark, data_dir)) == [
        (1, 296, 300),
        (2, 3, 300),
    ]


def test_fact_is_counted_for_each_foreign_key_violation(spark, tmp_path):
    tables = make_star_schema_tables(
        f_pesquisa=[
            make_fact(1, 1, JUNE_30, "1"),
            make_fact(1, -3, JULY_1, "1"),
            make_fact(8, -3, JULY_9, "1"),
        ]
    )
    assert collect_sorted(
        quality.check_foreign_keys(spark, write_tables(tmp_path, **tables))
    ) == [
        ("d_estabelecimento", 8, 1, JULY_9, JULY_9),
        ("d_produto", -3, 2, JULY_1, JULY_9),
    ]


def test_not_null_check_ignores_empty_strings_and_nullable_columns(spark, tmp_path):
    products = [product(1, None, ""), product(2, None, None)]
    data_dir = write_tables(
        tmp_path,
        d_produto=products,
        f_pesquisa=[make_fact(1, 1, JULY_1, None, dt_carga=None)],
    )
    assert [
        row
        for row in collect_sorted(quality.check_not_null(spark, data_dir))
        if row[-1]
    ] == [
        ("d_produto", "ds_produto", 2, 1),
        ("f_pesquisa", "vl_preco_pesquisado", 1, 1),
    ]
