"""Boundary tests for the thresholds of the built-in queries, with hand-computed expected results."""

from datetime import date, timedelta

from gondola.analytics import queries
from gondola.quality.queries import check_lengths
from tests.support import make_fact, collect_sorted, write_tables

START_DATE = date(2019, 1, 1)


def run(query, spark, data_dir, *observations: tuple):
    """Run the query over (store, days after ``START_DATE``, price) observations of one product."""
    facts = [
        make_fact(store, 1, START_DATE + timedelta(day_offset), price)
        for store, day_offset, price in observations
    ]
    return query(spark, write_tables(data_dir, f_pesquisa=facts))


def test_discount_requires_10_percent_drop_between_visits_at_most_60_days_apart(
    spark, tmp_path
):
    cases = {1: ("9.00", 60), 2: ("9.01", 60), 3: ("9.00", 61)}
    observations = [
        row
        for store, (sale_price, days) in cases.items()
        for row in [(store, 0, "10"), (store, 9, sale_price), (store, days, "10")]
    ]
    assert collect_sorted(
        run(queries.temporary_discounts, spark, tmp_path, *observations),
        "sk_estabelecimento",
    ) == [(1,)]


def test_month_end_price_expires_after_60_days(spark, tmp_path):
    month_end_df = run(
        queries.month_end_prices,
        spark,
        tmp_path,
        (1, 28, "1"),
        (2, 29, "2"),
        (3, 89, "3"),
    )
    assert collect_sorted(
        month_end_df.filter("month_end = '2019-03-31'"),
        "sk_estabelecimento",
        "age_days",
    ) == [(2, 60), (3, 0)]


def test_outliers_differ_from_median_by_more_than_factor_of_three(spark, tmp_path):
    observations = [(1, 0, price) for price in ("2.99", "3", "9", "27", "27.01")]
    outliers = collect_sorted(
        run(queries.price_outliers, spark, tmp_path, *observations),
        "vl_preco_pesquisado",
        "direction",
    )
    assert [(str(price), direction) for price, direction in outliers] == [
        ("2.99", "low"),
        ("27.01", "high"),
    ]


def test_equal_basket_costs_share_rank(spark, tmp_path):
    baskets_df = run(
        queries.basket_cost_by_store,
        spark,
        tmp_path,
        (1, 0, "2"),
        (2, 0, "2"),
        (3, 0, "2.01"),
    )
    assert collect_sorted(baskets_df, "sk_estabelecimento", "cost_rank") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_check_lengths_reports_declared_max_lengths(spark, tmp_path):
    assert dict(
        collect_sorted(
            check_lengths(spark, write_tables(tmp_path)), "column_name", "max_allowed"
        )
    ) == {
        **dict(ds_produto=80, ds_categoria=60, ds_bairro=20, no_cidade=30),
        **dict(
            ds_endereco=40,
            ds_complemento_endereco=200,
            nu_endereco=5,
            nu_telefone=15,
            ds_rede=15,
        ),
        **dict(ds_razao_social=50, ds_unidade_medida=30, ds_unidade_medida_sigla=2),
        **dict(ds_embalagem=30, ds_embalagem_sigla=3),
    }
