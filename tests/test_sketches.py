"""Tests that compare sketch estimates with exact values computed in Python."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from gondola.analytics import queries
from gondola.analytics.sketches import estimate_column_cardinalities
from tests.support import make_fact, make_df, get_sample_dir, write_tables
from tests.test_clustering import get_shuffle_columns

COMPANIES = {-3: "Desconhecido", 1: "EMPRESA", 2: "EMPRESA", 3: None}
CATEGORIES = {
    -3: "Desconhecido",
    **{key: [None, "A", "a"][key % 3] for key in range(1, 5000)},
}


@pytest.fixture(scope="module")
def facts():
    rng = Random(7)
    return [
        make_fact(
            rng.choice([1, 1, 1, 2, 3, -3, 404]),
            rng.choice([1, rng.randint(-3, 6000), rng.randint(-3, 6000)]),
            date(2019, rng.randint(2, 5), 9),
            rng.choice([None, "0", "4.59", *[f"{rng.lognormvariate(2, 1):.2f}"] * 5]),
        )
        for _ in range(30_000)
    ]


@pytest.fixture(scope="module")
def data_dir(facts, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sketches"),
        f_pesquisa=facts,
        d_estabelecimento=[
            {"sk_estabelecimento": key, "ds_razao_social": name}
            for key, name in COMPANIES.items()
        ],
        d_produto=[
            {"sk_produto": key, "ds_categoria": name}
            for key, name in CATEGORIES.items()
        ],
    )


def test_cardinalities_count_empty_strings_but_not_nulls(spark):
    rows = [
        (Decimal(i % 40_000) / 100, [None, "", "a", "A"][i % 4], None)
        for i in range(50_000)
    ]
    df = make_df(spark, rows, "price decimal(18,2), name string, day date")
    actual = {
        column: counts
        for column, *counts in estimate_column_cardinalities(df, df.columns).collect()
    }
    assert actual == {
        "price": [50_000, pytest.approx(40_000, rel=0.05)],
        "name": [37_500, 3],
        "day": [0, 0],
    }


def test_quarterly_variety_counts_distinct_products(spark, facts, data_dir):
    products_by_group = defaultdict(list)
    for row in facts:
        if row["sk_produto"] > 0 and row["sk_estabelecimento"] in COMPANIES:
            quarter = date(2019, 1 if row["dt_pesquisa"].month < 4 else 4, 1)
            products_by_group[COMPANIES[row["sk_estabelecimento"]], quarter].append(
                row["sk_produto"]
            )
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in queries.approx_variety_by_company(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(products), pytest.approx(len(set(products)), rel=0.05))
        for key, products in products_by_group.items()
    }


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, facts, data_dir
):
    prices_by_group = defaultdict(list)
    for row in facts:
        if row["vl_preco_pesquisado"] and row["sk_produto"] in CATEGORIES:
            prices_by_group[
                CATEGORIES[row["sk_produto"]], row["dt_pesquisa"].replace(day=1)
            ].append(row["vl_preco_pesquisado"])
    actual = queries.approx_price_quantiles(spark, data_dir).collect()
    assert {tuple(row[:3]) for row in actual} == {
        (*key, len(prices)) for key, prices in prices_by_group.items()
    }
    for row in actual:
        prices = prices_by_group[row.ds_categoria, row.month_start]
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in prices
            assert sum(price < estimate for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= estimate for price in prices) >= (
                quantile - 0.01
            ) * len(prices)


def test_cardinalities_shuffle_per_key_counts_instead_of_fact_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8000")
    shuffles = get_shuffle_columns(
        queries.approx_snapshot_cardinalities(spark, get_sample_dir("sf0.01"))
    )
    assert shuffles and not any(
        "vl_preco_pesquisado" in columns for columns in shuffles
    )
