"""Tests for report logic on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from gondola import Warehouse
from gondola.functions.predicates import all_except, only
from gondola.reports import variety
from gondola.reports.star import star_join
from tests.support import make_fact, collect_sorted, write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    def make_july_fact(store, product, day, price, neighbourhood):
        return make_fact(
            store,
            product,
            date(2019, 7, day),
            price,
            sk_data=day,
            sk_bairro=neighbourhood,
        )

    tables = {
        "d_data": [
            {"sk_data": day, "dt_referencia": date(2019, 7, day)} for day in (1, 2)
        ],
        "d_bairro": [(key, 10 * key, name, "X") for key, name in enumerate("ABC", 1)],
        "d_embalagem": [(1, 1, "SACO", None)],
        "d_unidade_medida": [(1, 1, "QUILO", "KG")],
        "d_produto": [
            (1, 1, "Arroz", "GRÃOS", 1.0),
            (2, 2, "Sal", None, 1.0),
            (3, 3, "Mel", None, 1.0),
        ],
        "d_estabelecimento": [
            {
                "sk_estabelecimento": key,
                "cd_estabelecimento": f"0{key}",
                "ds_rede": chain,
                "ds_razao_social": "EMPRESA",
            }
            for key, chain in ((1, "NORTE"), (2, "SUL"))
        ],
        "f_pesquisa": [
            make_july_fact(1, 1, 1, "1", 1),
            make_july_fact(2, 1, 1, "3", 1),
            make_july_fact(1, 1, 2, "8", 3),
            make_july_fact(1, 2, 1, "2", 2),
            make_july_fact(2, 3, 1, None, 2),
            make_july_fact(1, 1, 1, "99", 404),
        ],
    }
    return Warehouse(spark, write_tables(tmp_path_factory.mktemp("shop"), **tables))


def test_counts_distinct_products_across_company_stores(shop):
    assert collect_sorted(variety.count_products_by_company(shop)) == [
        ("EMPRESA", 3, 1)
    ]
    assert collect_sorted(
        variety.count_products_by_company(shop, all_except("02"))
    ) == [("EMPRESA", 2, 1)]


def test_star_join_rejects_unknown_filter_column(shop):
    with pytest.raises(ValueError, match="ds_categry"):
        star_join(shop, ds_categry=only("GRÃOS"))
