"""Tests for product and store matching. All names and phone numbers are synthetic."""

from itertools import combinations
from random import Random

import pytest

from gondola.matching.products import group_equivalent_products, find_similar_names
from gondola.matching.stores import resolve_store_identities
from gondola.schemas import PRODUCT, STORE
from tests.support import (
    make_fact,
    make_facts_df,
    make_df,
    collect_sorted,
    make_staged_catalogue_df,
)


def make_products_df(spark, names_by_key):
    return make_df(
        spark,
        [(key, key, name, None, 1.0) for key, name in names_by_key.items()],
        PRODUCT.schema,
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similar_names_against_brute_force(spark, threshold):
    rng = Random(8)
    words = [
        "".join(rng.choices("abcdefgilmnoprstu", k=rng.randint(4, 9)))
        for _ in range(25)
    ]
    names = [" ".join(rng.sample(words, 3)) for _ in range(200)] + [
        " ".join(rng.choices(words, k=400))
    ]
    names += [name[: -rng.randint(1, 3)] for name in names[100:]] + [names[100]] * 150
    trigrams = [
        {name[start : start + 3] for start in range(len(name) - 2)} for name in names
    ]
    jaccard_scores = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(trigrams, 1), 2)
    }
    expected_pairs = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= threshold
    }

    actual_pairs = collect_sorted(
        find_similar_names(
            make_products_df(spark, dict(enumerate(names, 1))), threshold
        )
    )
    assert (
        len(actual_pairs) == len(set(actual_pairs))
        and set(actual_pairs) <= expected_pairs
    )
    false_negatives = expected_pairs - set(actual_pairs)
    assert all(score < 1 for *_, score in false_negatives)
    assert len(false_negatives) <= 0.02 * sum(score < 1 for *_, score in expected_pairs)


def test_similar_names_ignore_case_accents_and_spacing(spark):
    names = {
        -3: "Pão de Mel",
        1: "Pão de Mel",
        2: ' PÃO de   "MEL"',
        3: None,
        4: "é",
        5: "É",
        6: "!!!",
        7: "???",
    }
    assert collect_sorted(find_similar_names(make_products_df(spark, names))) == [
        (1, 2, 1.0)
    ]


def test_equivalent_products_must_match_on_name_quantity_and_price(spark):
    name = "Farinha Especial Moinho Velho"
    catalogue_df = make_staged_catalogue_df(
        spark,
        ("1", name, None, "1KG"),
        ("2", name.upper() + " (lote novo)", None, "1KG"),
        ("3", name + "s", None, "1000GR"),
        ("4", name, None, "5KG"),
        ("5", name, None, "1LT"),
        ("6", name + " Ouro", None, "1KG"),
        ("7", "Farinha Especial Campo Largo", None, "1KG"),
        ("8", None, None, "1KG"),
        ("9", None, None, "1KG"),
    )
    delisted_product = (10, 10, name[:-1], None, 5.0)
    products_df = make_df(
        spark,
        [(key, key, "Nome antigo", None, 1.0) for key in (1, 3, 6)]
        + [delisted_product],
        PRODUCT.schema,
    )
    facts_df = make_facts_df(
        spark,
        [
            make_fact(1, key, "2019-06-01", price)
            for key, price in {1: "5", 3: "4.5", 6: "12"}.items()
        ]
        * 5,
    )

    rows_by_code = {
        row.cd_produto: row
        for row in group_equivalent_products(
            products_df, catalogue_df, facts_df
        ).collect()
    }
    groups = {code: row.group_code for code, row in rows_by_code.items()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 4}
    assert (
        rows_by_code[1].group_size,
        rows_by_code[1].usual_price,
        rows_by_code[1].lowest_group_price,
    ) == (3, 5.0, 4.5)


def test_stores_match_transitively_by_code_phone_and_address(spark):
    store_rows = [
        (-3, "1", "100", "RUA A", "1"),
        (1, "1", None, None, "1"),
        (2, "1", " 100 ", None, "1"),
        (3, "2", "100", "Rua São", "1"),
        (4, "3", " ", " RUA SÃO", "1 "),
        (5, "4", " ", "Rua Sao", "1"),
        (6, "5", None, None, "1"),
    ]
    columns = (
        "sk_estabelecimento",
        "cd_filial",
        "nu_telefone",
        "ds_endereco",
        "nu_endereco",
    )
    stores_df = make_df(
        spark,
        [{"cd_rede": "01", **dict(zip(columns, row))} for row in store_rows],
        STORE.schema,
    )
    assert collect_sorted(resolve_store_identities(stores_df)) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
        (6, 6, 1),
    ]
