"""Tests for analytics and audits on small synthetic price datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from gondola.analytics import queries
from gondola.maintenance.queries import store_attribute_history
from gondola.quality.queries import load_history_audit, repeated_observations
from tests.support import (
    assert_same_rows,
    make_fact,
    collect_sorted,
    make_survey_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, MAY = (date(2019, month, 1) for month in (1, 2, 3, 5))


def day(offset: int) -> date:
    return JANUARY + timedelta(offset)


def store(key: int, chain: str, branch: str = "0001") -> dict:
    return {"sk_estabelecimento": key, "cd_rede": chain, "cd_filial": branch}


def product(key: int, size: float = 1) -> dict:
    return {
        "sk_produto": key,
        "cd_produto": key,
        "ds_categoria": "GRÃOS",
        "qtd_medida": float(size),
    }


def test_reverting_to_earlier_price_starts_new_spell(spark, tmp_path):
    prices = [(0, "5"), (0, "7"), (200, "5"), (201, "6"), (202, "0"), (203, "5")]
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=[make_fact(1, 1, day(offset), price) for offset, price in prices],
    )
    assert collect_sorted(queries.price_spells(spark, data_dir)) == [
        (1, 1, day(0), day(200), 2, 5, None),
        (1, 1, day(201), day(201), 1, 6, 5),
        (1, 1, day(203), day(203), 1, 5, 6),
    ]


def test_moving_average_uses_28_day_window_weighted_by_fact_count(spark, tmp_path):
    prices = [(0, "1"), (0, "3"), (27, "8"), (28, "10")]
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=[make_fact(1, 1, day(offset), price) for offset, price in prices],
    )
    assert_same_rows(
        queries.moving_average_price(spark, data_dir).collect(),
        [
            (1, day(0), 2, 2.0, 2, 2.0),
            (1, day(27), 1, 8.0, 3, 4.0),
            (1, day(28), 1, 10.0, 2, 9.0),
        ],
    )


def test_price_trend_requires_ten_distinct_days_and_detects_monthly_doubling(
    spark, tmp_path
):
    doubling_facts = [
        make_fact(1, 1, day(30 * step), str(2**step)) for step in range(10)
    ]
    nine_day_facts = [make_fact(1, 2, day(step % 9), "1") for step in range(18)]
    trends_df = queries.product_price_trend(
        spark, write_tables(tmp_path, f_pesquisa=doubling_facts + nine_day_facts)
    )
    assert_same_rows(trends_df.collect(), [(1, 10, day(270), 2.0, 512.0)])


def test_quartiles_use_linear_interpolation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=[
            make_fact(1, 1, day(30), price) for price in ("1", "2", "4", "8", None)
        ],
    )
    dispersion_df = queries.product_price_dispersion(spark, data_dir)
    assert_same_rows(
        dispersion_df.collect(),
        [(1, JANUARY, 4, Decimal(1), 1.75, 3.0, 5.0, Decimal(8))],
    )


def test_price_index_chains_matched_items_and_carries_forward_over_gaps(
    spark, tmp_path
):
    prices_by_month = {
        JANUARY: {1: "1", 2: "5"},
        FEBRUARY: {1: "4", 2: "5", 3: "99"},
        MARCH: {1: "6"},
        MAY: {1: "60"},
    }
    facts = [
        make_fact(store_key, 1, month, price)
        for month, store_prices in prices_by_month.items()
        for store_key, price in store_prices.items()
    ]
    index_df = queries.category_price_index(
        spark, write_tables(tmp_path, f_pesquisa=facts, d_produto=[product(1)])
    )
    assert_same_rows(
        index_df.drop("ds_categoria").collect(),
        [
            (JANUARY, 0, None, 100.0),
            (FEBRUARY, 2, 2.0, 200.0),
            (MARCH, 1, 1.5, 300.0),
            (MAY, 0, None, 300.0),
        ],
    )


def test_chain_price_level_is_independent_of_product_mix(spark, tmp_path):
    facts = [
        make_fact(1, 1, JANUARY, "1"),
        make_fact(2, 1, JANUARY, "4"),
        make_fact(3, 2, JANUARY, "500"),
    ]
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=facts,
        d_estabelecimento=[store(key, f"0{key}") for key in (1, 2, 3)],
    )
    assert_same_rows(
        queries.chain_price_level(spark, data_dir).collect(),
        [("01", 1, 1, 50.0), ("02", 1, 1, 200.0), ("03", 1, 1, 100.0)],
    )


def test_unit_price_converts_grams_to_kilograms(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=[
            make_fact(1, 1, JANUARY, "3"),
            make_fact(1, 2, JANUARY, "10", sk_unidade_medida=2),
            make_fact(1, 3, JANUARY, "1"),
        ],
        d_produto=[product(1, 500), product(2, 5), product(3, 0)],
        d_unidade_medida=[(1, 1, "GRAMA", "GR"), (2, 2, "QUILO", "KG")],
    )
    assert_same_rows(
        queries.unit_price_by_product(spark, data_dir).collect(),
        [(1, "KG", "GRÃOS", 1, 6.0, 1.5), (2, "KG", "GRÃOS", 1, 2.0, 0.5)],
    )


def test_assortment_changes_compare_consecutive_months_only(spark, tmp_path):
    products_by_month = {JANUARY: [1, 2, 3], FEBRUARY: [3, 3, 4], MAY: [9]}
    facts = [
        make_fact(1, key, month, None)
        for month, keys in products_by_month.items()
        for key in keys
    ]
    changes_df = queries.assortment_changes(
        spark, write_tables(tmp_path, f_pesquisa=facts)
    )
    assert collect_sorted(changes_df) == [(1, FEBRUARY, 1, 1, 2)]


def test_coverage_gaps_exceed_30_days_and_group_stores_by_natural_key(spark, tmp_path):
    visits = [(1, 0), (2, 30), (1, 61), (3, 30), (4, 31)]
    data_dir = write_tables(
        tmp_path,
        f_pesquisa=[
            make_fact(store_key, 1, day(offset), None) for store_key, offset in visits
        ],
        d_estabelecimento=[
            store(1, "01"),
            store(2, "01"),
            store(3, "03"),
            store(4, "04"),
        ],
    )
    assert collect_sorted(queries.survey_coverage_gaps(spark, data_dir)) == [
        ("01", "0001", day(30), day(61), 31),
        ("03", "0001", day(30), None, 31),
    ]


def test_repeated_observations_include_null_prices_in_fact_count_only(spark, tmp_path):
    prices_by_product = {
        1: ["0", "2", "2", None],
        2: [None, None],
        3: ["1"],
        -3: ["1", "1"],
    }
    facts = [
        make_fact(1, product_key, JANUARY, price)
        for product_key, prices in prices_by_product.items()
        for price in prices
    ]
    duplicates_df = repeated_observations(
        spark, write_tables(tmp_path, f_pesquisa=facts)
    )
    assert collect_sorted(duplicates_df) == [
        (1, 1, JANUARY, 4, 2, 0, 2),
        (1, 2, JANUARY, 2, 0, None, None),
    ]


def test_backfill_does_not_lower_high_water_mark(spark, tmp_path):
    loads = [(1, MARCH, 1, "1"), (2, JANUARY, -3, None), (3, MAY, 1, "1")]
    facts = [
        make_fact(
            1, product_key, survey_date, price, dt_carga=datetime(2019, 6, load_day)
        )
        for load_day, survey_date, product_key, price in loads
    ]
    audit_df = load_history_audit(spark, write_tables(tmp_path, f_pesquisa=facts))
    assert collect_sorted(
        audit_df, "last_date", "mark_before", "null_prices", "unknown_products"
    ) == [
        (JANUARY, MARCH, 1, 1),
        (MARCH, date(1900, 1, 1), 0, 0),
        (MAY, MARCH, 0, 0),
    ]


def test_store_history_orders_late_arriving_rows_by_survey_date(spark, tmp_path):
    phones = [(1, "11"), (2, "11.0"), (9, "11"), (5, "33"), (5, "22")]
    overrides = (
        {"data_pesquisa": f"{day_of_month}/1/2019", "telefone_estabelecimento": phone}
        for day_of_month, phone in phones
    )
    history_df = store_attribute_history(
        spark, write_tables(tmp_path, stg_pesquisa=make_survey_rows(*overrides))
    )
    assert collect_sorted(
        history_df, "version", "nu_telefone", "valid_from", "valid_to"
    ) == [
        (1, "11", day(0), day(4)),
        (2, "22", day(4), day(8)),
        (3, "11", day(8), None),
    ]
