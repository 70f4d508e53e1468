"""Tests that models recover synthetic structure, perform well on held-out rows and have no data leakage."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gondola import Warehouse
from gondola.models import queries, sql
from gondola.models.categories import predict, train_and_test
from gondola.models.forecast import forecast_prices
from gondola.models.imputation import impute_prices
from gondola.models.stores import (
    _fill_empty_clusters,
    build_category_profiles,
    estimate_price_levels,
    segment_stores_by_price,
)
from gondola.schemas import FACTS, PRODUCT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_fact,
    make_facts_df,
    make_df,
    collect_sorted,
    get_sample_dir,
)

MONDAY = date(2019, 1, 7)
IGNORED_FACTS = [
    make_fact(1, -3, MONDAY, "9"),
    make_fact(1, 1, MONDAY, None),
    make_fact(1, 1, MONDAY, "0"),
    make_fact(1, 1, MONDAY, "-1"),
]


@pytest.fixture(scope="module")
def sample(spark):
    return Warehouse(spark, get_sample_dir("sf0.01"))


@pytest.mark.parametrize(
    ("query", "estimate", "statement"),
    [
        (queries.predict_product_category, "predicted_category", sql.CATEGORY_ROLES),
        (queries.impute_missing_prices, "predicted_price", sql.CELLS_TO_IMPUTE),
        (queries.forecast_product_prices, "forecast_price", sql.WEEKS_TO_FORECAST),
    ],
    ids=["categories", "imputation", "forecast"],
)
def test_models_return_expected_rows_for_edge_cases(
    spark, odd_warehouse, query, estimate, statement
):
    predictions_df = query(spark, odd_warehouse.location)
    assert_matches_sql(predictions_df.drop(estimate), statement, odd_warehouse.location)
    estimates = [row[estimate] for row in predictions_df.collect()]
    assert estimates and all(
        isinstance(value, str) or 0 < value < math.inf for value in estimates
    )


def test_store_price_levels_control_for_product_mix(spark):
    prices = {(1, 1): "1", (1, 2): "100", (2, 1): "4", (3, 9): "7"}
    facts = [
        make_fact(store, product, MONDAY, price)
        for (store, product), price in prices.items()
    ]
    levels_df = estimate_price_levels(
        make_facts_df(spark, facts + facts[:1] + IGNORED_FACTS)
    )
    assert_same_rows(levels_df.collect(), [(1, 2, 50.0), (2, 1, 200.0), (3, 1, 100.0)])


@pytest.fixture
def three_categories(spark):
    return make_df(
        spark,
        [
            (key, key, "x", category, 1.0)
            for key, category in enumerate(["A", "B", "a", None], 1)
        ],
        PRODUCT.schema,
    )


def test_segments_recover_synthetic_clusters_regardless_of_row_order(
    spark, three_categories
):
    rng = Random(9)
    facts = [
        make_fact(
            store,
            product,
            MONDAY,
            f"{(20 if store % 4 == product else 10) * rng.uniform(0.97, 1.03):.2f}",
        )
        for store in range(1, 41)
        for product in (1, 2, 3, 4)
    ] + IGNORED_FACTS
    assignments = collect_sorted(
        segment_stores_by_price(make_facts_df(spark, facts), three_categories)
    )
    assert [row[:3] for row in assignments] == [
        (store, 3, (store - 1) % 4 + 1) for store in range(1, 41)
    ]

    profiles = dict(
        collect_sorted(
            build_category_profiles(make_facts_df(spark, facts), three_categories),
            "sk_estabelecimento",
            "profile",
        )
    )
    for store, _, segment, distance in assignments:
        centroid = np.mean(
            [profiles[member] for member in range(segment, 41, 4)], axis=0
        )
        assert distance == pytest.approx(math.dist(profiles[store], centroid))
    assert_same_rows(
        segment_stores_by_price(
            make_facts_df(spark, facts[::-1]), three_categories
        ).collect(),
        assignments,
    )


@pytest.mark.parametrize(
    ("prices", "segments"), [("1", [1]), ("111", [1, 1, 1]), ("12121", [1, 2, 1, 2, 1])]
)
def test_segment_count_does_not_exceed_distinct_profiles(
    spark, three_categories, prices, segments
):
    facts_df = make_facts_df(
        spark,
        [make_fact(store, 1, MONDAY, price) for store, price in enumerate(prices, 1)],
    )
    assert [
        row[2]
        for row in collect_sorted(segment_stores_by_price(facts_df, three_categories))
    ] == segments


def test_sample_stores_are_assigned_to_nearest_centroid(sample):
    tables = sample.read(FACTS), sample.read(PRODUCT.table)
    segments = np.array(
        [row[2] for row in collect_sorted(segment_stores_by_price(*tables))]
    )
    profiles = np.array(
        [row[2] for row in collect_sorted(build_category_profiles(*tables))]
    )
    labels = np.unique(segments)
    distances = [
        np.linalg.norm(profiles - profiles[segments == label].mean(axis=0), axis=1)
        for label in labels
    ]
    assert (
        len(labels) == 4
        and np.mean(labels[np.argmin(distances, axis=0)] == segments) >= 0.95
    )


def test_empty_kmeans_cluster_is_filled(spark):
    rows = [(1, [0.0], 0), (2, [0.1], 0), (3, [0.2], 0), (4, [9.0], 0), (5, [9.0], 0)]
    clustered_df = make_df(
        spark, rows, "sk_estabelecimento long, profile array<double>, cluster int"
    )
    assert [
        row[2] for row in collect_sorted(_fill_empty_clusters(clustered_df, 2))
    ] == [0, 0, 0, 1, 1]


def test_category_model_learns_only_from_training_descriptions(spark, warehouse):
    attributes_by_key = {
        -3: ("Desconhecido", "Desconhecido"),
        1: ("Arroz Marca", "GRÃOS"),
        2: ("Feijão Marca", "GRÃOS"),
        3: ("Sabão Marca", "FAXINA"),
        4: (None, "FAXINA"),
        5: ("SABAO MARCA", "SEGREDO"),
        6: ("sabão marca", None),
        10: ("???", "GRÃOS"),
    }
    products_df = make_df(
        spark,
        [(key, key, *attributes, 1.0) for key, attributes in attributes_by_key.items()],
        PRODUCT.schema,
    )
    predictions = train_and_test(products_df, warehouse.table("model"))
    held_out = collect_sorted(
        predictions.rows.filter("role <> 'train'"),
        "sk_produto",
        "role",
        "predicted_category",
    )
    assert held_out == [
        (5, "test", "FAXINA"),
        (6, "unlabelled", "FAXINA"),
        (10, "test", "GRÃOS"),
    ]
    assert (predictions.evaluation.test_rows, predictions.evaluation.model) == (2, 0.5)

    new_products_df = make_df(
        spark, [(1, "Sabão em pó")], "line_id long, ds_produto string"
    )
    assert (
        predict(new_products_df, warehouse.table("model"), "line_id")
        .first()
        .predicted_category
        == "FAXINA"
    )
    untrained_predictions = train_and_test(
        products_df.filter("cd_produto >= 5"), warehouse.table("model")
    )
    assert set(collect_sorted(untrained_predictions.rows, "predicted_category")) == {
        (None,)
    }


def test_category_model_beats_baseline_on_held_out_products(sample, warehouse):
    evaluation = train_and_test(
        sample.read(PRODUCT.table), warehouse.table("model")
    ).evaluation
    assert evaluation.model >= evaluation.baseline + 0.4


def test_imputation_skips_outlier_falls_back_to_market_price_and_ignores_test_prices(
    spark,
):
    def run_imputation(held_out_price):
        prices_by_day = {
            1: "5",
            8: "5",
            12: "50",
            15: held_out_price,
            22: "5",
            29: None,
        }
        facts = [
            make_fact(1, 1, date(2019, 3, day), price)
            for day, price in prices_by_day.items()
        ]
        facts += [
            make_fact(3, 2, "2019-03-01", "8"),
            make_fact(2, 2, "2019-03-02", "0"),
            make_fact(1, 3, "2019-03-15", "7"),
        ]
        return collect_sorted(
            impute_prices(make_facts_df(spark, facts)).rows.drop("actual_price")
        )

    expected = [
        (1, 1, date(2019, 3, 15), "test", 5.0),
        (1, 1, date(2019, 3, 29), "missing", 5.0),
        (2, 2, date(2019, 3, 2), "missing", 8.0),
    ]
    assert_same_rows(run_imputation("5"), expected)
    assert_same_rows(run_imputation("999"), expected)


def test_imputation_beats_product_median_on_held_out_prices(sample):
    evaluation = impute_prices(sample.read(FACTS)).evaluation
    assert (
        evaluation.test_rows >= 1000 and evaluation.model <= 0.9 * evaluation.baseline
    )


def make_weekly_facts_df(spark, recent_prices):
    prices_by_product = {
        1: ["10"] * 7 + ["100"] + ["10"] * 7 + ["100"] + recent_prices,
        2: [None] * 9 + ["3"] * 11,
    }
    rows = [
        make_fact(1, product, MONDAY + timedelta(weeks=week, days=2), price)
        for product, weekly_prices in prices_by_product.items()
        for week, price in enumerate(weekly_prices)
    ]
    return make_facts_df(spark, rows + IGNORED_FACTS)


def test_forecast_is_robust_to_outliers_and_ignores_test_weeks(spark):
    forecast_df = forecast_prices(
        make_weekly_facts_df(spark, ["10", None, "10", "10"])
    ).rows
    weeks = [MONDAY + timedelta(weeks=week) for week in range(16, 20)]
    assert collect_sorted(forecast_df.drop("forecast_price")) == [
        (1, week, actual, 100) for week, actual in zip(weeks, [10, None, 10, 10])
    ]
    assert forecast_df.filter(~F.col("forecast_price").between(9.5, 10.5)).isEmpty()
    perturbed_df = forecast_prices(make_weekly_facts_df(spark, ["77"] * 4)).rows
    assert collect_sorted(perturbed_df, "forecast_price") == collect_sorted(
        forecast_df, "forecast_price"
    )


def test_forecast_without_holdout_predicts_future_weeks(spark):
    forecast_df = forecast_prices(
        make_weekly_facts_df(spark, ["10"] * 4), horizon=1, hold_out=False
    ).rows
    week = MONDAY + timedelta(weeks=20)
    assert_same_rows(
        forecast_df.collect(),
        [(1, week, None, 10.0, pytest.approx(10, rel=0.01)), (2, week, None, 3.0, 3.0)],
    )


def test_forecast_is_comparable_to_naive_baseline_on_held_out_weeks(sample):
    evaluation = forecast_prices(sample.read(FACTS)).evaluation
    assert evaluation.test_rows >= 300 and evaluation.model <= 1.1 * evaluation.baseline
