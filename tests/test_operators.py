from collections import Counter
from decimal import Decimal
from itertools import combinations
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gondola.operators.components import with_components
from gondola.operators.effects import fit_row_effects
from gondola.operators.joins import (
    join_lookup,
    join_lookups,
    build_membership_lookup,
    repeated_join,
)
from gondola.operators.numbering import number_rows, with_exclusive_prefix_sum
from gondola.operators.pairs import find_matching_pairs
from gondola.operators.quantiles import compute_medians, compute_price_quantiles
from gondola.operators.selection import extract, first_per_key, last_per_key
from gondola.operators.similarity import choose_lsh_params
from gondola.operators.sizing import spread
from gondola.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, collect_sorted


def get_largest_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows are duplicates with key 1 and a tenth have a null key."""
    row_id = F.col("id")
    return spark.range(0, 20_000, 1, 32).select(
        F.when(row_id % 2 == 0, 1).when(row_id % 10 != 1, row_id % 501).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = make_df(
        spark,
        [(key, -key) for key in range(300)] + [(1, 7), (None, 0)],
        "key long, found long",
    )
    assert Counter(join_lookup(skewed, lookup_df, "key", how).collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_salted_lookup_distributes_hot_key(spark, as_if_large, configure, skewed):
    configure("spark.sql.shuffle.partitions", "32")
    lookup_df = spark.range(501).toDF("key")
    assert get_largest_partition_fraction(skewed.join(lookup_df, "key", "left")) >= 0.5
    assert (
        get_largest_partition_fraction(join_lookup(skewed, lookup_df, "key", "left"))
        < 0.15
    )


def test_large_membership_lookup_avoids_shuffling_input(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    df = materialize(spark.range(5003))
    keys_df = materialize(spark.range(5000))
    matched_df = join_lookups(df, [build_membership_lookup(df, keys_df)])
    assert collect_sorted(matched_df) == collect_sorted(keys_df)
    assert (
        "hashpartitioning"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_spread_repartitions_only_inputs_with_few_splits(spark, configure):
    df = materialize(
        spark.range(300_000, numPartitions=1).select(F.xxhash64("id").alias("value"))
    )
    checksums = F.count("*"), F.bit_xor("value")
    assert spread(df).agg(*checksums).first() == df.agg(*checksums).first()
    if spark.sparkContext.defaultParallelism > 2:
        assert get_largest_partition_fraction(spread(df)) < 0.5
    configure("spark.sql.files.maxPartitionBytes", "200k")
    assert spread(many_splits_df := df.select("value")) is many_splits_df


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    values = Random(1).sample(range(10**6), 3000)
    numbered_df = number_rows(
        make_df(spark, [(value,) for value in values], "value long"),
        [F.desc("value")],
        "number",
        start=2**40,
    )
    assert collect_sorted(numbered_df, "number", "value") == list(
        enumerate(sorted(values, reverse=True), 2**40)
    )
    assert len(numbered_df.inputFiles()) > 1


def test_exclusive_prefix_sum_across_partitions(spark, as_if_large):
    totals_df = with_exclusive_prefix_sum(
        spark.range(500), ["id"], F.col("id"), "total"
    )
    assert collect_sorted(totals_df) == [
        (row_id, sum(range(row_id))) for row_id in range(500)
    ]


def test_first_and_last_row_per_key(spark):
    df = make_df(
        spark,
        [("b", 1, 2), (None, 1, 1), ("c", 1, 3), ("d", None, 4)],
        "name string, key int, line int",
    )
    assert collect_sorted(first_per_key(df, ["key"], ["line"])) == [
        (None, 1, 1),
        ("d", None, 4),
    ]
    assert collect_sorted(last_per_key(df, ["key"], ["line"])) == [
        ("c", 1, 3),
        ("d", None, 4),
    ]


def test_extract_filters_before_projecting(spark):
    df = make_df(spark, [(1, None), (2, None), (3, "x")], "id int, name string")
    assert collect_sorted(extract(df)) == collect_sorted(df)
    assert collect_sorted(extract(df, ["name"], "id < 3")) == [(None,), (None,)]
    assert collect_sorted(
        extract(df, {"name": "label"}, "id < 3", distinct=True), "label"
    ) == [(None,)]


def test_quantiles_match_numpy(spark, as_if_large):
    rng = Random(2)
    groups = {
        key: [Decimal(rng.randint(1, 30)) / 4 for _ in range(size)]
        for key, size in {None: 6, 1: 1, 2: 2, 3: 501}.items()
    }
    rows = [(key, price) for key, prices in groups.items() for price in [*prices, None]]
    prices = make_df(spark, rows, "key int, price decimal(18,2)")
    probabilities = {"lowest": 0, "tenth": 0.1, "half": 0.5, "highest": 1}
    quantiles_df = compute_price_quantiles(
        prices, ["key"], "price", probabilities
    ).select("key", *(F.col(name).cast("double") for name in probabilities))
    expected = [
        (
            key,
            *np.quantile(
                np.array(values, float), list(probabilities.values())
            ).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)
    assert dict(compute_medians(prices, ["key"], "price").collect()) == {
        key: median(values) for key, values in groups.items()
    }


def test_tiled_pairs_are_complete_and_balanced_across_partitions(spark, as_if_large):
    groups = {"crowded": range(90), "small": range(100, 103), "lone": [200]}
    members_df = make_df(
        spark,
        [(name, member) for name, ids in groups.items() for member in ids],
        "name string, id int",
    )
    pairs_df = find_matching_pairs(
        members_df, ["name"], F.col("a.id") < F.col("b.id"), tile_size=10
    )
    assert collect_sorted(pairs_df, "a.id", "b.id") == [
        pair for ids in groups.values() for pair in combinations(ids, 2)
    ]
    assert get_largest_partition_fraction(pairs_df) < 0.35


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    rng = Random(4)
    path_nodes = rng.sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((399, node) for node in range(200, 300)),
        (160, 160),
        (171, 170),
        (170, 171),
    ]
    edges += [(rng.randrange(300, 390), rng.randrange(300, 390)) for _ in range(50)]
    components_df = with_components(
        spark.range(400),
        "id",
        make_df(spark, edges, "one long, other long"),
        "component",
    )
    assert dict(components_df.collect()) == reference_connected_components(
        range(400), edges
    )


def fit_least_squares_effects(cells) -> dict:
    rows = sorted({cell[0] for cell in cells})
    columns = sorted({cell[1] for cell in cells})
    design_matrix = [
        [row == key for key in rows] + [column == key for key in columns]
        for row, column, _ in cells
    ]
    effects = dict(
        zip(
            rows,
            np.linalg.lstsq(
                np.array(design_matrix, float), [cell[2] for cell in cells]
            )[0],
        )
    )
    components = reference_connected_components(
        rows, [(a[0], b[0]) for a, b in combinations(cells, 2) if a[1] == b[1]]
    )
    return {
        row: effects[row]
        - np.mean([effects[key] for key in rows if components[key] == components[row]])
        for row in rows
    }


def assert_effects_match_least_squares(spark, coordinates):
    rng = Random(5)
    cells = [(row, column, rng.uniform(0, 3)) for row, column in sorted(coordinates)]
    effects_df = fit_row_effects(
        make_df(spark, cells, "row long, column long, value double")
    )
    assert dict(collect_sorted(effects_df, "row", "effect")) == pytest.approx(
        fit_least_squares_effects(cells), abs=1e-8
    )


def test_effects_match_least_squares_solution(spark):
    rng = Random(6)
    dense_coords = {
        (row, column)
        for row in range(20)
        for column in {0, *rng.sample(range(12), rng.randint(1, 6))}
    }
    path_coords = {(row, row + step) for row in range(100, 105) for step in (0, 1)}
    assert_effects_match_least_squares(
        spark, dense_coords | path_coords | {(200, 200), (200, 201)}
    )


def test_repeated_join_does_not_broadcast_small_lookup(spark, skewed):
    df = materialize(skewed)
    lookup_df = materialize(spark.range(400).toDF("key"))
    with repeated_join(df, "key") as join:
        joined_df = join(lookup_df)
        assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key"))
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )


def test_effects_without_broadcasts(spark, as_if_large):
    assert_effects_match_least_squares(
        spark, {(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (4, 9)}
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.99, 1])
def test_lsh_params_bound_false_negative_rate(threshold):
    bands, hashes_per_band = choose_lsh_params(threshold, 0.001)
    assert (1 - threshold**hashes_per_band) ** bands <= 0.001
