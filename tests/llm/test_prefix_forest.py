import numpy as np
import pytest

from gondola.llm.prefix_forest import ForestSettings, PrefixForest
from gondola.llm.vectors import l2_normalize
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    unit_vectors = l2_normalize(vectors.astype(float))
    rows = []
    for query_id in query_ids:
        scores = np.sum(unit_vectors * unit_vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("clusters", [1, 40], ids=["no structure", "clusters"])
def test_recall_and_exact_scores_across_shards(spark, clusters):
    rng = np.random.default_rng(clusters)
    centroids = rng.standard_normal((clusters, 48)) * 3 * (clusters > 1)
    vectors = (
        centroids[rng.integers(clusters, size=6_000)] + rng.standard_normal((6_000, 48))
    ).astype(np.float32)
    vectors[::7] = vectors[0]
    embeddings = make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    forest = PrefixForest(
        embeddings, ForestSettings(shard_rows=2_500, block_queries=70)
    )
    queries = embeddings.filter("vec_id % 50 = 0")
    expected = brute_force_knn(vectors, range(0, 6_000, 50), 5)

    actual = collect_sorted(forest.search(queries, 5), "query_id", "vec_id")
    assert len(actual) == len(expected)
    assert len(set(actual) & {(row[0], row[2]) for row in expected}) >= 0.95 * len(
        expected
    )
    assert_same_rows(forest.search(queries, 5, recall=1).collect(), expected)


def test_search_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    rows += [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [0.0, 2.0]),
        (11, [0.0, -3.0]),
        (13, [-1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    forest = PrefixForest(embeddings)
    queries = embeddings.filter("vec_id <= 10 OR vec_id IS NULL")
    assert collect_sorted(forest.search(queries, 5)) == [
        (10, 1, 11, 0.0),
        (10, 2, 12, 0.0),
        (10, 3, 13, -1.0),
    ]
    assert collect_sorted(forest.search(queries, 1, skip_own_id=False)) == [
        (9, 1, 9, 1.0),
        (10, 1, 10, 1.0),
    ]


def test_empty_table(spark):
    empty_df = make_df(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert PrefixForest(empty_df).search(single_row_df, 5).count() == 0
    assert PrefixForest(single_row_df).search(empty_df, 5).count() == 0
