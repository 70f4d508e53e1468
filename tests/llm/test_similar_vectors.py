import numpy as np
import pytest

from gondola.llm.cap_filters import CapSettings, ProductCode
from gondola.llm.similar_vectors import _build_filter_cells, find_similar_vector_groups
from gondola.llm.vectors import l2_normalize
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.support import make_df, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_with_similarity(rng, vectors: np.ndarray, cosine) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(("blocks", "codewords"), [(2, 64), (3, 16)])
def test_list_decoding_matches_brute_force(blocks, codewords):
    code = ProductCode(16 * blocks, CapSettings(blocks=blocks, codewords=codewords))
    codeword_indices = np.unravel_index(np.arange(code.size), [codewords] * blocks)
    all_filters = np.hstack(
        [
            codebook[indices]
            for codebook, indices in zip(code.codewords, codeword_indices)
        ]
    )
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((200, 16 * blocks)))
    assert np.array_equal(
        code.list_decode(vectors),
        np.nonzero(vectors @ all_filters.T >= code.cap_height),
    )


@pytest.mark.parametrize("dimension", [3, 64, 200])
def test_pairs_at_threshold_share_a_filter(dimension):
    rng = np.random.default_rng(2)
    code = ProductCode(dimension, CapSettings())
    vectors = l2_normalize(rng.standard_normal((2_000, dimension)))
    assignments = [
        code.filters(batch)
        for batch in (vectors, make_vectors_with_similarity(rng, vectors, 0.93))
    ]
    left_filters, right_filters = (
        np.split(filters, np.cumsum(counts)[:-1]) for filters, counts in assignments
    )
    assert sum(not set(a) & set(b) for a, b in zip(left_filters, right_filters)) <= 2


def test_groups_match_brute_force_with_skewed_filters(spark, as_if_large):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((150, 32)))
    dense_cluster = make_vectors_with_similarity(
        rng, base_vectors[[0] * 150], rng.uniform(0.94, 0.99, (150, 1))
    )
    similar_vectors = make_vectors_with_similarity(
        rng, base_vectors, rng.choice([0.9299999, 0.9300001, 0.97], (150, 1))
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, dense_cluster, similar_vectors, dense_cluster[[0] * 30]]
        )
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_by_id = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = find_similar_vector_groups(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), label_column="label", tile_size=40
    )
    assert collect_sorted(actual) == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in component_by_id.items()
    ]


def test_near_duplicates_are_replicated_to_few_shared_filters(spark):
    rng = np.random.default_rng(4)
    centroids = l2_normalize(rng.standard_normal((51, 32)))
    vectors = make_vectors_with_similarity(
        rng, np.repeat(centroids, [200, *[2] * 50], axis=0), 0.999
    )
    rows = [
        (vec_id, vec_id, 1, 0, vector) for vec_id, vector in enumerate(vectors.tolist())
    ]
    distinct_vectors = make_df(
        spark, rows, "node long, id long, copies long, space long, vector array<double>"
    )
    assert ProductCode(32, CapSettings()).filters(vectors)[1].mean() > 50
    assert (
        len(rows)
        <= _build_filter_cells(distinct_vectors, CapSettings(), tile_size=512).count()
        <= 5 * len(rows)
    )


def test_only_vectors_of_equal_dimension_are_grouped(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    rows = [
        (10 * length + variant, [1.0 + variant / 10, *[1.0] * length], 1)
        for length in (1, 2, 3)
        for variant in range(3)
    ]
    actual = find_similar_vector_groups(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    assert collect_sorted(actual) == [
        (vec_id, 2, vec_id // 10 * 10, vec_id % 10 == 0) for vec_id, *_ in rows
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [1.0, 1.0], 1),
        (32, [1.0, 1.0], 1),
    ]
    actual = find_similar_vector_groups(
        with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA)),
        label_column="label",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [None, *range(12), 20, 21, 22]
    ]
    assert collect_sorted(actual) == [
        *singletons,
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
        (32, 3, 30, False),
    ]


def test_empty_table(spark):
    assert (
        find_similar_vector_groups(make_df(spark, [], EMBEDDINGS_SCHEMA)).count() == 0
    )
