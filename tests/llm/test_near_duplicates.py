import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gondola.llm import near_duplicates
from gondola.llm.bottom_k import SimilaritySettings, compute_shingle_sets
from gondola.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    reference_connected_components,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

BIGRAM_SIMILARITY = SimilaritySettings(shingle_words=2)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(
    rows: list[tuple], settings: SimilaritySettings
) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, settings.shingle_words)) for doc_id, text in rows
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if None not in (id_a, id_b)
        and a
        and 100 * len(a & b) >= settings.percent * len(a | b)
    ]
    component_by_id = reference_connected_components(
        {doc_id for doc_id, _ in rows}, edges
    )
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            component_by_id[doc_id],
            component_by_id[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_groups_match_brute_force_on_edge_cases_and_at_threshold(spark):
    long_text = prose(Random(1), 60_000)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \t\r\n",
                "one",
                " ONE\x0b",
                "É x",
                "é x",
                "a\xa0b",
                "a b",
                "A\nb a b",
            ]
        ),
        *[
            (20, make_numbered_words(0, 101)),
            (21, make_numbered_words(0, 81)),
            (22, make_numbered_words(200, 301)),
            (23, make_numbered_words(200, 280)),
        ],
        *[
            (32 - step, make_numbered_words(400 + 10 * step, 501 + 10 * step))
            for step in range(3)
        ],
        *[
            (40, long_text),
            (41, replace_random_words(Random(2), long_text, 2_000)),
            (42, long_text[:200_000] + make_numbered_words(0, 30_000)),
        ],
        *[
            (None, "a b"),
            (50, "twice over"),
            (50, "twice over"),
            (50, "under one id"),
            (49, "under one id"),
        ],
    ]
    actual = collect_sorted(
        find_near_duplicate_groups(
            with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
            BIGRAM_SIMILARITY,
        )
    )
    assert actual == brute_force_near_duplicates(rows, BIGRAM_SIMILARITY)
    component_by_id = {row[0]: row[2] for row in actual}
    assert [
        component_by_id[doc_id] for doc_id in (1, 5, 7, 21, 23, 32, 41, 42, 50)
    ] == [1, 4, 7, 20, 23, 30, 40, 42, 49]


def test_large_groups_near_threshold_match_brute_force(
    spark, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_LIST_TILE_MEMBERS", 24)
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 2**16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = Random(3)
    base_text = prose(rng, 120)
    passage = prose(rng, 90)
    texts = [
        replace_random_words(rng, base_text, rng.randint(2, 6)) for _ in range(200)
    ] + [passage] * 30
    texts += [f"{passage} {prose(rng, rng.randint(5, 60))}" for _ in range(80)]
    texts += [prose(rng, 100) for _ in range(50)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, BIGRAM_SIMILARITY)
    assert 110 < sum(row[3] for row in expected) < 260
    assert (
        collect_sorted(
            find_near_duplicate_groups(
                make_df(spark, rows, DOCUMENTS_SCHEMA), BIGRAM_SIMILARITY
            )
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = prose(Random(4), 300)
    rows = [
        (3, text),
        (2, replace_random_words(Random(5), text, 2)),
        (4, replace_random_words(Random(6), text, 40)),
        (5, None),
        (None, text),
    ]
    documents = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted(deduplicated) == [
        row for row in collect_sorted(documents) if row[0] != 3
    ]


def test_empty_table(spark):
    groups = find_near_duplicate_groups(make_df(spark, [], DOCUMENTS_SCHEMA))
    assert (groups.columns, groups.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingles_do_not_cross_document_boundaries(width):
    texts = ["a b c", "", "a b c", "c", "a b c d e f a b c d e", "a b"]
    shingle_sets = compute_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    for (text_a, a), (text_b, b) in combinations(zip(texts, shingle_sets), 2):
        assert len(np.intersect1d(a, b)) == len(
            shingles(text_a, width) & shingles(text_b, width)
        )
    assert [len(shingle_set) for shingle_set in shingle_sets] == [
        len(shingles(text, width)) for text in texts
    ]


@pytest.mark.parametrize("union", [40, 100, 1_000])
def test_sketch_false_negative_rate_is_bounded_at_threshold(union):
    rng = np.random.default_rng(union)
    settings = SimilaritySettings(miss_rate=0.02)
    false_negatives = 0
    for _ in range(1_000):
        hashes = rng.integers(0, 2**63, union).astype(np.uint64)
        labels = np.arange(2)
        settings.connect(
            [np.sort(hashes[union // 10 :]), np.sort(hashes[: -(union // 10)])], labels
        )
        false_negatives += labels[1]
    assert false_negatives <= (30 if union > settings.sketch_size else 0)
