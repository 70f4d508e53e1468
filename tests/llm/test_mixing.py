import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gondola.llm.mixing import assign_cyclic_weights, mix, plan_mix
from gondola.llm.words import word_count
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, words long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources_df = make_df(
        spark,
        [(name,) for name in ["b", None, "\U0001f600", "B", "￿", "b", ""]],
        "source string",
    )
    expected = {"": 1, "B": 2, "b": 3, "￿": 1, "\U0001f600": 2, None: 3}
    assert dict(assign_cyclic_weights(sources_df, (1, 2, 3)).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "tiny", 10),
        (2, "small", 100),
        (3, None, 890),
        (4, "void", None),
        (5, "unweighted", 0),
    ]
    weights_df = make_df(
        spark,
        [("tiny", 1.0), ("small", 1.0), (None, 1.0), ("void", 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan_df = plan_mix(
        make_df(spark, rows, DOCUMENT_SIZES_SCHEMA), weights_df, F.col("words")
    )
    assert dict(collect_sorted(plan_df, "source", "target")) == {
        "tiny": 30,
        "small": 300,
        None: 670,
        "void": 0,
        "unweighted": 0,
    }
    copies = dict(collect_sorted(plan_df, "doc_id", "copies"))
    assert [copies[doc_id] for doc_id in (1, 2, 4, 5)] == [3, 3, 0, 0]


def test_source_sizes_approximate_targets_regardless_of_partitioning(
    spark, as_if_large
):
    random = Random(1)
    rows = [
        (doc_id, random.choice("aaaabcd"), int(random.lognormvariate(5, 1)))
        for doc_id in range(4_000)
    ]
    rows += [(None, "b", 70)] * 500
    weights_df = make_df(spark, list(zip("abcd", [1.0, 2.0, 3.0, 1.0])), WEIGHTS_SCHEMA)
    plan_rows = plan_mix(
        make_df(spark, rows, DOCUMENT_SIZES_SCHEMA), weights_df, F.col("words")
    ).collect()
    for source in "abcd":
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) < max(row.size for row in source_rows)
    assert sum({row.source: row.target for row in plan_rows}.values()) == pytest.approx(
        sum(row[2] for row in rows)
    )
    shuffled_df = make_df(spark, rows[::-1], DOCUMENT_SIZES_SCHEMA).repartition(3)
    assert Counter(
        plan_mix(shuffled_df, weights_df, F.col("words")).collect()
    ) == Counter(plan_rows)
    assert Counter(
        plan_mix(shuffled_df, weights_df, F.col("words"), seed=1).collect()
    ) != Counter(plan_rows)


def test_mix_preserves_all_columns_when_upsampling(spark):
    rows = [
        (1, "rare", "a\tb"),
        (1, "rare", "a\tb"),
        (2, "rare", None),
        *((3, "common", "c " * 50_000),) * 2,
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, source string, text string")
    )
    weights_df = make_df(spark, [("rare", 1.0), ("common", 1.0)], WEIGHTS_SCHEMA)
    mixed_df = mix(
        documents_df, weights_df, word_count(F.col("text")), share=50_012 / 100_004
    )
    assert mixed_df.columns == documents_df.columns
    assert set(mixed_df.collect()) == set(documents_df.collect())
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, 2: 3, 3: 1}


def test_mix_returns_no_rows_for_empty_input(spark):
    documents_df = make_df(spark, [], DOCUMENT_SIZES_SCHEMA)
    assert (
        mix(
            documents_df, assign_cyclic_weights(documents_df, (1, 2)), F.col("words")
        ).count()
        == 0
    )
