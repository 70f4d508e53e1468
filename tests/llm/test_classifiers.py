from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gondola.llm.quality import (
    Ranker,
    fit_ranker,
    fit_weights,
    preferences_from_labels,
    score_quality,
)
from gondola.llm.toxicity import fit_toxicity, risk_gradient
from gondola.llm.training import sigmoid
from tests.llm.corpora import DOCUMENTS_SCHEMA, prose, with_conflicting_columns, words
from tests.support import make_df, collect_sorted

# Synthetic toxic terms: two words, and a stem that takes any suffix.
TOXIC_WORDS = ["grumpkin", "Snollygog!", "blatherp{}"]
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(8)),
]
EDGE_CASE_ROWS = [
    (9_000, None),
    (9_001, ""),
    (9_002, " \n"),
    (None, "no id"),
    (9_003, "twice"),
    (9_003, "twice"),
]


def insulting(random: Random, count: int) -> str:
    tokens = words(random, count)
    for index in random.sample(range(count), 2 + count // 40):
        tokens[index] = random.choice(TOXIC_WORDS).format(*words(random, 1))
    return " ".join(tokens)


def test_toxicity_model_learns_from_partially_labelled_positives(spark):
    random = Random(1)
    rows = [
        (doc_id, (prose if doc_id % 5 else insulting)(random, random.randint(30, 200)))
        for doc_id in range(1_000)
    ]
    train_df = with_conflicting_columns(
        make_df(spark, rows[:700] + EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )
    positives_df = make_df(
        spark, [(doc_id,) for doc_id in [*range(0, 250, 5), 0, None, -1]], "doc_id long"
    )
    model = fit_toxicity(train_df, positives_df, prior=0.2)
    assert model == fit_toxicity(train_df.repartition(3), positives_df, prior=0.2)

    toxic_suffix_row = (9_004, prose(random, 20_000) + " grumpkin" * 1_000)
    holdout_df = make_df(
        spark,
        [
            *rows[700:],
            *EDGE_CASE_ROWS,
            toxic_suffix_row,
            (9_005, prose(random, 50_000)),
        ],
        DOCUMENTS_SCHEMA,
    )
    scores = dict(holdout_df.select("doc_id", model.score(F.col("text"))).collect())
    assert (
        sum(
            (scores[doc_id] >= 0.3) != (doc_id % 5 == 0) for doc_id in range(700, 1_000)
        )
        <= 3
    )
    assert scores[9_000] == scores[9_001] == min(scores.values()) > 0
    assert scores[9_005] < 0.3 < scores[9_004]


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    is_toxic = np.array([True, False, False])
    initial_gradient, overfit_gradient = (
        risk_gradient(np.array([margin, -margin, -margin]), is_toxic, 0.3)
        for margin in (0.0, 5.0)
    )
    assert initial_gradient[0] < 0 < initial_gradient[1]
    assert overfit_gradient[1] < 0 < overfit_gradient[0]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_toxicity_score_equals_prior_without_positive_examples(spark, rows):
    model = fit_toxicity(
        make_df(spark, rows, DOCUMENTS_SCHEMA),
        make_df(spark, [], "doc_id long"),
        prior=0.1,
    )
    scores_df = make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).select(
        model.score(F.col("text"))
    )
    assert [score for (score,) in scores_df.collect()] == pytest.approx(
        [0.1] * len(EDGE_CASE_ROWS)
    )


def test_recovers_bradley_terry_weights_from_noisy_pairwise_comparisons():
    random = np.random.default_rng(2)
    true_weights = np.array([1.5, -0.5, 0.0])
    feature_diffs = random.standard_normal((20_000, 3))
    first_wins = random.random(20_000) < sigmoid(feature_diffs @ true_weights)
    assert fit_weights(
        feature_diffs * np.where(first_wins, 1, -1)[:, None]
    ) == pytest.approx(true_weights, abs=0.06)


def test_ranker_scores_held_out_documents_and_applies_quantile_threshold(spark):
    random = Random(3)
    texts = [prose(random, random.randint(20, 300)) for _ in range(600)]
    rows = [
        (doc_id, text if doc_id % 4 else random.choice(TEXT_CORRUPTIONS)(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (-5, 0),
    ]
    documents_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    ranker = fit_ranker(
        documents_df,
        preferences_from_labels(make_df(spark, labels, "doc_id long, quality int")),
    )

    scored_rows = score_quality(
        documents_df, ranker, reject_share=0.22, leeway=0.05, pass_score=0.3
    ).collect()
    assert all(
        row.passes == (row.doc_id % 4 > 0) == (row.score >= 0.3) for row in scored_rows
    )
    assert score_quality(documents_df, ranker, reject_share=0.6).filter(
        "passes"
    ).count() == pytest.approx(240, abs=3)

    corrupt_suffix_row = (
        9_004,
        texts[1] + " " + TEXT_CORRUPTIONS[1](prose(random, 40_000)),
    )
    scored_edge_cases = score_quality(
        make_df(
            spark, [*EDGE_CASE_ROWS, rows[1], corrupt_suffix_row], DOCUMENTS_SCHEMA
        ),
        ranker,
        0.5,
    ).collect()
    strengths = {row.doc_id: row.strength for row in scored_edge_cases}
    assert len(scored_edge_cases) == 8 and all(
        0 <= row.score <= 1 for row in scored_edge_cases
    )
    assert strengths[9_000] == strengths[9_001] and strengths[9_004] < strengths[1] - 3


def test_documents_all_pass_or_all_fail_without_preferences(spark):
    documents_df = make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    positive_labels_df = make_df(spark, [(9_003, 1)], "doc_id long, quality int")
    assert (
        fit_ranker(documents_df, preferences_from_labels(positive_labels_df))
        == Ranker()
    )
    for reject_share, passes in [(0.1, True), (0.9, False)]:
        assert collect_sorted(
            score_quality(documents_df, Ranker(), reject_share), "passes"
        ) == [(passes,)] * len(EDGE_CASE_ROWS)
    assert (
        score_quality(make_df(spark, [], DOCUMENTS_SCHEMA), Ranker(), 0.1).count() == 0
    )
