"""Document quality scoring trained on pairwise preferences.

In the Bradley-Terry model, the probability that one document is preferred over another is the sigmoid
of the difference of their *strengths*. Strength is linear in a document's features, so it is fitted
with logistic loss on feature differences. Differences do not determine an intercept, so the pass/fail
threshold is chosen after training, at a quantile of the strengths of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.arrays import lengths_to_offsets
from gondola.llm.columns import quoted_col
from gondola.llm.text_signals import compute_text_signals
from gondola.llm.training import bounded_sample, logit, sigmoid
from gondola.llm.words import sanitize_text
from gondola.sources.scratch import materialize

_SEGMENTS = 8
_RIDGE_PENALTY = 0.5
_NEWTON_STEPS = 50
# Strengths are clipped to this magnitude and rounded to three decimals, which bounds the histogram size.
_MAX_STRENGTH = 50.0


def _piecewise_linear_features(
    signals: np.ndarray, signal_min: np.ndarray, signal_range: np.ndarray
) -> np.ndarray:
    """Encode each signal as its clipped position in each equal-width segment, to allow nonlinear effects."""
    position = (signals - signal_min) / signal_range * _SEGMENTS
    return (
        (position[:, :, None] - np.arange(_SEGMENTS))
        .clip(0, 1)
        .reshape(len(signals), -1)
    )


@dataclass(frozen=True)
class Ranker:
    """Ranking model holding the training signal ranges and feature weights. The default ranks all texts equally."""

    lowest: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0
    weights: np.ndarray | float = 0.0
    centre: float = 0.0

    def strengths(self, texts: pa.Array) -> pa.Array:
        strengths = (
            _piecewise_linear_features(
                compute_text_signals(texts), self.lowest, self.spread
            )
            * self.weights
        ).sum(axis=1)
        return pa.array(
            (strengths - self.centre).clip(-_MAX_STRENGTH, _MAX_STRENGTH).round(3)
        )

    def strength(self, text: Column) -> Column:
        return F.arrow_udf(lambda texts: self.strengths(texts), "double")(
            sanitize_text(text)
        )


def preferences_from_labels(labels: DataFrame, max_pairs: int = 20_000) -> DataFrame:
    """Pair ids labelled 1 (``better``) with ids labelled 0 (``worse``). Expects two columns: id, then label."""
    labels = labels.toDF("id", "label").withColumn("id", F.col("id").cast("long"))
    ids_by_class = [
        bounded_sample(labels.filter(F.col("label") == label).select("id"), max_pairs)
        .toArrow()["id"]
        .to_numpy()
        for label in (1, 0)
    ]
    num_pairs = (
        min(max_pairs, 4 * max(map(len, ids_by_class)))
        if all(map(len, ids_by_class))
        else 0
    )
    rng = np.random.default_rng(0)
    pairs = pa.table(
        [rng.permutation(np.resize(ids, num_pairs)) for ids in ids_by_class],
        ["better", "worse"],
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimize ridge-penalized logistic loss on feature differences (better minus worse) with Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = sigmoid(-(differences @ weights))
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, error_prob @ differences - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` rows of ``preferences``, with id columns ``better`` and ``worse``.

    Pairs are sampled by hash, and only their documents' signals are collected to the driver. Duplicate
    pairs count once, and pairs with a null or unknown id are ignored. If an id is duplicated in
    ``documents``, one of its texts is used. With no valid pairs, all texts get the same strength.
    """
    pairs = bounded_sample(
        preferences.select(F.col("better").cast("long"), F.col("worse").cast("long")),
        max_pairs,
    )
    sampled_ids = pairs.select(F.explode(F.array("better", "worse")).alias("id"))
    texts = documents.select(
        quoted_col(id_column).cast("long"), sanitize_text(quoted_col(text_column))
    ).toDF("id", "text")
    signals_udf = F.arrow_udf(
        lambda batch: pa.array(list(compute_text_signals(batch))), "array<double>"
    )
    doc_signals = texts.join(F.broadcast(sampled_ids), "id", "left_semi").select(
        "id", signals_udf("text").alias("signals")
    )
    doc_signals = (
        doc_signals.groupBy("id")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
        .sort_by("id")
    )

    ids, pairs = doc_signals["id"].to_numpy(), np.array(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    better, worse = np.searchsorted(ids, pairs[:, np.isin(pairs, ids).all(axis=0)])
    if not len(better):
        return Ranker()
    signals = np.stack(doc_signals["signals"].to_numpy())
    signal_min = signals.min(axis=0)
    signal_range = np.ptp(signals, axis=0) + 1e-9
    features = _piecewise_linear_features(signals, signal_min, signal_range)
    weights = fit_weights(features[better] - features[worse])
    return Ranker(signal_min, signal_range, weights, float(np.mean(features @ weights)))


def _choose_threshold(
    strengths: DataFrame, reject_share: float, leeway: float
) -> float:
    """Return the midpoint of the widest strength gap within ``leeway`` of the target quantile, or of the nearest gap."""
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    values = histogram["strength"].to_numpy()
    cumulative_counts = lengths_to_offsets(histogram["count"].to_numpy())
    if not len(values):
        return 0.0
    edges = np.concatenate([values[:1] - 0.001, values, values[-1:] + 0.001])
    distance = np.abs(cumulative_counts / cumulative_counts[-1] - reject_share)
    gap_index = np.argmax(np.diff(edges) * (distance <= max(leeway, distance.min())))
    return float(edges[gap_index : gap_index + 2].mean())


def score_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject_share: float,
    leeway: float = 0.0,
    pass_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``strength``, ``score`` (0 to 1) and ``passes`` flag.

    The lowest-ranked ``reject_share`` of rows fail. ``leeway`` is a tolerance on that fraction: the
    threshold is placed in the widest gap between strengths in that range. The score is a sigmoid of
    the strength and equals ``pass_score`` at the threshold. Ties, such as duplicate rows, pass or fail
    together. Null text is scored as empty, long texts are not truncated, and null ids are scored normally.
    """
    strength = ranker.strength(quoted_col(text_column))
    strengths = materialize(
        documents.select(quoted_col(id_column), strength).toDF("id", "strength")
    )
    margin = F.col("strength") - _choose_threshold(strengths, reject_share, leeway)
    score = 1 / (1 + F.exp(-margin - logit(pass_score)))
    return strengths.select("*", score, margin > 0).toDF(
        id_column, "strength", "score", "passes"
    )
