"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation queues provide confirmed toxic examples but no confirmed negatives. The loss on non-toxic text
is therefore estimated as the loss on unlabelled text minus the contribution of its toxic fraction (the
class *prior*). A negative estimate indicates overfitting, in which case training reverses its gradient.
See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

The model is linear in term densities (length-normalized counts), where terms are words and word prefixes.
Weights are non-negative, so the terms form an interpretable list of toxicity indicators.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.arrays import to_list_array, lengths_to_parent_indices
from gondola.llm.bottom_k import compute_shingle_sets
from gondola.llm.columns import quoted_col
from gondola.llm.training import bounded_sample, logit, sigmoid
from gondola.llm.words import sanitize_text, split_words, chunk_texts
from gondola.sources.scratch import materialize, scratch_scope

_STEM_LENGTHS = (4, 5, 6, 7)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"
# Densities are counts per this many words. It is also added to each text's length to smooth short texts.
_WORDS = 50
# Minimum z-score of a term's association with toxic examples for it to be a candidate feature.
_MIN_EVIDENCE = 3.0
_TRAINING_STEPS = 400
# L2 regularization strength, relative to the loss on one toxic example.
_RIDGE_PENALTY = 0.05


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one array per stem length (null if the word is too short), then the full words with a trailing space."""
    words = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        pc.if_else(lengths >= length, pc.utf8_slice_codeunits(words, 0, length), None)
        for length in _STEM_LENGTHS
    )
    return [*stems, pc.utf8_replace_slice(words, 2**31 - 1, 2**31 - 1, " ")]


def _compute_term_densities(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms and their sparse density matrix in COO format: text indices, term indices and densities.

    If ``terms`` is None, use all terms found in ``texts``.
    """
    words = split_words(texts)
    term_arrays = _extract_terms(words.vocabulary)
    terms = (
        pa.concat_arrays(term_arrays).drop_null().unique() if terms is None else terms
    )
    codes = np.stack(
        [
            pc.index_in(array, terms).fill_null(-1).to_numpy()[words.codes]
            for array in term_arrays
        ]
    )
    flat_idx, counts = np.unique(
        (lengths_to_parent_indices(words.per_text) * len(terms) + codes)[codes >= 0],
        return_counts=True,
    )
    text_idx, term_idx = np.divmod(flat_idx, max(len(terms), 1))
    return (
        terms,
        text_idx,
        term_idx,
        counts * _WORDS / (words.per_text[text_idx] + _WORDS),
    )


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    weights: list[float]
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        terms = pa.array(self.terms, texts.type)
        weights = np.append(self.weights, 0)
        margins = []
        for chunk in chunk_texts(texts):
            words = split_words(texts[chunk])
            term_arrays = _extract_terms(words.vocabulary)
            word_weights = sum(
                weights[pc.index_in(array, terms).fill_null(-1).to_numpy()]
                for array in term_arrays
            )
            totals = np.bincount(
                lengths_to_parent_indices(words.per_text),
                word_weights[words.codes],
                len(words.per_text),
            )
            margins.append(self.bias + totals * _WORDS / (words.per_text + _WORDS))
        return pa.array(sigmoid(np.concatenate(margins)))

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the whole text. Null or empty text gets the model's minimum score."""
        return F.arrow_udf(lambda texts: self.probabilities(texts), "double")(
            sanitize_text(text)
        )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            shingles[:1].view(np.int64).sum()
            for shingles in compute_shingle_sets(texts, 3)
        ]
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            terms, text_idx, term_idx, _ = _compute_term_densities(
                batch["text"][chunk], None
            )
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[text_idx]
            counts = (
                np.bincount(term_idx[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch([terms, *counts], ["term", "toxic", "unlabelled"])


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most overrepresented in toxic examples by z-score, after approximate MinHash deduplication."""
    minhash = F.arrow_udf(_compute_minhashes, "long")("text")
    deduplicated = (
        examples.withColumn("minhash", minhash)
        .groupBy("toxic", "minhash")
        .agg(F.min("text").alias("text"))
    )
    deduplicated = materialize(deduplicated)
    toxic_rate = deduplicated.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return []
    counts = deduplicated.mapInArrow(
        _count_terms, "term string, toxic long, unlabelled long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    )
    doc_freq = F.col("toxic") + F.col("unlabelled")
    z_score = F.try_divide(
        F.col("toxic") - doc_freq * toxic_rate,
        F.sqrt(doc_freq * toxic_rate * (1 - toxic_rate)),
    )
    # A term that appears in only one toxic example would just overfit to that example.
    candidates = counts.filter((F.col("toxic") > 1) & (z_score >= _MIN_EVIDENCE))
    return [
        row.term
        for row in candidates.orderBy(z_score.desc(), "term").limit(max_terms).collect()
    ]


def _extract_features(
    terms: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            examples = batch[chunk]
            _, text_idx, term_idx, densities = _compute_term_densities(
                examples["text"], pa.array(terms, examples["text"].type)
            )
            lengths = np.bincount(text_idx, minlength=len(examples))
            features = (
                to_list_array(term_idx.astype(np.int32), lengths),
                to_list_array(densities.astype(np.float32), lengths),
            )
            yield pa.record_batch(
                [examples["id"], examples["toxic"], *features],
                ["id", "toxic", "terms", "densities"],
            )


def risk_gradient(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk with respect to each margin, using logistic loss."""
    positive_weight = is_toxic * prior / is_toxic.sum()
    negative_weight = ~is_toxic / (~is_toxic).sum() - positive_weight
    if negative_weight @ np.logaddexp(0, margins) < 0:
        return -negative_weight * sigmoid(margins)
    return negative_weight * sigmoid(margins) - positive_weight * sigmoid(-margins)


def _train(examples: pa.Table, terms: list[str], prior: float) -> ToxicityModel:
    """Fit the model by projected gradient descent, using Adam with a learning rate that decays to zero."""
    is_toxic = examples["toxic"].to_numpy()
    example_idx = pc.list_parent_indices(examples["terms"]).to_numpy()
    term_idx, densities = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "densities")
    )
    # Cap each example's total density, or one unlabelled text full of insults would outweigh all toxic examples.
    totals = np.bincount(example_idx, densities, len(is_toxic))
    densities = densities * np.minimum(
        1, np.quantile(totals[is_toxic & (totals > 0)], 0.9) / totals[example_idx]
    )
    parameters = np.append(np.zeros(len(terms)), logit(prior))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        margins = parameters[-1] + np.bincount(
            example_idx, parameters[term_idx] * densities, len(is_toxic)
        )
        margin_grad = risk_gradient(margins, is_toxic, prior)
        gradient = np.append(
            np.bincount(term_idx, margin_grad[example_idx] * densities, len(terms)),
            margin_grad.sum(),
        )
        gradient[:-1] += _RIDGE_PENALTY * parameters[:-1] * prior / is_toxic.sum()
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            (1 - step / _TRAINING_STEPS) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
        # Keep weights non-negative, and cap the bias so that a text with no matching terms scores at most the prior.
        parameters = np.append(
            parameters[:-1].clip(0), min(parameters[-1], logit(prior))
        )
    nonzero_idx = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        [terms[index] for index in nonzero_idx],
        parameters[nonzero_idx].tolist(),
        float(parameters[-1]),
    )


def fit_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 4_000,
    max_unlabelled: int = 12_000,
    max_terms: int = 1_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model using the single-column ``toxic_ids`` as positives and all ``documents`` as unlabelled data.

    ``prior`` is the fraction of toxic documents in the corpus. Training uses at most ``max_toxic`` toxic
    and ``max_unlabelled`` unlabelled full texts, sampled by id hash, and at most ``max_terms`` features.
    Rows with a null id are ignored, and duplicate ids keep only their lexicographically smallest
    text. With no toxic examples, or a prior of 0 or 1, every text scores approximately the prior.
    """
    is_informative = 0 < prior < 1
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    texts = documents.select(
        quoted_col(id_column).cast("long"), sanitize_text(quoted_col(text_column))
    ).toDF("id", "text")
    toxic_sample = bounded_sample(
        toxic_ids.toDF("id").select(F.col("id").cast("long")), max_toxic
    )
    unlabelled_sample = bounded_sample(texts.select("id"), max_unlabelled)
    sampled_ids = toxic_sample.withColumn("toxic", F.lit(True)).union(
        unlabelled_sample.withColumn("toxic", F.lit(False))
    )
    with scratch_scope(documents.sparkSession):
        examples = (
            texts.join(F.broadcast(sampled_ids), "id")
            .groupBy("id", "toxic")
            .agg(F.min("text").alias("text"))
        )
        examples = materialize(examples)
        terms = (
            _select_discriminative_terms(examples, max_terms) if is_informative else []
        )
        if not terms:
            return ToxicityModel([], [], logit(prior))
        schema = "id long, toxic boolean, terms array<int>, densities array<float>"
        features = examples.mapInArrow(
            partial(_extract_features, terms), schema
        ).toArrow()
    return _train(
        features.sort_by(
            [("id", "ascending"), ("toxic", "ascending")]
        ).combine_chunks(),
        terms,
        prior,
    )
