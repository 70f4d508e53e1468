"""Classify products into categories by their descriptions.

Each word's weight for a category is the square of the fraction of its occurrences in that category.
Squaring lets words that identify the product outweigh brands and adjectives, which occur across categories.
The model is a table of word weights, so neither training nor scoring has to hold the vocabulary in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.concurrency import run_in_parallel
from gondola.functions.text import normalise_name
from gondola.models.evaluation import Predictions, evaluate
from gondola.operators.joins import join_lookup
from gondola.operators.selection import first_per_key
from gondola.schemas import PRODUCT
from gondola.sources.scratch import materialize, scratch_scope
from gondola.sources.table import Table

CATEGORY_MODEL = "category_model"


def _words(products: DataFrame, key_col: str) -> DataFrame:
    words = F.array_distinct(
        F.array_remove(F.split(normalise_name(F.upper("ds_produto")), " "), "")
    )
    return products.select(key_col, F.posexplode(words).alias("place", "word"))


def train(labelled: DataFrame, model: Table) -> None:
    """Train on rows with ``ds_produto`` and ``ds_categoria``, and replace the stored model."""
    category_counts = labelled.groupBy("ds_categoria").count()
    with scratch_scope(model.spark):
        word_counts, most_frequent = run_in_parallel(
            model.spark,
            lambda: materialize(
                _words(labelled, "ds_categoria").groupBy("word", "ds_categoria").count()
            ),
            category_counts.orderBy(F.desc("count"), "ds_categoria").first,
        )
        # Smooth the denominator with a pseudocount so that a word seen only once does not get full weight.
        totals = word_counts.groupBy("word").agg((F.sum("count") + 1).alias("total"))
        weight = F.pow(F.col("count") / F.col("total"), 2).alias("vote")
        word_weights = join_lookup(word_counts, totals, "word").select(
            "word", "ds_categoria", weight
        )
        model.replace(
            word_weights,
            {"commonest_category": most_frequent and most_frequent.ds_categoria},
        )


def _most_frequent_category(model: Table) -> Column:
    return F.lit(model.manifest().notes["commonest_category"]).cast("string")


def predict(products: DataFrame, model: Table, key_col: str = PRODUCT.key) -> DataFrame:
    """Add ``predicted_category`` to rows with a unique ``key_col`` and a ``ds_produto``.

    Earlier words get more weight, since descriptions start with the product type. A description with
    no in-vocabulary words falls back to the most frequent category.
    """
    negated_score = -F.round(F.sum(F.col("vote") / (F.col("place") + 1)), 12)
    scores = (
        join_lookup(_words(products, key_col), model.read(), "word")
        .groupBy(key_col, F.col("ds_categoria").alias("predicted_category"))
        .agg(negated_score.alias("against"))
    )
    top_categories = first_per_key(
        scores, [key_col], ["against", "predicted_category"]
    ).drop("against")
    prediction = F.coalesce("predicted_category", _most_frequent_category(model))
    return products.join(top_categories, key_col, "left").withColumn(
        "predicted_category", prediction
    )


def train_and_test(
    products: DataFrame, model: Table, test_every: int = 5
) -> Predictions:
    """Train the model and classify every product with a description, holding out codes divisible by ``test_every``.

    ``role`` is ``train``, ``test``, or ``unlabelled`` for a product without a category. The baseline
    always predicts the most frequent training category.
    """
    category = F.col("ds_categoria")
    role = F.col("role")
    is_held_out = F.col("cd_produto") % test_every == 0
    dataset = products.filter(
        (F.col(PRODUCT.key) > 0) & F.col("ds_produto").isNotNull()
    ).withColumn(
        "role",
        F.when(category.isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train"),
    )
    train(dataset.filter(role == "train"), model)
    predictions = materialize(
        predict(dataset, model).select(
            PRODUCT.key, "role", "ds_categoria", "predicted_category"
        )
    )
    evaluation = evaluate(
        predictions.filter(role == "test"),
        "share of categories predicted right",
        lambda prediction: F.avg((prediction == category).cast("int")),
        F.col("predicted_category"),
        _most_frequent_category(model),
    )
    return Predictions(predictions, evaluation)
