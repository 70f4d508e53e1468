"""Model evaluation on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline scores for the metric named by ``measure``; both are None if the test set is empty."""

    measure: str
    test_rows: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its evaluation on the held-out test set."""

    rows: DataFrame
    evaluation: Evaluation


def evaluate(
    test_df: DataFrame,
    metric_name: str,
    metric: Callable[[Column], Column],
    prediction: Column,
    baseline: Column,
) -> Evaluation:
    """Compute the aggregate ``metric`` for the model and baseline predictions on the test set, and log the result."""
    evaluation = Evaluation(
        metric_name,
        *test_df.agg(F.count("*"), metric(prediction), metric(baseline)).first(),
    )
    log.info("%s", evaluation)
    return evaluation
