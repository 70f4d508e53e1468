"""Shared classifier utilities: bounded deterministic sampling, fold assignment and the logistic function."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(keys: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows without nulls by hash, so the result is independent of partitioning."""
    return keys.dropna().distinct().orderBy(F.xxhash64(*keys.columns)).limit(max_rows)


def in_fold(document_id: Column, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``folds``, equals ``fold``. Null ids belong to no fold."""
    return F.coalesce(F.crc32(document_id.cast("string")) % folds == fold, F.lit(False))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
