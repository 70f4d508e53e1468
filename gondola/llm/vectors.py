"""Utilities for validating embedding columns and converting them to normalized matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null, NaN or infinite component."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, first dividing by its maximum absolute value to avoid overflow."""
    matrix = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to L2-normalized float64 rows, so dot products are cosine similarities."""
    return l2_normalize(
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def group_by_dimension(batch: pa.RecordBatch) -> list[tuple[int, pa.RecordBatch]]:
    """Group the rows of a batch by the dimension of their ``vector`` column."""
    dims = pc.list_value_length(batch["vector"])
    return [
        (dim, batch.filter(pc.equal(dims, dim))) for dim in dims.unique().to_pylist()
    ]
