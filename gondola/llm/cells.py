"""Pairwise comparison of group members within tasks, without materializing the pairs as rows.

A large group is split into *tiles* of bounded size, and each pair of tiles is compared in its own
*cell*. Tasks process complete cells and return only per-member results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.arrays import numbers
from gondola.operators.sizing import get_shuffle_partitions

TILE_PAIR = ("low_tile", "high_tile")


def replicate_to_tile_pairs(
    members_df: DataFrame, tile: Column, num_paired_tiles: Column
) -> DataFrame:
    """Replicate each row to the cells that pair its ``tile`` with tiles 0 to ``num_paired_tiles`` - 1.

    Adds the ``TILE_PAIR`` columns and ``is_second``, which is true for rows from the higher of two distinct tiles.
    """
    other_tile = F.explode(
        F.when(
            num_paired_tiles > 0, F.sequence(F.lit(0), num_paired_tiles.cast("int") - 1)
        )
    )
    replicated_df = members_df.select(
        "*", tile.cast("int").alias("own_tile"), other_tile.alias("other_tile")
    )
    return replicated_df.select(
        *members_df.columns,
        F.least("own_tile", "other_tile").alias("low_tile"),
        F.greatest("own_tile", "other_tile").alias("high_tile"),
        (F.col("own_tile") > F.col("other_tile")).alias("is_second"),
    )


def map_cells(
    df: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each batch of complete cells and their boundary offsets. Keys must be non-null integers.

    Unlike ``applyInArrow``, this handles thousands of small cells per call. The partition count is fixed
    because adaptive query execution would coalesce partitions by byte size, a poor proxy for compute cost.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_changed = np.any(
                [key[1:] != key[:-1] for key in numbers(batch, *keys)], axis=0
            )
            cell_starts = np.flatnonzero(np.concatenate([[True], key_changed]))
            if len(cell_starts) > 1:
                yield from func(batch[: cell_starts[-1]], cell_starts)
            pending = [batch[cell_starts[-1] :]]
        for last_cell in pending:
            yield from func(last_cell, np.array([0, len(last_cell)]))

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, sort_col).mapInArrow(
        process_partition, schema
    )


def merge_labels(labels: np.ndarray, member_indices: np.ndarray) -> None:
    """Merge the components containing ``member_indices`` in place, keeping the lowest label."""
    member_labels = labels[member_indices]
    if member_labels.min() != member_labels.max():
        labels[np.isin(labels, member_labels)] = member_labels.min()
