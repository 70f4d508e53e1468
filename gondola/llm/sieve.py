"""Bloom prefiltering of wide rows to reduce the shuffle in a selective join."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter uses one 64-bit word per build-side row, capped at 16 MB.
_MAX_WORDS = 2**21


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``probe_df`` whose join key is in the materialized ``build_df``, plus some false positives.

    The Bloom filter has a bounded size. Above roughly ten million keys its false positive rate
    keeps rising, which only increases the amount of data shuffled.
    """
    num_words = min(build_df.count() + 1, _MAX_WORDS)
    bit_index = F.pmod(F.xxhash64(*on), F.lit(64 * num_words))
    masks = build_df.select(bit_index.alias("bit")).groupBy(F.shiftright("bit", 6))
    word_indices, masks = (
        masks.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))")).toArrow().columns
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitset = probe_df.sparkSession.sparkContext.broadcast(bitset)

    def is_set(bit_indices: pa.Array) -> pa.Array:
        word_index, shift = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array((broadcast_bitset.value[word_index] >> shift) & 1 == 1)

    # Nondeterministic so the optimizer won't copy the predicate to the other side of the join, where all rows pass.
    return probe_df.filter(
        F.arrow_udf(is_set, "boolean").asNondeterministic()(bit_index)
    )
