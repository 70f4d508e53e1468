"""A fixed-size, array-backed cache of token ids for recently seen words, with batch lookups."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gondola.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Word bytes and token ids per cache slot. The last element of each is reserved for the length.
_SLOT_WORD_BYTES = 24
_SLOT_TOKEN_IDS = 12


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's padded bytes and length into a uint64 row. Also return a mask of the words that fit."""
    lengths = pc.binary_length(words).to_numpy()
    padded = np.concatenate(
        [from_binary_array(words, np.uint8), np.zeros(_SLOT_WORD_BYTES, np.uint8)]
    )
    key_lengths = np.minimum(lengths, _SLOT_WORD_BYTES)
    keys = sliding_window_view(padded, _SLOT_WORD_BYTES)[
        lengths_to_offsets(lengths)[:-1]
    ]
    keys *= np.tri(_SLOT_WORD_BYTES + 1, _SLOT_WORD_BYTES, -1, np.uint8).take(
        key_lengths, axis=0
    )
    keys[:, -1] = key_lengths
    return keys.view(np.uint64), key_lengths < _SLOT_WORD_BYTES


class WordCache:
    """A direct-mapped cache that adapts to the corpus: each word hashes to one slot and evicts the previous entry.

    Lookups compare the full word, not just its hash. Words too long for a slot are re-encoded every time.
    """

    def __init__(self, id_dtype: np.dtype, slots: int = 2**20) -> None:
        self._words = np.zeros((slots, _SLOT_WORD_BYTES), np.uint8).view(np.uint64)
        self._ids = np.zeros((slots, _SLOT_TOKEN_IDS), id_dtype)

    def ids_of(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts, calling ``encode`` for cache misses."""
        keys, key_fits = _build_cache_keys(words)
        hashes = reduce(
            lambda acc, column: splitmix64(acc ^ column), keys.T, np.uint64(0)
        )
        slots = (hashes % len(self._words)).astype(np.int64)
        entries = self._ids.take(slots, axis=0)
        ids = entries.ravel()
        starts = np.arange(len(entries)) * _SLOT_TOKEN_IDS
        counts = entries[:, -1].astype(np.int64)
        misses = np.flatnonzero((self._words.take(slots, axis=0) != keys).any(axis=1))
        if len(misses):
            new_ids, new_counts = encode(words.take(misses))
            starts[misses], counts[misses] = (
                len(ids) + lengths_to_offsets(new_counts)[:-1],
                new_counts,
            )
            ids = np.concatenate([ids, new_ids.astype(ids.dtype)])
            cacheable = misses[key_fits[misses] & (new_counts < _SLOT_TOKEN_IDS)]
            target_slots, first_idx = np.unique(slots[cacheable], return_index=True)
            insert_idx = cacheable[first_idx]
            self._words[target_slots], self._ids[target_slots, -1] = (
                keys[insert_idx],
                counts[insert_idx],
            )
            self._ids.put(
                concat_ranges(target_slots * _SLOT_TOKEN_IDS, counts[insert_idx]),
                ids[concat_ranges(starts[insert_idx], counts[insert_idx])],
            )
        return ids[concat_ranges(starts, counts)], counts
