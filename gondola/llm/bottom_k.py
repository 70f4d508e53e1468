"""Shingle sets, bottom-k sketches and pairwise similarity checks for near-duplicate text detection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gondola.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from gondola.llm.cells import merge_labels
from gondola.llm.words import hash_strings, split_words, chunk_texts


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    shingle_sets = []
    for chunk in chunk_texts(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        offsets = lengths_to_offsets(words.per_text)
        num_words = len(words.codes)
        hashes = np.pad(hash_strings(words.vocabulary)[words.codes], (0, shingle_size))
        remaining_words = np.repeat(offsets[1:], words.per_text) - np.arange(num_words)
        shingles = np.zeros(num_words, np.uint64)
        for step in range(shingle_size):
            shingles = splitmix64(
                shingles + hashes[step : step + num_words] * (remaining_words > step)
            )
        counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
        for start, count in zip(offsets.tolist(), counts.tolist()):
            sorted_shingles = np.sort(shingles[start : start + count])
            is_first = np.ones(count, bool)
            is_first[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
            shingle_sets.append(sorted_shingles[is_first])
    return shingle_sets


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``percent`` / 100. A sketch keeps the ``sketch_size`` smallest hashes of a set. For a pair
    exactly at the threshold, the sketch filter's false negative rate is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.sketch_size < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles and sketches need a size of at least 1, and percent must be in 1..100"
            )

    def _unlucky_overlap(self, union_size: int) -> int:
        """Return the ``miss_rate`` quantile of the hypergeometric count of shared values in a union's sketch."""
        intersection_size = -(-union_size * self.percent // 100)
        sample_size = min(union_size, self.sketch_size)
        outcome_counts = (
            comb(intersection_size, hits)
            * comb(union_size - intersection_size, sample_size - hits)
            for hits in range(sample_size + 1)
        )
        total_outcomes = comb(union_size, sample_size)
        return next(
            hits
            for hits, cumulative in enumerate(accumulate(outcome_counts))
            if cumulative / total_outcomes > self.miss_rate
        )

    @cached_property
    def overlap_table(self) -> np.ndarray:
        """Minimum sketch overlap for a candidate match, indexed by set size. The last entry covers all larger sets."""
        max_size = 8 * self.sketch_size
        overlap_by_union_size = [
            *map(self._unlucky_overlap, range(max_size)),
            self._unlucky_overlap(2**40),
        ]
        return np.array(
            [
                max(
                    1, min(overlap_by_union_size[size : size * 100 // self.percent + 1])
                )
                for size in range(max_size + 1)
            ]
        )

    def needed_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return self.overlap_table[np.minimum(sizes, len(self.overlap_table) - 1)]

    def sizes_fit(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return 100 * np.minimum(sizes, other_sizes) >= self.percent * np.maximum(
            sizes, other_sizes
        )

    def bitmaps(self, sketches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each sketch into a bitmap sized at four bits per value.

        The Hamming distance between two bitmaps is at most the size of their sketches' symmetric difference.
        """
        bits = np.zeros((len(lengths), 64 * -(-self.sketch_size // 16)), bool)
        bits[
            lengths_to_parent_indices(lengths), sketches % np.uint64(bits.shape[1])
        ] = True
        return np.packbits(bits, axis=1).view(np.uint64)

    def _union_sketch_overlap(
        self, sketch: np.ndarray, other_sketches: np.ndarray, pad_value: int
    ) -> np.ndarray:
        """Count the shared values among the k smallest of each union. Dividing by k estimates Jaccard similarity."""
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, other_sketches.shape), other_sketches]),
            axis=1,
        )
        is_common = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != pad_value)
        union_rank = np.arange(1, merged.shape[1], dtype=np.int32) - is_common.cumsum(
            axis=1, dtype=np.int32
        )
        return np.count_nonzero(is_common & (union_rank < self.sketch_size), axis=1)

    def connect(self, shingle_sets: list[np.ndarray], labels: np.ndarray) -> None:
        """Merge the component ``labels`` of matching sets in place, skipping pairs already in the same component."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        min_overlap = self.needed_overlap(sizes)
        unique_hashes, ranks = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        sketch_lengths = np.minimum(sizes, self.sketch_size)
        sketches = np.full(
            (len(shingle_sets), self.sketch_size), len(unique_hashes), np.int32
        )
        sketches[np.arange(self.sketch_size) < sketch_lengths[:, None]] = ranks[
            concat_ranges(offsets[:-1], sketch_lengths)
        ]

        for i in range(len(shingle_sets) - 1):
            candidates = i + np.flatnonzero(
                (labels[i:] != labels[i]) & self.sizes_fit(sizes[i:], sizes[i])
            )
            if not len(candidates):
                continue
            overlap = self._union_sketch_overlap(
                sketches[i], sketches[candidates], len(unique_hashes)
            )
            candidates = candidates[
                overlap >= np.maximum(min_overlap[i], min_overlap[candidates])
            ]
            in_current_set = np.zeros(len(unique_hashes), bool)
            in_current_set[ranks[offsets[i] : offsets[i + 1]]] = True
            hits = in_current_set[
                ranks[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            intersection_sizes = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match = 100 * intersection_sizes >= self.percent * (
                sizes[i] + sizes[candidates] - intersection_sizes
            )
            merge_labels(labels, np.append(candidates[is_match], i))
