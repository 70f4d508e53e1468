"""Spherical-cap filters from random product codes.

A filter is a direction, and a vector passes it if their dot product is at least the cap height. Similar
vectors tend to pass the same filters. Each direction concatenates one short random codeword per block
of coordinates, so the few filters that a vector passes can be enumerated without scanning the
million others. See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching
with applications to lattice sieving" (2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from gondola.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from gondola.llm.vectors import l2_normalize

_MIN_BLOCK_WIDTH = 16
_TRIAL_PAIRS = 2000
# Fraction of vectors that pass no filter in a single code. The remaining vectors pass about five each.
_UNCOVERED_FRACTION = 0.2


@dataclass(frozen=True)
class CapSettings:
    """Similarity threshold and product code settings for spherical-cap filtering.

    Vectors match if their cosine similarity is at least ``min_cosine``. For a pair exactly at the
    threshold, the false negative rate is approximately ``miss_rate``.

    One code has ``codewords ** blocks`` filters. A third block keeps the filters sparse when comparing
    more than a few hundred million vectors, but doubles the number of filters per vector.
    """

    min_cosine: float = 0.93
    miss_rate: float = 1e-4
    blocks: int = 2
    codewords: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")


class ProductCode:
    """A data-independent product code with enough random rotations to meet the target miss rate."""

    def __init__(self, dimension: int, settings: CapSettings) -> None:
        rng = np.random.default_rng([settings.seed, dimension])
        block_width = max(_MIN_BLOCK_WIDTH, math.ceil(dimension / settings.blocks))
        width = block_width * settings.blocks
        codewords = l2_normalize(
            rng.standard_normal((settings.blocks, settings.codewords, block_width))
        )
        self.codewords = (codewords / math.sqrt(settings.blocks)).astype(np.float32)
        self.size = settings.codewords**settings.blocks

        # Calibrate on random pairs: under a random rotation, all pairs with the same angle behave alike.
        anchors, orthogonal = l2_normalize(
            rng.standard_normal((2, _TRIAL_PAIRS, width))
        )
        orthogonal = l2_normalize(
            orthogonal - anchors * np.sum(orthogonal * anchors, axis=1, keepdims=True)
        )
        neighbours = (
            settings.min_cosine * anchors
            + math.sqrt(1 - settings.min_cosine**2) * orthogonal
        )
        max_scores = sum(scores.max(axis=1) for scores in self._block_scores(anchors))
        self.cap_height = round(float(np.quantile(max_scores, _UNCOVERED_FRACTION)), 3)
        row_filter_keys = [
            rows * self.size + filter_ids
            for rows, filter_ids in map(self.list_decode, (anchors, neighbours))
        ]
        collisions = len(np.unique(np.intersect1d(*row_filter_keys) // self.size))
        collisions_lower_bound = collisions - 2 * math.sqrt(collisions)
        if collisions_lower_bound < _TRIAL_PAIRS / 200:
            raise ValueError(
                f"a cosine of {settings.min_cosine} needs a code with fewer codewords"
            )
        num_rotations = math.ceil(
            math.log(settings.miss_rate)
            / math.log1p(-collisions_lower_bound / _TRIAL_PAIRS)
        )
        qr_factors = (
            np.linalg.qr(rng.standard_normal((width, dimension)))
            for _ in range(num_rotations)
        )
        self.rotations = [
            (q * np.sign(np.diag(r))).T.astype(np.float32) for q, r in qr_factors
        ]

    def _block_scores(self, vectors: np.ndarray) -> list[np.ndarray]:
        blocks = np.split(vectors.astype(np.float32), len(self.codewords), axis=1)
        return [block @ codewords.T for block, codewords in zip(blocks, self.codewords)]

    def list_decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter IDs of all pairs whose dot product is at least the cap height.

        Candidates are extended block by block and pruned once even the best codewords cannot reach that height.
        """
        scores = self._block_scores(vectors)
        max_scores = [block.max(axis=1) for block in scores]
        initial_slack = sum(max_scores) - self.cap_height
        rows = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        slack = initial_slack
        for block, block_max in zip(scores, max_scores):
            candidate_rows, candidate_codewords = np.divmod(
                np.flatnonzero(block >= (block_max - initial_slack)[:, None]),
                block.shape[1],
            )
            counts = np.bincount(candidate_rows, minlength=len(vectors))
            parent_indices = lengths_to_parent_indices(counts[rows])
            codeword_ids = candidate_codewords[
                concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
            ]
            rows = rows[parent_indices]
            filter_ids = filter_ids[parent_indices] * block.shape[1] + codeword_ids
            slack = slack[parent_indices] - (
                block_max[rows] - block[rows, codeword_ids]
            )
            rows = rows[slack >= 0]
            filter_ids = filter_ids[slack >= 0]
            slack = slack[slack >= 0]
        return rows, filter_ids

    def filters(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending IDs of the filters each vector passes as one flat array, and the count per vector."""
        unit_vectors = unit_vectors.astype(np.float32)
        decoded = [
            self.list_decode(unit_vectors @ rotation) for rotation in self.rotations
        ]
        rows = np.concatenate([rows for rows, _ in decoded])
        global_filter_ids = np.concatenate(
            [
                rotation_index * self.size + filter_ids
                for rotation_index, (_, filter_ids) in enumerate(decoded)
            ]
        )
        return global_filter_ids[np.argsort(rows, kind="stable")], np.bincount(
            rows, minlength=len(unit_vectors)
        )
