"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes vectors to long strings of random-hyperplane bits and is stored as a sorted array of
those hashes. A query starts at its longest prefix match, then shortens the prefix in all trees one
bit at a time, scoring each new candidate exactly (Bawa, Condie and Ganesan, "LSH Forest", 2005).
It stops once a vector as close as its current k-th best would have been retrieved with the target
probability (Aumüller et al., "PUFFINN", 2019). The recall guarantee holds on any data; only the cost varies.

Rows are hash-partitioned into shards of bounded size, each with its own forest, and query blocks are
replicated to every shard. Task size does not grow with the corpus, even when many vectors are similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.arrays import to_binary_array, from_binary_array, concat_ranges
from gondola.llm.columns import quoted_col
from gondola.llm.vectors import group_by_dimension, to_unit_vectors, is_valid_vector
from gondola.operators.sizing import get_shuffle_partitions
from gondola.sources.scratch import materialize

_HASH_BITS = 32
_HASH_BATCH_SIZE = 1024
_CELL_KEY = ["dimension", "shard", "block"]


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters.

    More ``trees`` need fewer candidates for the same recall. Each task holds one shard and one block of queries.
    """

    trees: int = 128
    shard_rows: int = 32_768
    block_queries: int = 8_192
    seed: int = 0


def _hash_vectors(
    settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension, rows in group_by_dimension(batch):
            rng = np.random.default_rng([settings.seed, dimension])
            hyperplanes = rng.standard_normal(
                (dimension, settings.trees * _HASH_BITS), np.float32
            )
            for start in range(0, len(rows), _HASH_BATCH_SIZE):
                chunk = rows.slice(start, _HASH_BATCH_SIZE)
                hashes = np.packbits(
                    to_unit_vectors(chunk["vector"]).astype(np.float32) @ hyperplanes
                    > 0,
                    axis=1,
                )
                yield chunk.append_column(
                    "hashes",
                    to_binary_array(hashes, np.full(len(chunk), hashes.shape[1])),
                )


def _unpack_hash_strings(rows: pa.Table) -> np.ndarray:
    return from_binary_array(rows["hashes"], ">u4").reshape(len(rows), -1)


class _Shard:
    """The trees of one shard, concatenated into one sorted array. Each key is a tree index followed by a hash."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        self.vectors = to_unit_vectors(rows["vector"])
        hashes = _unpack_hash_strings(rows).T
        self.roots = np.arange(len(hashes)) << _HASH_BITS
        self.rows = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in hashes]
        )
        self.keys = (self.roots[:, None] + np.sort(hashes, axis=1)).ravel()

    def _longest_match(self, keys: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the longest common prefix length in any tree. The best match is adjacent to an insertion point."""
        adjacent_keys = self.keys[
            np.clip([insertion_points - 1, insertion_points], 0, len(self.keys) - 1)
        ]
        return _HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length()

    def search(
        self,
        vector: np.ndarray,
        hashes: np.ndarray,
        seen: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` neighbours found, excluding rows already ``seen``."""
        keys = self.roots + hashes
        low = high = np.searchsorted(self.keys, keys)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for depth in range(self._longest_match(keys, low), -1, -1):
            span = 1 << (_HASH_BITS - depth)
            range_start = keys - keys % span
            next_low, next_high = np.searchsorted(
                self.keys, [range_start, range_start + span]
            )
            new_positions = concat_ranges(
                np.concatenate([next_low, high]),
                np.concatenate([low - next_low, next_high - high]),
            )
            low = next_low
            high = next_high
            seen_before = seen.copy()
            seen[self.rows[new_positions]] = True
            candidates = np.flatnonzero(seen != seen_before)

            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
            candidate_scores = np.einsum(
                "ij,j->i", self.vectors[candidates], vector
            ).clip(-1, 1)
            meets_cutoff = candidate_scores >= (scores[-1] if len(scores) == k else -1)
            ids = np.append(ids, self.ids[candidates[meets_cutoff]])
            scores = np.append(scores, candidate_scores[meets_cutoff])
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(scores) == k:
                collision_probability = 1 - math.acos(scores[-1]) / math.pi
                if (1 - collision_probability**depth) ** len(keys) < 1 - recall:
                    break
        return ids, scores


def _search_cell(
    k: int, recall: float, skip_own_id: bool, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows) and len(queries):
        shard = _Shard(rows)
        query_rows = zip(
            queries["id"].to_numpy(),
            to_unit_vectors(queries["vector"]),
            _unpack_hash_strings(queries),
        )
        for query_id, vector, hashes in query_rows:
            ids, scores = shard.search(
                vector, hashes, (shard.ids == query_id) & skip_own_id, k, recall
            )
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _replicate_to_cells(
    rows: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row to one value of ``partition_column`` and replicate it across all values of ``replica_column``."""
    return rows.select(
        "*",
        F.size("vector").alias("dimension"),
        F.pmod(F.xxhash64("id", "hashes"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_column),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_column),
    ).repartition(
        max(num_partitions * num_replicas, get_shuffle_partitions(rows.sparkSession)),
        *_CELL_KEY,
    )


class PrefixForest:
    """An LSH forest index over the valid rows of ``vectors``, materialized once and reused across searches.

    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null, empty,
    zero or not finite. Rows are deduplicated on id and vector. Different vectors with the same id are
    separate candidates, but share one ranking as queries. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        settings: ForestSettings = ForestSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> None:
        self.settings = settings
        self.id_column = id_column
        self.vector_column = vector_column
        self.rows = self._hashed(vectors)
        self.shards = max(1, math.ceil(self.rows.count() / settings.shard_rows))

    def _hashed(self, vectors: DataFrame) -> DataFrame:
        rows = vectors.select(
            quoted_col(self.id_column).cast("long"), quoted_col(self.vector_column)
        ).toDF("id", "vector")
        rows = rows.filter(
            F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
        ).distinct()
        schema = f"id long, vector {rows.schema['vector'].dataType.simpleString()}, hashes binary"
        return materialize(
            rows.mapInArrow(partial(_hash_vectors, self.settings), schema)
        )

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, skip_own_id: bool = True
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact cosine similarity in double precision, with ties broken by the smaller id.
        Only vectors of the query's dimension are candidates. Each true neighbour is found with a
        probability of at least ``recall``; a value of 1 scans the whole index, which is an exact search.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "k must be at least 1, and recall must lie between 0 and 1"
            )
        queries = self._hashed(queries)
        num_blocks = max(1, math.ceil(queries.count() / self.settings.block_queries))
        shards = _replicate_to_cells(
            self.rows, "shard", self.shards, "block", num_blocks
        ).groupBy(*_CELL_KEY)
        query_blocks = _replicate_to_cells(
            queries, "block", num_blocks, "shard", self.shards
        ).groupBy(*_CELL_KEY)
        neighbours = shards.cogroup(query_blocks).applyInArrow(
            lambda rows, block: _search_cell(k, recall, skip_own_id, rows, block),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
