"""Clustering of near-duplicate embeddings with a similarity join on spherical-cap filters.

Exact duplicates are collapsed first. Each distinct vector is decoded to the filters it passes and is
shuffled only to those it shares with another, where exact cosine similarities are computed per tile pair.
A pair is counted only in its largest shared filter, so links can be counted without materializing them.

Near-duplicates share most of their filters. Filters with identical members are therefore deduplicated,
and a filter is skipped if all its members are already compared in a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.arrays import (
    to_list_array,
    numbers,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from gondola.llm.cap_filters import CapSettings, ProductCode
from gondola.llm.cells import (
    TILE_PAIR,
    map_cells,
    replicate_to_tile_pairs,
    merge_labels,
)
from gondola.llm.columns import quoted_col
from gondola.llm.sieve import bloom_prefilter
from gondola.llm.vectors import group_by_dimension, to_unit_vectors, is_valid_vector
from gondola.operators.components import with_components
from gondola.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    release_shuffles,
)

# Vectors are only compared within the same ``space``, i.e. the same label and dimension.
_BUCKET_KEY = ["space", "filter"]
_FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]
_DECODE_BATCH_SIZE = 512


def _decode(
    settings: CapSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codes: dict[int, ProductCode] = {}
    for batch in batches:
        for dimension, rows in group_by_dimension(batch):
            if dimension not in codes:
                codes[dimension] = ProductCode(dimension, settings)
            for start in range(0, len(rows), _DECODE_BATCH_SIZE):
                chunk = rows.slice(start, _DECODE_BATCH_SIZE)
                filters = to_list_array(
                    *codes[dimension].filters(to_unit_vectors(chunk["vector"]))
                )
                yield pa.record_batch(
                    {"node": chunk["node"], "space": chunk["space"], "filters": filters}
                )


def _find_shared_filters(
    distinct_vectors: DataFrame, settings: CapSettings
) -> DataFrame:
    """Return each vector's ``shared`` filters, largest first, deduplicating filters with identical members."""
    vectors = distinct_vectors.select("node", "space", "vector")
    decoded = materialize(
        vectors.mapInArrow(
            partial(_decode, settings), "node long, space long, filters array<long>"
        )
    )
    postings = decoded.select("node", "space", F.explode("filters").alias("filter"))
    buckets = materialize(
        postings.groupBy(*_BUCKET_KEY)
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    postings = materialize(
        bloom_prefilter(postings, buckets, _BUCKET_KEY).join(buckets, _BUCKET_KEY)
    )

    member_signature = F.struct(
        F.count("*"), F.min("node"), F.bit_xor(F.xxhash64("node"))
    ).alias("company")
    signatures = postings.groupBy(*_BUCKET_KEY).agg(member_signature)
    distinct_buckets = materialize(
        signatures.groupBy("space", "company")
        .agg(F.min("filter").alias("filter"))
        .drop("company")
    )
    sorted_filters = F.sort_array(
        F.collect_list(F.struct("members", "filter")), asc=False
    )
    return (
        postings.join(distinct_buckets, _BUCKET_KEY)
        .groupBy("node", "space")
        .agg(sorted_filters.alias("shared"))
    )


def _build_filter_cells(
    distinct_vectors: DataFrame, settings: CapSettings, tile_size: int
) -> DataFrame:
    """Replicate each vector to cells that may yield new links, with its ``earlier`` filters and first filter (``home``)."""
    shared_filters = materialize_and_clean_up(
        distinct_vectors.sparkSession,
        lambda: _find_shared_filters(distinct_vectors, settings),
    )
    release_shuffles(distinct_vectors.sparkSession)
    first_filter = F.col("shared")[0]["filter"].alias("home")
    postings = shared_filters.select(
        "node",
        "space",
        first_filter,
        F.posexplode("shared.filter").alias("place", "filter"),
    )
    needs_comparison = (F.min("home") != F.max("home")) | (
        F.min("home") == F.col("filter")
    )
    candidate_buckets = materialize(
        postings.groupBy(*_BUCKET_KEY)
        .agg(needs_comparison.alias("wanted"))
        .filter("wanted")
    )
    positions = (
        postings.join(candidate_buckets, _BUCKET_KEY)
        .groupBy("node")
        .agg(F.collect_list("place").alias("places"))
    )

    members = (
        distinct_vectors.join(positions, "node")
        .join(shared_filters.drop("space"), "node")
        .withColumn("place", F.explode("places"))
    )
    bucket = F.col("shared")[F.col("place")]
    earlier_filters = F.slice("shared.filter", 1, F.col("place")).alias("earlier")
    current_filter = bucket["filter"].alias("filter")
    num_tiles = F.ceil(bucket["members"] / tile_size).alias("tiles")
    members = members.select(
        "node",
        "id",
        "copies",
        "vector",
        "space",
        current_filter,
        num_tiles,
        first_filter,
        earlier_filters,
    )
    return replicate_to_tile_pairs(
        members, F.pmod(F.xxhash64("node"), F.col("tiles")), F.col("tiles")
    ).drop("tiles")


def _shares_earlier_filter(
    earlier_filters: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of ``left`` and ``right`` rows that share an earlier filter."""
    sides = [earlier_filters.take(rows) for rows in (left, right)]
    common_filters = np.intersect1d(*(side.flatten().to_numpy() for side in sides))

    def build_incidence_matrix(side: pa.ListArray) -> np.ndarray:
        filters = side.flatten().to_numpy()
        rows = lengths_to_parent_indices(side.value_lengths().to_numpy())
        is_common = np.isin(filters, common_filters)
        matrix = np.zeros((len(side), len(common_filters)), np.float32)
        matrix[rows[is_common], np.searchsorted(common_filters, filters[is_common])] = 1
        return matrix

    return build_incidence_matrix(sides[0]) @ build_incidence_matrix(sides[1]).T > 0


def _find_new_links(
    min_cosine: float, cells: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """For each cell member with new links, return the number of linked rows and the smallest connected id."""
    ids, copies, is_second, low_tile, high_tile = numbers(
        cells, "id", "copies", "is_second", *TILE_PAIR
    )
    filters, first_filters = numbers(cells, "filter", "home")
    # Rows with the same first filter are compared there. If that is this filter, unique keys keep their pairs eligible.
    group_keys = np.where(
        first_filters == filters, -1 - np.arange(len(cells)), first_filters
    )
    vectors = to_unit_vectors(cells["vector"])
    earlier_filters = cells["earlier"]
    link_counts = np.zeros(len(cells), np.int64)
    labels = ids.copy()
    split_offsets = offsets[1:] - np.add.reduceat(
        is_second, offsets[:-1], dtype=np.int64
    )
    for start, split, stop in np.column_stack(
        [offsets[:-1], split_offsets, offsets[1:]]
    ).tolist():
        left = np.arange(start, split)
        right = np.arange(start if low_tile[start] == high_tile[start] else split, stop)
        is_link = (left[:, None] < right) & (
            group_keys[left, None] != group_keys[right]
        )
        if is_link.any():
            is_link &= vectors[left] @ vectors[right].T >= min_cosine
        if not is_link.any():
            continue
        has_right = is_link.any(axis=1)
        has_left = is_link.any(axis=0)
        left, right = left[has_right], right[has_left]
        is_link = is_link[has_right][:, has_left] & ~_shares_earlier_filter(
            earlier_filters, left, right
        )
        link_counts[left] += is_link @ copies[right]
        link_counts[right] += copies[left] @ is_link
        for row in np.flatnonzero(is_link.any(axis=1)):
            merge_labels(
                labels[start:stop], np.append(right[is_link[row]], left[row]) - start
            )
    return pa.record_batch(
        {"node": cells["node"], "links": link_counts, "id": ids, "linked_id": labels}
    ).filter(link_counts > 0)


def _verify_candidates(
    min_cosine: float, cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    dimensions = cells["vector"].value_lengths().to_numpy()[offsets[:-1]]
    for dimension, rows in group_by_dimension(cells):
        yield _find_new_links(
            min_cosine,
            rows,
            lengths_to_offsets(np.diff(offsets)[dimensions == dimension]),
        )


def _cluster_vectors(
    rows: DataFrame, settings: CapSettings, tile_size: int
) -> DataFrame:
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector(F.col("vector"))
    )
    fingerprint = {
        name: F.xxhash64(F.lit(seed), "label", "vector")
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    }
    valid_rows = rows.filter(is_valid).withColumns(
        {"space": F.xxhash64("label", F.size("vector")), **fingerprint}
    )
    distinct_vectors = valid_rows.groupBy(*_FINGERPRINT_COLUMNS, "space").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    cells = _build_filter_cells(distinct_vectors, settings, tile_size)
    verify = partial(_verify_candidates, settings.min_cosine)
    schema = "node long, links long, id long, linked_id long"
    matches = materialize(
        map_cells(cells, [*_BUCKET_KEY, *TILE_PAIR], "is_second", verify, schema)
    )

    link_counts = distinct_vectors.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    link_counts = materialize(
        link_counts.select(
            *_FINGERPRINT_COLUMNS, F.col("id").alias("linked_id"), n_links
        )
    )
    members = materialize(
        valid_rows.join(link_counts, _FINGERPRINT_COLUMNS).select(
            "id", "linked_id", "n_links"
        )
    )
    all_rows = members.select("id", "n_links").union(
        rows.filter(~is_valid).select("id", F.lit(0))
    )
    links = matches.select("id", "linked_id").union(members.select("id", "linked_id"))
    return with_components(all_rows, "id", links, "component_id")


def find_similar_vector_groups(
    vectors: DataFrame,
    settings: CapSettings = CapSettings(),
    label_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_size: int = 512,
) -> DataFrame:
    """Cluster similar vectors, returning each input row's integer id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``settings.min_cosine``,
    their vectors have the same dimension and, if ``label_column`` is set, their labels match. ``n_links``
    counts the other rows linked directly. ``component_id`` is the smallest id in the connected
    component, and the row with that id is marked ``kept``.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or
    non-finite. Rows with a null id are kept, with a null component. Duplicate rows are linked to each
    other, and rows with the same id share a component. Other columns are ignored.
    """
    label = quoted_col(label_column) if label_column else F.lit(0)
    rows = vectors.select(
        quoted_col(id_column).cast("long"), label, quoted_col(vector_column)
    ).toDF("id", "label", "vector")
    groups = materialize_and_clean_up(
        vectors.sparkSession, lambda: _cluster_vectors(rows, settings, tile_size)
    )
    is_representative = F.col("id").eqNullSafe(F.col("component_id"))
    return groups.select("*", is_representative).toDF(
        id_column, "n_links", "component_id", "kept"
    )
