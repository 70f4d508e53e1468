"""Find groups of near-duplicate documents using bottom-k MinHash sketches.

1. Hash each text once and keep its k smallest shingle hashes as a sketch. Deduplicate identical sets.
2. Find overlapping sketches with an inverted index and prefix filtering. A sketch that must share m of
   its k values with any match is indexed only under its k - m + 1 rarest values, which misses no
   pairs and excludes common phrases from the search.
3. Group candidate documents into cells. Estimate each pair's similarity from the sketch of its union,
   and verify the pairs that pass against their full shingle sets.
4. Compute connected components from the verified links.

Only connectivity matters, so documents known to be connected are not compared again. A very large
group of near-duplicates is first checked against its leader in linear time. Only the members that
remain unconnected are then compared with the others, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    numbers,
    lengths_to_parent_indices,
    chunk_by_weight,
    concat_ranges,
)
from gondola.llm.bottom_k import SimilaritySettings, compute_shingle_sets
from gondola.llm.cells import TILE_PAIR, map_cells, replicate_to_tile_pairs
from gondola.llm.columns import quoted_col, pack_row, unpack_row
from gondola.llm.sieve import bloom_prefilter
from gondola.llm.words import sanitize_text, chunk_texts
from gondola.operators.components import with_components
from gondola.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    release_shuffles,
)

# Ids may not be unique, so a text is keyed by its id and content hash.
_TEXT = ["id", "variant"]
_BLOCK_PAIR = ["low_block", "high_block"]

_LIST_TILE_MEMBERS = 1024
_PAIRS_AT_ONCE = 2**18
_PORTIONS_MERGED = 8
# Near-duplicates share most of their lists. Each posting records this many preceding lists to skip pairs seen there.
_EARLIER_LISTS = 4
# Approximate number of shingles per block. A fixed per-document weight limits a block to 512 documents.
_BLOCK_WEIGHT = 2**20
_DOCUMENT_WEIGHT = 2**11


def _compute_sketches(
    rule: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            texts = batch[chunk]
            shingle_sets = compute_shingle_sets(texts["text"], rule.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            sketch_values = np.concatenate(
                [shingles[: rule.sketch_size] for shingles in shingle_sets]
            )
            sketch_lengths = np.minimum(sizes, rule.sketch_size)
            bitmaps = rule.bitmaps(sketch_values, sketch_lengths)
            yield pa.record_batch(
                {
                    "id": texts["id"],
                    "variant": texts["variant"],
                    "size": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "sketch": to_list_array(
                        sketch_values.view(np.int64), sketch_lengths
                    ),
                    "bitmap": to_binary_array(
                        bitmaps, np.full(len(shingle_sets), bitmaps.shape[1])
                    ),
                }
            )


def _build_probes(unique_sketches: DataFrame, rule: SimilaritySettings) -> DataFrame:
    """Return the documents that may have a match, each with the inverted ``lists`` to probe and its ``home``.

    ``home`` is the median leader (smallest id) of those lists, which is the majority leader if there
    is one. Near-duplicates tend to share it.
    """
    postings = unique_sketches.select(*_TEXT, F.explode("sketch").alias("value"))
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("members"), F.min("id").alias("leader")
    )
    list_stats = materialize(list_stats.filter(F.col("members") > 1))
    release_shuffles(unique_sketches.sparkSession)

    rarest_first = F.sort_array(F.collect_list(F.struct("members", "value", "leader")))
    shared_values = (
        postings.join(list_stats, "value")
        .groupBy(*_TEXT)
        .agg(rarest_first.alias("shared"))
    )
    overlap_table = rule.overlap_table.tolist()
    min_overlap = F.expr(
        f"array({', '.join(map(str, overlap_table))})[least(size, {len(overlap_table) - 1})]"
    )
    # Unshared values are the rarest and count toward the prefix, but have already been filtered out.
    prefix_length = F.size("shared") - min_overlap + 1
    prefixes = (
        shared_values.join(unique_sketches.select(*_TEXT, "size", "bitmap"), _TEXT)
        .filter(prefix_length > 0)
        .select(
            *_TEXT,
            "size",
            "bitmap",
            F.slice("shared", 1, prefix_length).alias("rarest"),
        )
    )
    median_leader = F.sort_array("rarest.leader")[F.shiftright(F.size("rarest") - 1, 1)]
    return materialize(
        prefixes.withColumns(
            {"lists": F.col("rarest.value"), "home": median_leader}
        ).drop("rarest")
    )


def _verify_candidates(
    rule: SimilaritySettings, cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    initial_labels = numbers(cells, "label")[0]
    labels = initial_labels.copy()
    cell_bytes = np.add.reduceat(
        pc.binary_length(cells["text"]).to_numpy(), offsets[:-1], dtype=np.int64
    )
    for chunk in chunk_by_weight(cell_bytes, _BLOCK_WEIGHT):
        bounds = offsets[chunk.start : chunk.stop + 1]
        shingle_sets = compute_shingle_sets(
            cells["text"][bounds[0] : bounds[-1]], rule.shingle_words
        )
        for start, stop in pairwise(bounds):
            rule.connect(
                shingle_sets[start - bounds[0] : stop - bounds[0]], labels[start:stop]
            )
    yield pa.record_batch({"id": initial_labels, "linked_id": labels}).filter(
        labels != initial_labels
    )


def _find_verified_links(
    texts: DataFrame, candidates: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Join texts to their candidate block pairs and return enough verified links to span each cell's components."""
    candidates = materialize(candidates.distinct())
    candidate_texts = (
        bloom_prefilter(texts, candidates, _TEXT).join(candidates, _TEXT).distinct()
    )
    links = map_cells(
        candidate_texts,
        _BLOCK_PAIR,
        "id",
        partial(_verify_candidates, rule),
        "id long, linked_id long",
    )
    links = materialize(links)
    release_shuffles(texts.sparkSession)
    return links


def _block_id(block_index: Column) -> Column:
    return F.xxhash64("home", block_index.cast("int"))


def _split_skewed_groups(
    texts: DataFrame, probes: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Add a ``block`` of bounded weight and a ``label``, the id of a document known to be connected.

    An oversized ``home`` group is split into blocks. Each includes the ``home`` document and is verified separately.
    """
    num_blocks = F.ceil(F.sum(F.col("size") + _DOCUMENT_WEIGHT) / _BLOCK_WEIGHT).cast(
        "int"
    )
    skewed_groups = materialize(
        probes.groupBy("home")
        .agg(num_blocks.alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    if skewed_groups.isEmpty():
        return probes.withColumns({"block": _block_id(F.lit(0)), "label": F.col("id")})

    salted_block = _block_id(F.pmod(F.xxhash64(*_TEXT), F.coalesce("blocks", F.lit(1))))
    assigned = probes.join(skewed_groups, "home", "left").withColumn(
        "block", salted_block
    )
    leaders = probes.withColumn("home", F.col("id")).join(skewed_groups, "home")
    leaders = leaders.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    members = assigned.filter(F.col("blocks").isNotNull()).select(*_TEXT, "block")
    members = members.union(leaders.select(*_TEXT, _block_id(F.col("number"))))
    candidates = members.select(
        *_TEXT,
        F.col("id").alias("label"),
        *(F.col("block").alias(name) for name in _BLOCK_PAIR),
    )
    labels = (
        _find_verified_links(texts, candidates, rule)
        .groupBy("id")
        .agg(F.min("linked_id").alias("label"))
    )
    return materialize(
        assigned.join(labels, "id", "left").withColumn(
            "label", F.coalesce("label", "id")
        )
    )


def _build_inverted_list_cells(probes: DataFrame) -> DataFrame:
    """Build the inverted list cells. Long lists are tiled, skipping tile pairs within the most frequent label."""
    previous_lists = (
        F.get("lists", F.col("place") - lag - 1) for lag in range(_EARLIER_LISTS)
    )
    previous_lists = F.array(
        *(F.coalesce(value, F.xxhash64(*_TEXT)) for value in previous_lists)
    ).alias("earlier")
    postings = probes.select("*", F.posexplode("lists").alias("place", "value"))
    postings = postings.select(
        "value", *_TEXT, "size", "bitmap", "block", "label", previous_lists
    )
    label_counts = postings.groupBy("value", "label").agg(F.count("*").alias("members"))
    long_lists = label_counts.groupBy("value").agg(
        F.max(F.struct("members", "label"))["label"].alias("core"),
        F.ceil(F.max("members") / _LIST_TILE_MEMBERS).alias("core_tiles"),
        F.ceil((F.sum("members") - F.max("members")) / _LIST_TILE_MEMBERS).alias(
            "open_tiles"
        ),
        F.sum("members").alias("members"),
    )
    long_lists = materialize(long_lists.filter(F.col("members") > _LIST_TILE_MEMBERS))
    with_tile_counts = postings.join(long_lists, "value", "left").fillna(
        {"core_tiles": 0, "open_tiles": 1}
    )

    in_core = F.col("label") == F.col("core")
    salt = F.xxhash64(*_TEXT)
    non_core_tiles = F.col("open_tiles")
    core_tiles = F.col("core_tiles")
    tile = F.when(in_core, non_core_tiles + F.pmod(salt, core_tiles)).otherwise(
        F.pmod(salt, non_core_tiles)
    )
    num_paired_tiles = F.when(in_core, non_core_tiles).otherwise(
        non_core_tiles + core_tiles
    )
    return replicate_to_tile_pairs(with_tile_counts, tile, num_paired_tiles).select(
        *postings.columns, *TILE_PAIR, "is_second"
    )


def _find_candidate_blocks(
    rule: SimilaritySettings, cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each posting, find the blocks containing a sketch that may meet the minimum overlap with its own."""
    sizes, blocks, labels, is_second, low_tile, high_tile = numbers(
        cells, "size", "block", "label", "is_second", *TILE_PAIR
    )
    bitmaps = (
        from_binary_array(cells["bitmap"], np.uint64).reshape(len(cells), -1).T.copy()
    )
    previous_lists = (
        cells["earlier"].flatten().to_numpy().reshape(len(cells), -1).T.copy()
    )
    sketch_lengths = np.minimum(sizes, rule.sketch_size)
    min_overlap = rule.needed_overlap(sizes)
    block_ids, block_codes = np.unique(blocks, return_inverse=True)

    row_indices = np.arange(len(cells))
    cell_indices = lengths_to_parent_indices(np.diff(offsets))
    second_tile_starts = offsets[1:] - np.add.reduceat(
        is_second, offsets[:-1], dtype=np.int64
    )
    pair_starts = np.where(
        low_tile == high_tile, row_indices + 1, second_tile_starts[cell_indices]
    )
    pair_counts = np.where(is_second, 0, offsets[1:][cell_indices] - pair_starts)
    for chunk in chunk_by_weight(pair_counts, _PAIRS_AT_ONCE):
        a, b = np.repeat(row_indices[chunk], pair_counts[chunk]), concat_ranges(
            pair_starts[chunk], pair_counts[chunk]
        )
        hamming_distance = sum(
            np.bitwise_count(word[a] ^ word[b]).astype(np.int32) for word in bitmaps
        )
        may_overlap = sketch_lengths[a] + sketch_lengths[
            b
        ] - hamming_distance >= 2 * np.maximum(min_overlap[a], min_overlap[b])
        a, b = a[may_overlap], b[may_overlap]
        needs_verification = (labels[a] != labels[b]) & rule.sizes_fit(
            sizes[a], sizes[b]
        )
        a, b = a[needs_verification], b[needs_verification]
        for previous_a, previous_b in product(previous_lists, repeat=2):
            is_new_pair = previous_a[a] != previous_b[b]
            a, b = a[is_new_pair], b[is_new_pair]
        row_block_keys = (
            np.concatenate([a, b]) * len(block_ids)
            + block_codes[np.concatenate([b, a])]
        )
        candidate_indices, target_block_codes = np.divmod(
            pc.unique(row_block_keys).to_numpy(), len(block_ids)
        )
        block_pairs = np.sort(
            [blocks[candidate_indices], block_ids[target_block_codes]], axis=0
        )
        candidates = cells.select([*_TEXT, "label"]).take(candidate_indices)
        yield pa.record_batch(
            [*candidates.columns, *block_pairs],
            [*candidates.column_names, *_BLOCK_PAIR],
        )


def _find_deduplicated_candidate_blocks(
    rule: SimilaritySettings, cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Partially deduplicate ``_find_candidate_blocks``, which emits the same blocks for each chunk of a large cell."""
    for batches in batched(
        _find_candidate_blocks(rule, cells, offsets), _PORTIONS_MERGED
    ):
        candidates = pa.Table.from_batches(batches)
        yield from candidates.group_by(
            candidates.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _cluster_texts(texts: DataFrame, rule: SimilaritySettings) -> DataFrame:
    sketch_schema = "id long, variant int, size long, fingerprint binary, sketch array<long>, bitmap binary"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, rule), sketch_schema)
    )
    valid_sketches = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    representative = F.min(F.struct(*_TEXT, "size", "bitmap", "sketch")).alias("first")
    unique_sketches = materialize(
        valid_sketches.groupBy("fingerprint")
        .agg(representative)
        .select("fingerprint", "first.*")
    )
    exact_matches = valid_sketches.join(
        unique_sketches.select("fingerprint", F.col("id").alias("linked_id")),
        "fingerprint",
    )

    probes = _split_skewed_groups(texts, _build_probes(unique_sketches, rule), rule)
    release_shuffles(texts.sparkSession)
    candidate_schema = (
        "id long, variant int, label long, low_block long, high_block long"
    )
    candidates = map_cells(
        _build_inverted_list_cells(probes),
        ["value", *TILE_PAIR],
        "is_second",
        partial(_find_deduplicated_candidate_blocks, rule),
        candidate_schema,
    )
    links = _find_verified_links(texts, candidates, rule)
    links = links.union(probes.select("id", "label")).union(
        exact_matches.select("id", "linked_id")
    )
    return with_components(sketches.select("id", "size"), "id", links, "component_id")


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row, with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and the document with
    that id is marked ``kept``. Null, empty and blank texts have no shingles and match nothing. A row
    with a null id also matches nothing, and is kept with a null component. Rows that share an id are
    one document, linked to anything similar to any of their texts. Texts are never truncated, and
    other columns are ignored.
    """
    text = sanitize_text(quoted_col(text_column))
    texts = documents.select(
        quoted_col(id_column).cast("long"), F.hash(text), text
    ).toDF(*_TEXT, "text")
    groups = materialize_and_clean_up(
        documents.sparkSession, lambda: _cluster_texts(texts, rule)
    )
    is_representative = F.col("id").eqNullSafe(F.col("component_id"))
    return groups.select("*", is_representative).toDF(
        id_column, "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as ``kept``, with all their columns."""
    groups = find_near_duplicate_groups(
        documents.select(quoted_col(id_column), quoted_col(text_column)).toDF(
            "doc_id", "text"
        ),
        rule,
    )
    rows = documents.select(quoted_col(id_column).alias("doc_id"), pack_row())
    return rows.join(groups.filter(~F.col("kept")), "doc_id", "left_anti").select(
        *unpack_row(documents.columns)
    )
