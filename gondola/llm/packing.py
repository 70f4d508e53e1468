"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass encodes each partition and stores its token ids with partition-local offsets. A prefix
sum of the partition totals makes those offsets global, and the second pass splits at every multiple
of the sequence length. Tokens are never shuffled, and only the final sequence can be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.arrays import (
    to_binary_array,
    from_binary_array,
    numbers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    chunk_by_weight,
    concat_ranges,
)
from gondola.llm.columns import quoted_col
from gondola.llm.tokens import Encoder
from gondola.llm.words import sanitize_text, chunk_texts
from gondola.sources.scratch import materialize

# The dtype of the token ids in the binary ``ids`` column of segments and sequences.
ID_TYPE = np.dtype("<u4")

_TOKENS_PER_CHUNK = 2**20


def _encode(
    encoder: Encoder, end_id: int, stored_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    next_offset = 0
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            token_ids, counts = encoder.encode(batch["text"][chunk])
            token_ids = np.insert(
                token_ids.astype(stored_type), np.cumsum(counts), end_id
            )
            counts = counts + 1
            offsets = next_offset + lengths_to_offsets(counts)
            next_offset = offsets[-1]
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "part": np.full(len(counts), partition_id, np.int32),
                    "before": offsets[:-1],
                    "tokens": counts,
                    "ids": to_binary_array(token_ids, counts),
                }
            )


def _compute_partition_offsets(encoded: DataFrame) -> np.ndarray:
    """Return the global token offset of each partition, collecting one total per first-pass task."""
    totals = dict(encoded.groupBy("part").agg(F.sum("tokens")).collect())
    return lengths_to_offsets(
        np.array(
            [
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0) + 1)
            ]
        )
    )


def _split_at_sequence_boundaries(
    partition_offsets: Broadcast,
    window: int,
    stored_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_weight(batch["tokens"].to_numpy(), _TOKENS_PER_CHUNK):
            documents = batch[chunk]
            partition_ids, local_offsets, token_counts = numbers(
                documents, "part", "before", "tokens"
            )
            doc_starts = partition_offsets.value[partition_ids] + local_offsets
            doc_ends = doc_starts + token_counts
            segment_counts = (doc_ends - 1) // window - doc_starts // window + 1
            doc_indices = lengths_to_parent_indices(segment_counts)
            sequence_ids = concat_ranges(doc_starts // window, segment_counts)
            segment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * window)
            segment_lengths = (
                np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * window)
                - segment_starts
            )
            yield pa.record_batch(
                {
                    "doc_id": documents["id"].take(doc_indices),
                    "start": segment_starts - doc_starts[doc_indices],
                    "length": segment_lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": segment_starts % window,
                    "ids": to_binary_array(
                        from_binary_array(documents["ids"], stored_type).astype(
                            ID_TYPE
                        ),
                        segment_lengths,
                    ),
                }
            )


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents and return one row per segment, the part of a document that falls in one sequence.

    A document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. A segment
    has ``doc_id``, its ``start`` in the document, its ``length``, its ``sequence_id``, its ``offset`` in
    that sequence, and its ``ids`` as bytes of ``ID_TYPE``. Documents are packed in input order, so
    shuffle the input first if training requires it.

    A null or empty text is encoded as just ``end_id``, and a long one spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "sequence_length must be positive, and end_id must not be negative"
        )
    sc = documents.sparkSession.sparkContext
    stored_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    texts = documents.select(
        quoted_col(id_column).cast("long").alias("id"),
        sanitize_text(quoted_col(text_column)).alias("text"),
    )
    encode = partial(_encode, encoder, end_id, stored_type)
    encoded = materialize(
        texts.mapInArrow(
            encode, "id long, part int, before long, tokens long, ids binary"
        )
    )
    split = partial(
        _split_at_sequence_boundaries,
        sc.broadcast(_compute_partition_offsets(encoded)),
        sequence_length,
        stored_type,
    )
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return encoded.mapInArrow(split, schema)


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per ``sequence_id``.

    Each row has ``tokens`` (the count before padding), ``boundaries`` and ``ids``.
    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_segments.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )
