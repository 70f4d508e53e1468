"""Utilities for splitting text into words on ASCII whitespace. Null text has no words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gondola.llm.arrays import lengths_to_offsets, chunk_by_weight

# Tasks process text in chunks of this size, which bounds memory usage regardless of the Arrow batch size.
_CHUNK_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as downstream tasks expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` that are small enough to process at once, without splitting any text."""
    yield from chunk_by_weight(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * _CHUNK_BYTES)


def split_words(texts: pa.Array) -> Words:
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    word_counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    return Words(encoded.dictionary, codes[is_word], word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across machines."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
