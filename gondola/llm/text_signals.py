"""Language-agnostic text statistics used as inputs to the quality model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gondola.llm.arrays import lengths_to_parent_indices
from gondola.llm.words import split_words, chunk_texts


def _compute_word_features(vocabulary: pa.Array) -> dict[str, pa.Array]:
    length = pc.utf8_length(vocabulary)
    stripped = pc.utf8_trim(vocabulary, ".,;:'\"()")
    return {
        "length": pc.min_element_wise(length, 40),
        "is_short": pc.and_(pc.less_equal(length, 3), pc.utf8_is_alpha(stripped)),
        "is_plain": pc.utf8_is_alpha(stripped),
        "is_number": pc.utf8_is_digit(stripped),
        "is_shouted": pc.utf8_is_upper(vocabulary),
        "is_capitalized": pc.utf8_is_title(vocabulary),
        "is_only_symbols": pc.invert(pc.match_substring_regex(vocabulary, r"[\pL\pN]")),
        "ends_sentence": pc.ends_with(vocabulary, "."),
        "exclaims": pc.ends_with(vocabulary, "!"),
    }


def _count_duplicates(
    text_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the duplicate items in each text, excluding first occurrences."""
    keys = np.sort(text_indices << 32 | codes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_texts)


def _compute_chunk_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    text_indices = lengths_to_parent_indices(words.per_text)
    word_count = np.maximum(words.per_text, 1)
    line_count = lines.value_lengths().to_numpy()
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    def mean_over_words(feature: pa.Array) -> np.ndarray:
        return (
            np.bincount(
                text_indices,
                feature.cast(pa.float64()).to_numpy()[words.codes],
                len(texts),
            )
            / word_count
        )

    return {
        "log_words": np.log1p(words.per_text),
        "log_words_per_line": np.log1p(words.per_text / line_count),
        "repeated_words": _count_duplicates(text_indices, words.codes, len(texts))
        / word_count,
        "repeated_lines": _count_duplicates(
            lengths_to_parent_indices(line_count), line_codes, len(texts)
        )
        / line_count,
        "stutters": np.bincount(
            text_indices[1:][is_consecutive_repeat], minlength=len(texts)
        )
        / word_count,
        **{
            name: mean_over_words(feature)
            for name, feature in _compute_word_features(words.vocabulary).items()
        },
    }


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of finite signals per text, without truncation. An empty text yields all zeros."""
    return np.vstack(
        [
            np.column_stack([*_compute_chunk_signals(texts[chunk]).values()])
            for chunk in chunk_texts(texts)
        ]
    )
