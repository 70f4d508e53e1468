"""Tests that the word cache and the encoding fast path match the tokenizer's IDs. All words are synthetic."""

import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gondola.llm.tokens import Encoder
from gondola.llm.word_memory import WordCache
from tests.llm.test_packing import WORD_LEVEL


def get_cache_misses(cache, words) -> list[str]:
    """Look up the words using their UTF-8 bytes as token IDs, verify the result, and return the cache misses."""
    misses = []

    def encode(uncached_words):
        misses.extend(uncached_words.to_pylist())
        return np.array(list("".join(misses).encode())), np.array(
            [len(word.encode()) for word in misses]
        )

    ids, counts = cache.ids_of(pa.array(words), encode)
    assert (ids.tolist(), counts.tolist()) == (
        list("".join(words).encode()),
        [len(word.encode()) for word in words],
    )
    return misses


def test_full_cache_accepts_new_words():
    cache = WordCache(np.uint16, slots=8)
    get_cache_misses(cache, [f"old{i}" for i in range(200)])
    assert get_cache_misses(cache, ["new"]) == ["new"]
    assert get_cache_misses(cache, ["new"]) == []


@pytest.mark.parametrize("slots", [1, 3, 1000])
def test_cache_returns_correct_ids_despite_collisions(slots):
    cache = WordCache(np.uint16, slots)
    for _ in range(3):
        get_cache_misses(
            cache,
            [
                "",
                "\0",
                "a\0",
                "é",
                *("a" * length + suffix for length in range(30) for suffix in "ab"),
            ],
        )


def test_encoding_matches_tokenizer_for_every_letter_before_punctuation(spark):
    encoder = Encoder(spark, WORD_LEVEL, by_word=True)
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    text = " ".join(
        f"a{letter}&" for letter in filter(str.isalpha, map(chr, range(sys.maxunicode)))
    )
    expected = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    assert np.array_equal(encoder.encode(pa.array([text]))[0], expected)
