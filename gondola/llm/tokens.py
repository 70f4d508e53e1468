"""Batch tokenization using a ``tokenizers`` definition file."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from gondola.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from gondola.llm.word_memory import WordCache
from gondola.llm.words import split_words

_WORDS_PER_CALL = 256
# Words never contain whitespace, so this can be added as a token that delimits each word's token ids.
_WORD_SEPARATOR = "\x0c"
_TRAILING_PUNCTUATION = ".,;:!?#$%&*)"
_PROBE_TEXT = f" Two  words,\nand\tTHEN 12 more{_TRAILING_PUNCTUATION} "
_LOWERCASE_LETTERS = "".join(filter(str.islower, map(chr, range(0x180))))


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_trailing_punctuation(vocabulary: pa.Array) -> pa.Array:
    """Split each word into (ASCII-lowercased letters, trailing punctuation), or (word, "") if unsafe to split."""
    letters = pc.ascii_rtrim(vocabulary, _TRAILING_PUNCTUATION)
    # Once normalized, U+0130 and some letters beyond Cyrillic end in a combining mark that merges with punctuation.
    last_char = pc.utf8_slice_codeunits(letters, -1)
    can_split = pc.and_(
        pc.utf8_is_alpha(letters),
        pc.and_(pc.less(last_char, "\u0530"), pc.not_equal(last_char, "İ")),
    )
    words = pc.if_else(can_split, pc.ascii_lower(vocabulary), vocabulary)
    prefix_lengths, word_lengths = (
        pc.binary_length(part).to_numpy()
        for part in (pc.if_else(can_split, letters, vocabulary), words)
    )
    lengths = np.column_stack([prefix_lengths, word_lengths - prefix_lengths]).ravel()
    return to_binary_array(from_binary_array(words, np.uint8), lengths).view(
        pa.string()
    )


def _gather_token_ids(
    ids: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token id sequences at ``indices`` as a flat array, along with their lengths."""
    return (
        ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
        lengths[indices],
    )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _tokenize_words(
    tokenizer: Tokenizer, words: pa.Array, char_map: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
    texts = (_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR for batch in batches)
    encoded = [
        _ids(tokenizer, text.translate(char_map) if char_map else text)
        for text in texts
    ]
    ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
    is_separator = ids == tokenizer.token_to_id(_WORD_SEPARATOR)
    return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _spelling(tokenizer: Tokenizer) -> list[str]:
    """Build a ``str.translate`` table that normalizes and pre-tokenizes lowercase Latin letters.

    Return an empty list if a per-character mapping cannot reproduce the tokenizer's preprocessing.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(token.content.isalpha() for token in added_tokens)
    ):
        return []

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    chars = map(chr, range(ord(_LOWERCASE_LETTERS[-1]) + 1))
    char_map = [
        "".join(pre_tokenize(char)) if char in _LOWERCASE_LETTERS else char
        for char in chars
    ]
    probe_word = _LOWERCASE_LETTERS + _LOWERCASE_LETTERS[::-1]
    return (
        char_map if pre_tokenize(probe_word) == [probe_word.translate(char_map)] else []
    )


class Encoder:
    """Encodes texts without special tokens, truncation or padding. Executors do not need the tokenizer file.

    Use ``by_word`` with word-level tokenizers that ignore whitespace and case and split letters from
    punctuation. Their token ids do not depend on context, so each distinct word is encoded only
    once, which is several times faster and produces identical output.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        parts = _split_trailing_punctuation(pa.array(_PROBE_TEXT.split())).to_pylist()
        probe_ids, *part_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [_PROBE_TEXT, *parts]
        )
        if by_word and probe_ids != sum(part_ids, []):
            raise ValueError(
                f"{path} gives white space or case a meaning, so it cannot encode word by word"
            )
        self.by_word = by_word
        self.largest_id = max(tokenizer.get_vocab().values())
        self._spelling = _spelling(tokenizer) if by_word else []
        # Python workers reuse broadcast values across tasks, so this also preserves the tokenizer and word cache.
        self._worker = spark.sparkContext.broadcast({"definition": definition})

    @property
    def _memory(self) -> WordCache:
        worker_state = self._worker.value
        if "memory" not in worker_state:
            worker_state["memory"] = WordCache(np.min_scalar_type(self.largest_id))
        return worker_state["memory"]

    @property
    def _tokenizer(self) -> Tokenizer:
        worker_state = self._worker.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _load(worker_state["definition"])
            if self.by_word:
                worker_state["tokenizer"].add_tokens(
                    [AddedToken(_WORD_SEPARATOR, normalized=False)]
                )
        return worker_state["tokenizer"]

    @property
    def _model(self) -> Tokenizer:
        """The tokenizer without normalization and pre-tokenization, which dominate its runtime."""
        worker_state = self._worker.value
        if "model" not in worker_state:
            worker_state["model"] = Tokenizer(self._tokenizer.model)
            worker_state["model"].add_tokens(
                [AddedToken(_WORD_SEPARATOR, normalized=False)]
            )
        return worker_state["model"]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        use_fast_path = pc.and_(
            pc.equal(pc.utf8_ltrim(words, _LOWERCASE_LETTERS), ""), bool(self._spelling)
        )
        slow_path_result = _tokenize_words(
            self._tokenizer, words.filter(pc.invert(use_fast_path))
        )
        fast_path_result = _tokenize_words(
            self._model, words.filter(use_fast_path), self._spelling
        )
        inverse_indices = np.argsort(
            np.argsort(use_fast_path.to_numpy(zero_copy_only=False), stable=True)
        )
        return _gather_token_ids(
            *map(np.concatenate, zip(slow_path_result, fast_path_result)),
            inverse_indices,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            encoded = [_ids(self._tokenizer, text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = split_words(texts)
        parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        ids, lengths = self._memory.ids_of(parts.dictionary, self._word_ids)
        ids, lengths = _gather_token_ids(ids, lengths, parts.indices.to_numpy())
        ids, lengths = _gather_token_ids(ids, lengths[::2] + lengths[1::2], words.codes)
        return ids.astype(np.uint32), np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.per_text)]
        )
