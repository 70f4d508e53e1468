import os
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from gondola.llm.packing import ID_TYPE, pack_documents, assemble_sequences
from gondola.llm.tokens import Encoder
from tests.llm.corpora import DOCUMENTS_SCHEMA, prose, with_conflicting_columns
from tests.support import make_df

WORD_LEVEL, BYTE_LEVEL = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
END = 1


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, WORD_LEVEL, by_word=True)


def assert_round_trip(segments, rows, tokenizer_path, sequence_length):
    """Assert that the packed segments are contiguous and, read in order, reconstruct the tokenized documents."""
    documents, position = [], 0
    for segment in sorted(
        segments.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert documents[-1][:2] == (
            segment.doc_id,
            segment.doc_tokens,
        ) and segment.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(segment.ids, ID_TYPE).tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, count, *ids) for doc_id, count, ids in documents
    ) == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)


@pytest.mark.parametrize("path", [WORD_LEVEL, BYTE_LEVEL], ids=os.path.basename)
def test_edge_case_rows_round_trip(spark, path):
    rng = Random(1)
    rows = [(doc_id, prose(rng, rng.randint(1, 90))) for doc_id in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (63, prose(rng, 20_000)),
        (None, '"'),
        *[(64, "Twice É́")] * 2,
    ]
    documents = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA)
    ).repartition(5)
    assert_round_trip(
        pack_documents(
            documents, Encoder(spark, path, by_word=path == WORD_LEVEL), END, 64
        ),
        rows,
        path,
        64,
    )


def test_task_retry_leaves_no_gaps_or_duplicates(spark, encoder, configure):
    def fail_during_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")
            yield batch

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rows = [(doc_id, prose(Random(doc_id), 30)) for doc_id in range(40)]
    documents = (
        make_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(2)
        .mapInArrow(fail_during_first_attempt, DOCUMENTS_SCHEMA)
    )
    assert_round_trip(pack_documents(documents, encoder, END, 50), rows, WORD_LEVEL, 50)


@pytest.mark.parametrize(
    ("words", "last"), [(5, [320, 320, END, 0, 0, 0, 0]), (6, [320, 320, 320, END])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, words, last
):
    documents = make_df(
        spark, [(1, "a a a"), (2, "a " * words)], DOCUMENTS_SCHEMA
    ).coalesce(1)
    first, second = sorted(
        assemble_sequences(
            pack_documents(documents, encoder, END, 7), pad_id=0, sequence_length=7
        ).collect()
    )
    assert [tuple(boundary) for boundary in first.boundaries] == [
        (0, 1, 0, 4),
        (4, 2, 0, 3),
    ]
    assert np.frombuffer(first.ids, ID_TYPE).tolist() == [
        320,
        320,
        320,
        END,
        320,
        320,
        320,
    ]
    assert np.frombuffer(second.ids, ID_TYPE).tolist() == last


def test_by_word_encoding_matches_tokenizer(spark):
    encoder = Encoder(spark, WORD_LEVEL, by_word=True)
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\x0c",
            "\x1c",
            "\xa0",
            "́",
            "'s",
            "Σ",
            "İ",
            "<|endoftext|>",
        ]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        Encoder(spark, BYTE_LEVEL, by_word=True)


def test_empty_table(spark, encoder):
    assert (
        pack_documents(make_df(spark, [], DOCUMENTS_SCHEMA), encoder, END).count() == 0
    )
