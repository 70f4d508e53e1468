"""Tests for PII detection and pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import re

import pyarrow.compute as pc
import pytest
import regex

from gondola.llm.entities import PII_PREFILTER_PATTERN, find_mentions, iban_remainder
from gondola.llm.given_names import NAME_GROUP_BY_NAME
from gondola.llm.personal_data import assign_surrogates, replace_personal_data
from gondola.llm.surrogates import (
    luhn_remainder,
    generate_surrogate,
    match_original_format,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

SECRET_KEY = b"made up for the tests"

# Each case is (input text, expected mention kinds, regex the text must match after replacement).
CASES = [
    (
        "to Jo.Doe42@mail7.example.com.",
        ["email"],
        r"to [a-z]{2}\.[a-z]{3}\d\d@[a-z]{4}\d\.[a-z]{7}\.com\.",
    ),
    ("ÉA.1@EXAMPLE.ORG!!", ["email"], r"[AEIOU]{2}\.\d@[A-Z]{7}\.ORG!!"),
    (
        "+1 (017) 555-7713 10.0.255.7",
        ["phone", "ipv4"],
        r"\+1 \(\d{3}\) \d{3}-\d{4} \d\d\.\d\.[12]\d\d\.\d",
    ),
    (
        "+44 20 7946 0958, 202.555.0143",
        ["phone", "phone"],
        r"\+44 \d\d \d{4} \d{4}, \d{3}\.\d{3}\.\d{4}",
    ),
    ("٢٠٢-٥٥٥-٠١٤٣", ["phone"], "[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
    (
        "4111 1111 1111 1111 9807915762804490",
        ["card", "card"],
        r"4\d{3}( \d{4}){3} 9\d{15}",
    ),
    ("DE89 3704 0044 0532 0130 00", ["iban"], r"DE\d\d( \d{4}){4} \d\d"),
    (
        "078-05-1120 at 2001:db8::8a2e:370",
        ["ssn", "ipv6"],
        r"\d{3}-\d\d-\d{4} at \w{4}:\w{3}::\w{4}:\w{3}",
    ),
    ('TOKEN = "9233A8ECF7C5B09F"', ["secret"], 'TOKEN = "[0-9A-F]{16}"'),
    (
        "password: hunter22X ghp_abcdefghijklmnop",
        ["secret"] * 2,
        r"password: [a-z]{6}\d\d[A-Z] ghp_[a-z]{16}",
    ),
    ("Ольга Смирнова", ["given_name", "name"], "[А-Я][а-я]+[ая] [А-Я][а-я]{4}ова"),
    ("Νίκος Παπαδόπουλος", ["given_name", "name"], r"\p{Greek}+ς \p{Greek}{10}ος"),
    (
        "Mrs. O'Hara-Lind, or LIND",
        ["name"] * 3,
        r"Mrs\. [A-Z]'[A-Z][a-z]{2}a-[A-Z][a-z]{3}, or [A-Z]{4}",
    ),
]


@pytest.mark.parametrize(("text", "kinds", "shape"), CASES)
def test_surrogates_preserve_kind_format_and_script(text, kinds, shape):
    mentions, replaced = find_mentions(text), text
    assert [mention.kind for mention in mentions] == kinds
    assert pc.match_substring_regex(text, PII_PREFILTER_PATTERN).as_py()
    for start, end, kind, value in reversed(mentions):
        surrogate = match_original_format(
            text[start:end], kind, generate_surrogate(SECRET_KEY, kind, value, 0)
        )
        assert surrogate.lower() != text[start:end].lower()
        replaced = replaced[:start] + surrogate + replaced[end:]
    assert regex.fullmatch(shape, replaced)
    assert [mention.kind for mention in find_mentions(replaced)] == kinds


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0.1 of 2019-07-01 at 12:30:45",
        "999.1.1.1 or 1.2.3.4.5",
        "pi is 3.14159265358979",
        "Maria. The token",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_mentions(text) == []


def test_surrogates_have_valid_check_digits():
    for attempt in range(20):
        assert (
            luhn_remainder(
                generate_surrogate(SECRET_KEY, "card", "4111111111111111", attempt)
            )
            == 0
        )
        assert (
            iban_remainder(
                generate_surrogate(
                    SECRET_KEY, "iban", "GB82WEST12345698765432", attempt
                )
            )
            == 1
        )


def test_given_names_are_permuted_within_their_gender_and_script():
    surrogates = {
        name: generate_surrogate(SECRET_KEY, "given_name", name, 0)
        for name in NAME_GROUP_BY_NAME
    }
    assert set(surrogates.values()) == set(NAME_GROUP_BY_NAME)
    assert all(
        surrogate != name and surrogate in NAME_GROUP_BY_NAME[name]
        for name, surrogate in surrogates.items()
    )


def test_collisions_are_resolved_without_using_real_values(spark):
    values = [f"1.{i // 100}.{i // 10 % 10}.{i % 10}" for i in range(600)]
    assert len(
        {generate_surrogate(SECRET_KEY, "ipv4", value, 0) for value in values}
        - set(values)
    ) < len(values)
    entities = make_df(
        spark, [("ipv4", value) for value in values * 2], "kind string, value string"
    )
    assignments = collect_sorted(
        assign_surrogates(entities, SECRET_KEY), "value", "surrogate"
    )
    assert [value for value, _ in assignments] == values
    assert len({surrogate for _, surrogate in assignments} - set(values)) == len(values)
    assert all(re.fullmatch(r"\d(\.\d){3}", surrogate) for _, surrogate in assignments)


def test_surrogate_length_grows_after_repeated_collisions():
    assert [
        len(generate_surrogate(SECRET_KEY, "name", "li", attempt))
        for attempt in (0, 11, 12, 13)
    ] == [2, 2, 4, 6]


def test_replacement_preserves_coreference_and_rows_without_pii(spark, as_if_large):
    filler = "\U0001f600 nothing here\n" * 20_000
    rows = [
        (1, "Mary Holt has +1 (202) 555-0143. HOLT wrote from m@example.com"),
        (2, f"{filler}202-555-0143 M@EXAMPLE.COM"),
        *[(None, "John Holt")] * 2,
        *[(3, None), (4, ""), (5, "Version 2.0")],
    ]
    documents = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    replaced = replace_personal_data(documents, SECRET_KEY)
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMN_NAMES)
        for row in replaced.collect()
    } == {tuple(CONFLICTING_COLUMN_NAMES)}
    null_id_row, duplicate_row, first, second, *clean_rows = collect_sorted(
        replaced, "doc_id", "text", "n_replaced"
    )
    assert clean_rows == [(3, None, 0), (4, "", 0), (5, "Version 2.0", 0)]
    assert not re.search("Mary|Holt|HOLT|0143|example", first[1])
    surname, *phone_parts, uppercase_surname, email = re.fullmatch(
        r"\w+ (\w+) has \+1 \((\d+)\) (\d+)-(\d+)\. (\w+) wrote from (\S+)", first[1]
    ).groups()
    assert second[1:] == (f"{filler}{'-'.join(phone_parts)} {email.upper()}", 2)
    assert (uppercase_surname, null_id_row[1].split()[1], null_id_row) == (
        surname.upper(),
        surname,
        duplicate_row,
    )
    assert first not in collect_sorted(
        replace_personal_data(documents, b"another key"), "doc_id", "text", "n_replaced"
    )


def test_empty_table(spark):
    assert (
        replace_personal_data(make_df(spark, [], DOCUMENTS_SCHEMA), SECRET_KEY).count()
        == 0
    )
