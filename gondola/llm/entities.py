"""Detection of PII in text and normalization of each mention to a canonical value."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

from gondola.llm.given_names import NAME_GROUP_BY_NAME

# Entity kinds that are normalized to their digits and letters, ignoring separators.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")
NAME_KINDS = ("given_name", "name")

_GIVEN_NAME = "|".join(name.title() for name in NAME_GROUP_BY_NAME)
_TITLE = r"(?:Mrs?|Ms|Prof|Sra|Mme)\.|Miss|Herrn?|Frau"
_CAPITALIZED = r"(?:\p{Lu}')?\p{Lu}\p{Ll}[\p{L}\p{M}]*"
_SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|api[_-]?key)["']? ?[=:] ?"""
_KEY_PREFIX = r"AKIA|gh[pous]_|sk[-_]|xox[bp]-"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Capture group 1 of each pattern is the entity. Earlier patterns take precedence when matches overlap.
_PATTERNS = [
    ("secret", rf"""{_SECRET_LABEL}["']([^\s"']{{6,}})["']"""),
    ("secret", rf"{_SECRET_LABEL}(?=[\w+/-]*\d)([\w+/-]{{8,}})"),
    ("secret", rf"\b(?:{_KEY_PREFIX})([A-Za-z0-9_-]{{16,}})"),
    ("email", r"(?<![\w.%+-])[.%+-]*+([\w.%+-]++@[\w-]+(?:\.[\w-]+)*\.\p{L}{2,})"),
    (
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){1,2}(?: ?[0-9]{4}){1,5}(?: ?[0-9]{1,3})?)\b",
    ),
    ("phone", r"(?<![\w+])\+\d{1,3}[ .-]?(\(\d{1,4}\) ?\d{3,5}[ .-]?\d{4})(?!\d)"),
    (
        "card",
        r"(?<![\w+]|\d[.,])(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\w)",
    ),
    ("ipv4", rf"(?<!\w|\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)"),
    (
        "ipv6",
        r"(?<![\w:])(?=[A-Fa-f:]*\d)([0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7})(?![\w:])",
    ),
    ("ssn", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])"),
    ("phone", r"(?<![\w+])\+(?:\d{1,3}[ .-]|\d)((?:\d[ .-]?){7,11}\d)(?!\d)"),
    (
        "phone",
        r"(?<![\w+-])(\(\d{2,3}\) ?\d{3,5}[ .-]\d{4}|\d{3}([.-])\d{3}\2\d{4})(?!\w)",
    ),
]
_ENTITY_REGEXES = [(kind, regex.compile(pattern)) for kind, pattern in _PATTERNS]
_PERSON = regex.compile(
    rf"\b(?:(?:{_TITLE}) (?P<part>{_CAPITALIZED})|(?P<part>{_GIVEN_NAME})(?= {_CAPITALIZED}))"
    rf"(?:[ -](?P<part>{_CAPITALIZED})){{0,2}}"
)
_WORD = regex.compile(rf"\b(?:{_CAPITALIZED}|\p{{Lu}}{{2,}})\b")

# Every text that contains an entity matches this prefilter. Compatible with Arrow's linear-time regex engine.
PII_PREFILTER_PATTERN = (
    rf"\p{{Nd}}|@|{_SECRET_LABEL}|{_KEY_PREFIX}|(?:{_TITLE}|{_GIVEN_NAME}) \p{{Lu}}"
)


class Mention(NamedTuple):
    """An entity mention at ``text[start:end]``. All mentions of an entity share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalize_entity_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical value, or None if the match is not a valid entity of this kind."""
    if kind in GROUPED_KINDS:
        value = "".join(
            str(int(char)) if char.isdecimal() else char
            for char in raw_value
            if char.isalnum()
        )
        return None if kind == "iban" and iban_remainder(value) != 1 else value
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    if not any(map(str.isalnum, raw_value)):
        return None
    return raw_value if kind == "secret" else raw_value.lower()


def _find_candidate_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in _ENTITY_REGEXES:
        for match in pattern.finditer(text):
            if value := _normalize_entity_value(kind, match[1]):
                yield Mention(*match.span(1), kind, value)
    # When a person's name is detected, also match standalone occurrences of its parts in the same text.
    if name_parts := {
        part.lower()
        for match in _PERSON.finditer(text)
        for part in match.captures("part")
    }:
        for match in _WORD.finditer(text):
            if (value := match[0].lower()) in name_parts:
                yield Mention(
                    *match.span(),
                    "given_name" if value in NAME_GROUP_BY_NAME else "name",
                    value,
                )


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    mentions, matched_mask = [], bytearray(len(text))
    for mention in _find_candidate_mentions(text):
        if not any(matched_mask[mention.start : mention.end]):
            matched_mask[mention.start : mention.end] = b"\x01" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)
