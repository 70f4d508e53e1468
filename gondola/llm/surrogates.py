"""Format-preserving surrogates for PII entities, derived deterministically from a secret key."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import unicodedata
from collections.abc import Sequence

from gondola.llm.entities import GROUPED_KINDS, NAME_KINDS, iban_remainder
from gondola.llm.given_names import NAME_GROUP_BY_NAME

_DIGITS = "0123456789"
_HEX_DIGITS = "0123456789abcdef"
# The vowels and consonants of the Latin, Cyrillic and Greek scripts. A letter is replaced from its own group.
_LETTER_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Name suffixes that are preserved because they indicate gender.
_GENDERED_SUFFIX = re.compile(
    r"(?<=...)(?:[ое]ва?|ина?|ск(?:ий|ая)|вич|вна|[οηα]ς|ου|ová|sk[ia]|dóttir|son|[aoаяαη])$"
)
# After this many collisions, assume the format's value space is nearly exhausted and generate longer surrogates.
_FORMAT_PRESERVING_ATTEMPTS = 12


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded only by the key and context."""

    def __init__(self, key: bytes, *context: object) -> None:
        self._state = hmac.digest(key, repr(context).encode(), "sha256")

    def pick[T](self, options: Sequence[T]) -> T:
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]

    def like(self, text: str) -> str:
        """Randomize digits and letters, preserving script, case and all other characters."""
        return "".join(map(self._character, text))

    def _character(self, character: str) -> str:
        if not character.isalnum():
            return character
        base_char = unicodedata.normalize("NFD", character)[0].lower()
        if group := next(
            (group for group in (_DIGITS, *_LETTER_GROUPS) if base_char in group), None
        ):
            return self.pick(group.upper() if character.isupper() else group)
        block = map(chr, range(ord(character) & ~0xFF, (ord(character) | 0xFF) + 1))
        return self.pick(
            [
                candidate
                for candidate in block
                if _script_and_case(candidate) == _script_and_case(character)
            ]
        )


def _script_and_case(character: str) -> tuple[str, str]:
    return unicodedata.name(character, "").partition(" ")[0], unicodedata.category(
        character
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the card number's check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _pick_surrogate_given_name(key: bytes, name: str) -> str:
    """Map a name through a keyed cyclic permutation of names of the same script and gender, avoiding collisions."""
    cycle = sorted(
        NAME_GROUP_BY_NAME[name],
        key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256"),
    )
    return cycle[cycle.index(name) - 1]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate for ``value``. Increment ``attempt`` to draw another candidate."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
    match kind:
        case "given_name":
            return _pick_surrogate_given_name(key, value)
        case "name":
            stem = _GENDERED_SUFFIX.sub("", value)
            return rng.like(stem + stem[-2:] * extra_length) + value[len(stem) :]
        case "email":
            local_part, _, domain = value.rpartition("@")
            domain_prefix, _, tld = domain.rpartition(".")
            # Seed the domain separately so addresses with the same domain get the same surrogate domain.
            return f"{rng.like(local_part + '0' * extra_length)}@{_KeyedRandom(key, 'domain', domain).like(domain_prefix)}.{tld}"
        case "ipv4":
            ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
            octets = (
                rng.pick(range(256) if extra_length else ranges_by_width[len(octet)])
                for octet in value.split(".")
            )
            return ".".join(map(str, octets)) + rng.like(
                "0" * (extra_length - _FORMAT_PRESERVING_ATTEMPTS)
            )
        case "ipv6":
            groups = re.sub(
                r"\w+", lambda group: "0000" if extra_length else group[0], value
            )
            return str(
                ipaddress.IPv6Address(
                    re.sub(r"\w", lambda _: rng.pick(_HEX_DIGITS[1:]), groups)
                )
            )
        case "card":
            body = value[0] + rng.like(value[1:-1] + "0" * extra_length)
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            account = rng.like(value[4:] + "0" * extra_length)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "secret" if re.fullmatch("(?=.*[a-fA-F])(?:[0-9a-f]+|[0-9A-F]+)", value):
            alphabet = _HEX_DIGITS.upper() if value.isupper() else _HEX_DIGITS
            return "".join(rng.pick(alphabet) for _ in range(len(value) + extra_length))
        case _:
            return rng.like(value + "0" * extra_length)


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format the surrogate with the separators and case of the original mention."""
    if kind in GROUPED_KINDS:
        surrogate_chars = iter(surrogate)

        def replace(match: re.Match) -> str:
            replacement = next(surrogate_chars)
            return (
                chr(ord(match[0]) - int(match[0]) + int(replacement))
                if match[0].isdecimal()
                else replacement
            )

        return re.sub(r"\w", replace, original) + "".join(surrogate_chars)
    if kind != "secret" and original.isupper():
        return surrogate.upper()
    return surrogate.title() if kind in NAME_KINDS else surrogate
