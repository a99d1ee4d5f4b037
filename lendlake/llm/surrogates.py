"""Generate keyed surrogates that preserve entity type, script, gender and format but reveal no more without the key.

A surrogate is a pure function of the key, the entity and an attempt number, so every task derives the
same one. The attempt number is incremented on collision. In case a format has too few values for all
its entities, the surrogate grows by one character or name every few attempts.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Iterable, Mapping, Sequence

from lendlake.llm.entities import (
    FRENCH_STREETS,
    SECRET_PREFIXES,
    STREET_ENDINGS,
    STREET_PARTICLES,
    Mention,
    iban_check_digits,
    national_id_letter,
    passes_luhn,
)
from lendlake.llm.person_names import (
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    SURNAME_SUFFIXES,
    SURNAME_STEMS,
    normalize_surname,
    feminize_surname,
    get_unicode_script,
)

ATTEMPTS_PER_LENGTH = 4

_GIVEN_NAME_GENDERS = {"female_name": "f", "male_name": "m", "given_name": "fm"}
NAME_KINDS = ("surname", *_GIVEN_NAME_GENDERS)
_FORMAT_PRESERVING_KINDS = frozenset({"card", "iban", "national_id", "phone", "ssn"})
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}

# Replacement letters for each script. Scripts with two sets replace vowels with vowels.
_LETTERS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуя", "бвгдзклмнпрстфх"),
    "GREEK": ("αεηιου", "βγδζθκλμνπρτφχ"),
    "ARABIC": ("ابتجحدرسعفقكلمنهوي",),
    "HEBREW": ("אבגדהוזחטילמנסעפקרשת",),
    "DEVANAGARI": ("कखगचजतदनपबमयरलवसह",),
    "HIRAGANA": ("あいうえおかきくけこさしすたなはまやら",),
    "KATAKANA": ("アイウエオカキクケコサシスタナハマヤラ",),
    "HANGUL": ("가나다라마바사아자하민서준영수진",),
    "CJK": ("".join(GIVEN_NAMES["CJK", "f"] + GIVEN_NAMES["CJK", "m"]),),
}


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded with an HMAC of its inputs."""

    def __init__(self, key: bytes, *seed_parts: object) -> None:
        self._state = hmac.digest(
            key, "\0".join(map(str, seed_parts)).encode(), "sha256"
        )
        self._drawn = 0

    def pick[T](self, options: Sequence[T]) -> T:
        self._drawn += 1
        block = hashlib.blake2b(
            self._drawn.to_bytes(8), key=self._state, digest_size=8
        ).digest()
        return options[int.from_bytes(block) % len(options)]

    def like(self, text: str) -> str:
        """Replace digits with random digits, and letters with random letters of the same script and case."""
        return "".join(map(self._like_character, text))

    def hex_like(self, text: str) -> str:
        digits = "0123456789ABCDEF" if text.isupper() else "0123456789abcdef"
        return "".join(self.pick(digits) if char.isalnum() else char for char in text)

    def _like_character(self, char: str) -> str:
        if char.isdecimal():
            return chr(ord(char) - int(char) + self.pick(range(10)))
        if not char.isalpha():
            return char
        letter_sets = _LETTERS.get(get_unicode_script(char), _LETTERS["LATIN"])
        letter = self.pick(
            letter_sets[0]
            if unicodedata.normalize("NFD", char.lower())[0] in letter_sets[0]
            else letter_sets[-1]
        )
        return letter.upper() if char.isupper() else letter


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate for an entity, in the same normalized form as ``value``."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    padding = "0" * extra_length
    match kind:
        case "female_name" | "male_name" | "given_name":
            return _generate_given_name(
                rng, value, _GIVEN_NAME_GENDERS[kind], extra_length
            )
        case "surname":
            return _generate_surname(rng, value, extra_length)
        case "street":
            return " ".join(
                _generate_street_word(rng, word, padding) for word in value.split()
            )
        case "email":
            mailbox, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            return f"{rng.like(mailbox + padding)}@{_KeyedRandom(key, 'domain', domain).like(host)}.{tld}"
        case "card":
            body = value[0] + rng.like(value[1:-1] + padding)
            return body + rng.pick(
                [
                    digit
                    for digit in string.digits
                    if passes_luhn(body + digit) == passes_luhn(value)
                ]
            )
        case "iban":
            account = rng.like(value[4:] + padding)
            return value[:2] + iban_check_digits(value[:2], account) + account
        case "national_id":
            number = rng.pick(
                "xyz" if value[0].isalpha() else string.digits
            ) + rng.like(value[1:-1] + padding)
            return number + national_id_letter(number)
        case "phone":
            return rng.pick("0" if value[0] == "0" else "23456789") + rng.like(
                value[1:] + padding
            )
        case "ipv4":
            octets = [
                rng.pick(range(256) if extra_length else _OCTETS[len(octet)])
                for octet in value.split(".")
            ]
            return ".".join(map(str, octets)) + rng.like(padding[1:])
        case "ipv6":
            return rng.hex_like(value + padding)
        case "secret":
            prefix = re.match(f"{SECRET_PREFIXES}|", value)[0]
            body = value.removeprefix(prefix) + padding
            is_hex = (
                re.fullmatch("[0-9a-f-]{16,}|[0-9A-F-]{16,}", body)
                and not body.isdigit()
            )
            return prefix + (rng.hex_like(body) if is_hex else rng.like(body))
    return rng.like(value + padding)


def replace_mentions(
    text: str,
    mentions: Iterable[Mention],
    key: bytes,
    overrides: Mapping[tuple[str, str], str],
) -> str:
    """Replace each mention in ``text``. ``overrides`` holds surrogates for entities whose first attempt collided."""
    parts, position = [], 0
    for start, end, kind, value in mentions:
        surrogate = overrides.get((kind, value)) or generate_surrogate(key, kind, value)
        parts += [
            text[position:start],
            _match_original_format(surrogate, kind, text[start:end]),
        ]
        position = end
    return "".join([*parts, text[position:]])


def _match_original_format(surrogate: str, kind: str, original: str) -> str:
    """Apply the original mention's separators, capitalization and gender suffix to a surrogate."""
    if kind in _FORMAT_PRESERVING_KINDS:
        surrogate_chars = iter(surrogate.upper())
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if kind == "surname" and normalize_surname(original.lower())[1] == "f":
        surrogate = feminize_surname(surrogate)
    if original.isupper():
        return surrogate.upper()
    if kind == "street":
        word_pairs = zip(original.split(), surrogate.split(), strict=True)
        return " ".join(
            new.title() if old[0].isupper() else new for old, new in word_pairs
        )
    if kind in NAME_KINDS:
        return surrogate.title()
    upper_indices = {index for index, char in enumerate(original) if char.isupper()}
    return "".join(
        char.upper() if index in upper_indices else char
        for index, char in enumerate(surrogate)
    )


def _generate_street_word(rng: _KeyedRandom, word: str, padding: str) -> str:
    if word[0].isdigit():
        return rng.pick("123456789") + rng.like(padding + word[1:])
    if re.fullmatch(f"{FRENCH_STREETS}|{STREET_PARTICLES}|{STREET_ENDINGS}", word):
        return word
    name, suffix = re.fullmatch(f"(.+?)({STREET_ENDINGS}|,|)", word).groups()
    return _generate_surname(rng, name, 0) + suffix


def _generate_given_name(
    rng: _KeyedRandom, value: str, genders: str, extra_length: int
) -> str:
    script = get_unicode_script(value[0])
    if not (names := GIVEN_NAMES.get((script, rng.pick(genders)))):
        return rng.like(value + value[0] * extra_length)
    separator, n_parts = (
        ("", len(value)) if script == "CJK" else ("-", value.count("-") + 1)
    )
    return separator.join(rng.pick(names) for _ in range(n_parts + extra_length))


def _generate_surname(rng: _KeyedRandom, value: str, extra_length: int) -> str:
    script = get_unicode_script(value[0])
    if script not in SURNAME_STEMS:
        return rng.like(value + value[0] * extra_length)
    parts = []
    for part in value.split("-"):
        male_suffixes = [
            suffix for suffix, _ in GENDERED_SUFFIXES if part.endswith(suffix)
        ]
        stems = [
            rng.pick(SURNAME_STEMS[script])
            for _ in range(1 + (len(part) > 5) + extra_length)
        ]
        parts.append(
            "".join(stems) + rng.pick(male_suffixes or SURNAME_SUFFIXES[script])
        )
    return "-".join(parts)
