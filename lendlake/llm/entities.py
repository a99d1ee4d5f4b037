"""Detection of personal data (PII) and secrets in text.

Each mention is normalized to the entity it refers to, so ``555-010-7713`` and ``(555) 010 7713``
are the same phone number, and ``Ms. LÓPEZ`` has the same surname as ``Carmen López``.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lendlake.llm.person_names import (
    WORDS_AFTER_PERSON,
    WORDS_BEFORE_PERSON,
    WORDS_BEFORE_NON_PERSON,
    CJK_SURNAMES,
    CJK_TITLES,
    COMMON_WORDS,
    GENDERS,
    NON_PERSON_SUFFIXES,
    NON_PERSON_WORDS,
    TITLES,
    normalize_surname,
    get_unicode_script,
)

SECRET_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|hf_|eyJ"
NATIONAL_ID_LETTERS = "trwagmyfpdxbnjzsqvhlcke"

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}

# Non-identifying parts of an address: French street types, particles, and German street suffixes.
FRENCH_STREETS = "[Rr]ue|avenue|boulevard|chemin|impasse|allée"
STREET_PARTICLES = "de|del|des|du|la|las|los"
STREET_ENDINGS = r"straße|strasse|str\.|gasse|allee"

# Match where a script written without spaces is adjacent to a Latin letter or a digit.
_UNSPACED_SCRIPTS = r"[\p{scx=Han}\p{scx=Hiragana}\p{scx=Katakana}\p{Hangul}\p{Thai}]"
_SCRIPT_BOUNDARY = regex.compile(
    rf"{_UNSPACED_SCRIPTS}(?:(?=[A-Za-z0-9+(])|(?<=[A-Za-z0-9].))"
)


class Mention(NamedTuple):
    """A character span from ``start`` to ``end``, with its entity type (``kind``) and normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


def significant(text: str) -> str:
    """Normalize an identifier to its lowercase alphanumeric characters."""
    return "".join(filter(str.isalnum, text)).lower()


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02d}"


def national_id_letter(number: str) -> str:
    """Return the check letter of a Spanish DNI, or of an NIE, which starts with x, y or z."""
    return NATIONAL_ID_LETTERS[int(number.translate(str.maketrans("xyz", "012"))) % 23]


def _parse_card(text: str) -> str | None:
    """Accept any 16-digit card number, even if mistyped; other lengths need a valid prefix and Luhn checksum."""
    digits = significant(text)
    return (
        digits
        if len(digits) == 16 or (digits[0] in "3456" and passes_luhn(digits))
        else None
    )


def _parse_iban(text: str) -> str | None:
    value = significant(text)
    return value if value[2:4] == iban_check_digits(value[:2], value[4:]) else None


def _parse_national_id(text: str) -> str | None:
    value = significant(text)
    return value if value[-1] == national_id_letter(value[:-1]) else None


def _parse_phone(text: str) -> str | None:
    digits = significant(text)
    return digits if 7 <= len(digits) <= 14 else None


def _parse_ipv6(text: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return (
        address.compressed
        if len(significant(text)) >= 5 and any(map(str.isdigit, text))
        else None
    )


def _parse_assigned_secret(text: str) -> str | None:
    """Accept a value containing a digit, or a long one without the underscores and dots of a variable name."""
    return (
        text
        if any(map(str.isdigit, text)) or (len(text) >= 20 and text.isalnum())
        else None
    )


def _parse_password(text: str) -> str | None:
    """Accept any value except a plain word, a string of symbols, or a variable or function name."""
    return (
        None
        if regex.fullmatch(
            r"\W*|[$<{%]*(?:\p{Lu}?[\p{Ll}_.-]*|[\p{Lu}_]+)(?:[>}%]*|[(\[].*)", text
        )
        else text
    )


@dataclass(frozen=True)
class Detector:
    """Entity detector. ``find`` runs only on texts matching ``gate``, a looser RE2 prefilter vectorized by Arrow."""

    gate: str
    find: Callable[[str], Iterable[Mention]]


def _make_regex_detector(
    kind: str,
    prefilter: str,
    pattern: str,
    parse_value: Callable[[str], str | None] = str,
) -> Detector:
    """Build a detector that reports each match of ``pattern``, from ``\\K`` onward, as a mention.

    ``parse_value`` returns the entity value, or None for a false positive. A script change is a word
    boundary, like a space, so the text is first searched with those boundaries replaced by newlines.
    """
    compiled = regex.compile(pattern, regex.VERBOSE)

    def find(text: str) -> Iterator[Mention]:
        for variant in _text_variants(text):
            for match in compiled.finditer(variant):
                if value := parse_value(match[0]):
                    yield Mention(*match.span(), kind, value)

    return Detector(prefilter, find)


@lru_cache(maxsize=1)
def _text_variants(text: str) -> tuple[str, ...]:
    segmented, n_boundaries = (
        (text, 0) if text.isascii() else _SCRIPT_BOUNDARY.subn("\n", text)
    )
    return (segmented, text) if n_boundaries else (text,)


_GIVEN_NAME_FORMS = [
    form
    for name in GENDERS
    if get_unicode_script(name[0]) != "CJK"
    for form in (name.title(), name.upper())
]
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,30}(?:-\p{Lu}\p{L}{1,30})?"
_PARTICLE = r"(?:(?:van|von|der|de|del|la|di|da)[ ]){0,2}"
_INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
)
_NAME_SEPARATOR = r"(?:[ \t\xa0]{1,3}|[ \t]?\r?\n[ \t]{0,8})"
_NON_NAME_GUARD = r"(?!(?:\L<titles>|(?i:\L<common>))\b)"
_NAME_CONTINUATION = (
    rf"(?:[ ](?:\p{{Lu}}\.[ ])?{_PARTICLE}{_NON_NAME_GUARD}(?P<word>{_NAME_WORD}))"
)
_FULL_NAME = regex.compile(
    rf"""(?=[\p{{Lu}}{"".join(sorted({title[0] for title in TITLES}))}])\b
         (?: (?:(?P<title>\L<titles>)\.?{_NAME_SEPARATOR}){{1,3}}{_PARTICLE}(?P<word>{_NAME_WORD})
           | (?<=(?P<introduction>(?i:\L<introductions>)){_NAME_SEPARATOR})(?!\L<titles>\b)(?P<word>{_NAME_WORD})
           | (?P<word>\L<given>){_NAME_SEPARATOR}(?:\p{{Lu}}\.[ ])?{_PARTICLE}{_NON_NAME_GUARD}(?P<word>{_NAME_WORD})
           | (?P<unannounced>)(?=\S{{1,64}}\p{{Ll}}[ ]{_PARTICLE}\p{{Lu}}){_NON_NAME_GUARD}(?P<word>{_NAME_WORD})\b
             (?![ ]\L<given>[ ]\p{{Lu}})
         ){_NAME_CONTINUATION}*\b""",
    regex.VERBOSE,
    titles=list(TITLES),
    introductions=_INTRODUCTIONS,
    given=_GIVEN_NAME_FORMS,
    common=COMMON_WORDS,
)
_CJK_NAME = regex.compile(
    rf"([{CJK_SURNAMES}])(\p{{Han}}{{0,2}}?)({'|'.join(CJK_TITLES)})"
)
_WORD_BEFORE = regex.compile(r"(?r)(\p{L}*)[:,]?\s?")
_WORD_AFTER = regex.compile(r",? ?(?:(?P<mailbox>[<(]\S{1,64}@)|(?P<word>['’]?\p{L}*))")
_SENTENCE_START = regex.compile(r"(?r)(?:^|[.!?\n])\W{0,4}")
_CAPITALISED = regex.compile(rf"\b{_NAME_WORD}\b")


def _find_names(text: str) -> Iterator[Mention]:
    """Find person names signalled by a title, a known given name, "my name is" or name-like capitalised words.

    Once a name is detected, each of its parts is matched throughout the text.
    """
    known_names: dict[str, tuple[str, str]] = {}
    for match in _FULL_NAME.finditer(text):
        words, titles = [
            word.lower() for word in match.captures("word")
        ], match.captures("title")
        if match["unannounced"] is not None and (
            len(words) < 2 or _name_score(match) < 1
        ):
            continue
        if len(set(words)) < 2 and not titles:
            if match["introduction"]:
                known_names.setdefault(
                    words[0], (_given_kind(GENDERS.get(words[0], "")), words[0])
                )
            continue
        inferred_gender = (
            max((TITLES[title] for title in titles), default="")
            or normalize_surname(words[-1])[1]
        )
        for index, word in enumerate(words):
            if index < len(words) - 1 and (index == 0 or word in GENDERS):
                known_names.setdefault(
                    word, (_given_kind(GENDERS.get(word, inferred_gender)), word)
                )
            else:
                surname = normalize_surname(word)[0]
                known_names.setdefault(surname, ("surname", surname))
    for match in _CAPITALISED.finditer(text) if known_names else ():
        word = match[0].lower()
        if entity := known_names.get(word) or known_names.get(
            normalize_surname(word)[0]
        ):
            yield Mention(*match.span(), *entity)


def _name_score(match: regex.Match) -> int:
    """Score how likely capitalised words are to be a person's name, based on their shape and adjacent words.

    Sentence-initial capitalisation is not evidence unless the words stand alone, as in a signature or a list.
    """
    text, words, (start, end) = match.string, match.captures("word"), match.span()
    prev_word = _WORD_BEFORE.match(text, 0, start)[1].lower()
    next_match = _WORD_AFTER.match(text, end)
    starts_sentence = bool(_SENTENCE_START.match(text, 0, start)) and text[
        end : end + 1
    ] not in ("", *",;\r\n")
    context_score = (
        (prev_word in WORDS_BEFORE_PERSON)
        + (next_match["word"] in WORDS_AFTER_PERSON)
        + 2 * bool(next_match["mailbox"])
    )
    n_ordinary_words = sum(_is_ordinary_word(word, text) for word in words)
    return (
        (len(words) <= 3 and not starts_sentence)
        + context_score
        - 2 * (prev_word in WORDS_BEFORE_NON_PERSON)
        - 2 * n_ordinary_words
    )


def _is_ordinary_word(word: str, text: str) -> bool:
    if (
        word.isupper()
        or word.lower() in NON_PERSON_WORDS
        or word.endswith(NON_PERSON_SUFFIXES)
    ):
        return True
    return word.lower().removesuffix("s") in _lower_case_words(text)


@lru_cache(maxsize=1)
def _lower_case_words(text: str) -> frozenset[str]:
    return frozenset(
        word.rstrip(".,;:").removesuffix("s")
        for word in set(text.split())
        if word.islower()
    )


def _find_cjk_names(text: str) -> Iterator[Mention]:
    for match in _CJK_NAME.finditer(text):
        yield Mention(*match.span(1), "surname", match[1])
        if match[2]:
            yield Mention(*match.span(2), _given_kind(CJK_TITLES[match[3]]), match[2])


def _given_kind(gender: str) -> str:
    return {"f": "female_name", "m": "male_name"}.get(gender, "given_name")


_SECRET_WORDS = "token|secret|passw(?:or)?d|pwd|(?:api|access|private|secret)[_-]?key"
_PHONE_KEYWORDS = "tel|tél|tlf|telephone|telefon|teléfono|téléphone|phone|mobile|móvil|handy|cell|fax|call|whatsapp|тел"
_NUMBERING_KEYWORDS = r"\b(?:section|chapter|clause|paragraph|figure|table|step|item|version|release|build|ver|v)\.?|§"
_STREET_WORDS = "Street|Avenue|Road|Boulevard|Lane|Drive|Terrace"
_SPANISH_STREETS = "[Cc]alle|[Aa]venida|[Pp]aseo|[Pp]laza"
_STREET_NAME = (
    rf"(?:(?:{STREET_PARTICLES})[ ]){{0,2}}{_NAME_WORD}(?:[ ]{_NAME_WORD}){{0,2}}"
)
_NAME_PREFIX_PREFILTER = rf"(?:{'|'.join([*TITLES, *_GIVEN_NAME_FORMS])}|(?i:{'|'.join(_INTRODUCTIONS)}))\.?[\s\xa0]"
_CAPITALISED_PREFILTER = r"\p{Lu}\p{Ll}+ (?:(?:van|von|der?|del|la|d[ia]) )*\p{Lu}"
_HOUSE_NUMBER = r"[0-9]{1,4}[a-z]?\b"
_IBAN_BY_COUNTRY = "|".join(
    rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# In priority order: a mention is dropped if it overlaps one from an earlier detector.
DETECTORS = (
    _make_regex_detector(
        "secret",
        "PRIVATE KEY-----",
        r"PRIVATE[ ]KEY-----\s*+\K[A-Za-z0-9+/=\s]{16,}+(?=-----END)",
    ),
    _make_regex_detector(
        "secret", "://[^ /@]*:[^ /@]*@", r"://[^\s/@:]{1,64}+:\K[^\s/@]{1,128}+(?=@)"
    ),
    _make_regex_detector(
        "email",
        "@",
        r"(?<![\w%+-])[\w%+-][\w.%+-]{0,127}+@(?:[^\W_][\w-]{0,62}+\.){1,8}\p{L}{2,24}(?![^\W_])",
        str.lower,
    ),
    _make_regex_detector(
        "secret",
        f"(?:{SECRET_PREFIXES})[A-Za-z0-9_-]{{16}}",
        rf"(?<![\w-])(?:{SECRET_PREFIXES})(?=[a-z_-]*+[A-Z0-9])[A-Za-z0-9_-]{{16,}}+(?:\.[A-Za-z0-9_-]{{10,}}+){{0,2}}",
    ),
    _make_regex_detector(
        "secret",
        "(?i)passw|pwd",
        r"""(?i)(?:passw(?:or)?d|passwort|pwd)(?:["']?[ \t]*+[:=]|[ ]ist?\b:?)[ \t]*+
            (?:(["'])\K(?:(?!\1).){4,128}+(?=\1)|\K[^\s"']\S{2,}(?<![.,;]))""",
        _parse_password,
    ),
    _make_regex_detector(
        "secret",
        f"(?i){_SECRET_WORDS}|bearer",
        rf"""(?i)(?:(?:{_SECRET_WORDS})["']?[ \t]*+[:=][ \t]*+|\bbearer[ ])
             (?:["']\K[^\s"']{{6,}}+(?=["'])|\K[\w+/=-]{{8,}}+)""",
        _parse_assigned_secret,
    ),
    _make_regex_detector(
        "iban", "[A-Z]{2}[0-9]{2}", rf"\b(?:{_IBAN_BY_COUNTRY})(?![0-9])", _parse_iban
    ),
    _make_regex_detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
        _parse_iban,
    ),
    _make_regex_detector(
        "card",
        "[0-9][0-9 -]{12}",
        r"""(?<![\w+]|[0-9][.,-])
            (?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))(?!\w|[.,-][0-9])""",
        _parse_card,
    ),
    _make_regex_detector(
        "ssn",
        "[0-9]{3}-[0-9]{2}-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w|-[0-9])",
        significant,
    ),
    _make_regex_detector(
        "national_id",
        "[0-9]{7}-?[A-Z]",
        r"\b(?:[0-9]|[XYZ]-?)[0-9]{7}-?[A-Z]\b",
        _parse_national_id,
    ),
    _make_regex_detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?=[0-9])(?<!\w|[0-9]\.|(?i:{_NUMBERING_KEYWORDS})[ ]?){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
    ),
    _make_regex_detector(
        "ipv6",
        ":[0-9a-fA-F]*:",
        r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:])",
        _parse_ipv6,
    ),
    _make_regex_detector(
        "phone",
        "[0-9][0-9 ().-]{7}",
        r"""(?<![\w+]|[0-9][.-])(?:
              (?:\+?1[ .-]?)?\K(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}
            | \+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})\K(?:\([0-9]{1,4}\)[ ]?)?[0-9](?:[ .-]?[0-9]){5,11}
            | 0[1-9](?:[ .][0-9]{2}){4}
            | 0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ ]?[0-9]{3,4}
            )(?!\w|[.-][0-9])""",
        _parse_phone,
    ),
    _make_regex_detector(
        "phone",
        "[0-9][0-9 ()./-]{6}",
        rf"""(?i)\b(?:{_PHONE_KEYWORDS})(?:[ ](?:me|us|at|on|number|no|is)\b){{0,3}}[.:\s]{{1,3}}
             (?![0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\b|[0-9]{{1,2}}[./][0-9]{{1,2}}[./][0-9]{{4}}\b)
             \K(?:\([0-9]{{1,5}}\)[ ]?)?[0-9](?:[ ./-]?[0-9]){{4,13}}(?!\w)""",
        _parse_phone,
    ),
    _make_regex_detector(
        "street",
        f" (?:{_STREET_WORDS})",
        rf"\b[0-9]{{1,5}}(?:[ ]{_NAME_WORD}){{1,3}}(?=[ ](?:{_STREET_WORDS})\b)",
        str.lower,
    ),
    _make_regex_detector(
        "street",
        rf"(?:{_SPANISH_STREETS}) |[0-9],? (?:{FRENCH_STREETS}) |(?i:{STREET_ENDINGS}) [0-9]",
        rf"""\b(?:(?:{_SPANISH_STREETS})[ ]\K{_STREET_NAME},?[ ]{_HOUSE_NUMBER}
               | {_HOUSE_NUMBER},?[ ](?:{FRENCH_STREETS})[ ]{_STREET_NAME}
               | \p{{Lu}}\p{{Ll}}{{2,30}}?(?:er[ ])?(?i:{STREET_ENDINGS})[ ]{_HOUSE_NUMBER})""",
        str.lower,
    ),
    Detector(f"{_NAME_PREFIX_PREFILTER}|{_CAPITALISED_PREFILTER}", _find_names),
    Detector("|".join(CJK_TITLES), _find_cjk_names),
)
_COMBINED_PREFILTER = "|".join(f"(?:{detector.gate})" for detector in DETECTORS)


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping mentions in each text, sorted by position."""
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _COMBINED_PREFILTER)
    )
    candidate_texts = texts.take(candidate_rows)
    prefilter_matches = np.transpose(
        [
            pc.match_substring_regex(candidate_texts, detector.gate)
            for detector in DETECTORS
        ]
    )
    for row, text, detector_mask in zip(
        candidate_rows.to_pylist(),
        candidate_texts.to_pylist(),
        prefilter_matches,
        strict=True,
    ):
        covered = bytearray(len(text))
        for detector_index in np.flatnonzero(detector_mask):
            for mention in DETECTORS[detector_index].find(text):
                if not any(covered[mention.start : mention.end]):
                    covered[mention.start : mention.end] = b"\1" * (
                        mention.end - mention.start
                    )
                    mentions[row].append(mention)
        mentions[row].sort()
    return mentions
