"""Licence detection using prioritised regex rules and a keyword prefilter.

All words in a batch of documents are checked against the keyword set in one vectorised lookup. Each document
is then scanned only with the rules whose keywords it contains, so most documents skip regex matching entirely.
Detections contained in a longer one are dropped, and remaining overlaps resolve in favour of the earlier rule.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendlake.llm.license_rules import RULES, Rule
from lendlake.llm.ragged import to_binary_array, flatten_bytes, split_words
from lendlake.llm.tasks import make_sliced_udf, sanitize_text, expand_struct

# Every occurrence of these phrases is reported, regardless of which rules match the surrounding text.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASE_CONFIDENCE = 0.5

_DETECTIONS_SCHEMA = "array<struct<first_word: long, end_word: long, label: string, kind: string, confidence: double>>"
_SCAN_SCHEMA = f"struct<n_words: long, phrases: {_DETECTIONS_SCHEMA}, detections: {_DETECTIONS_SCHEMA}>"
_DETECTION_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "label": pa.string(),
        "kind": pa.string(),
        "confidence": pa.float64(),
    }
)
_FOLDED_BYTES = np.array(
    [
        byte if byte >= 0x80 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
        for byte in range(256)
    ],
    np.uint8,
)


class Detection(NamedTuple):
    """A match spanning word indices ``first_word`` (inclusive) to ``end_word`` (exclusive)."""

    first_word: int
    end_word: int
    label: str
    kind: str
    confidence: float


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Add ``n_words``, all matches of the base ``phrases``, and the resolved ``detections``, in text order.

    Words are runs of ASCII letters, digits and any non-ASCII characters, indexed from 0 across the whole
    ``text``. Earlier ``rules`` take priority, including on identical spans. Null or empty text yields zero
    words and two empty arrays. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing columns with these three names are overwritten. Long texts are not truncated.
    """
    scanner_args = tuple(rules), tuple(phrases.items())
    scan_udf = make_sliced_udf(
        docs.sparkSession,
        lambda texts: _get_scanner(*scanner_args).scan(texts),
        _SCAN_SCHEMA,
    )
    return expand_struct(docs, scan_udf(sanitize_text()))


def resolve_overlaps(ranked_detections: Sequence[Detection]) -> list[Detection]:
    """Drop nested detections, resolve overlaps by priority (input order), and return the rest in text order."""
    outermost, max_end = set(), 0
    for detection in sorted(
        ranked_detections, key=lambda match: (match.first_word, -match.end_word)
    ):
        if detection.end_word > max_end:
            outermost.add(detection)
            max_end = detection.end_word
    resolved, covered_words = [], set()
    for detection in filter(outermost.__contains__, ranked_detections):
        span = range(detection.first_word, detection.end_word)
        if covered_words.isdisjoint(span):
            resolved.append(detection)
            covered_words.update(span)
    return sorted(resolved)


class LicenseScanner:
    """Matches text against compiled rules and phrases, indexed by keyword."""

    def __init__(
        self, rules: Sequence[Rule], phrases: Iterable[tuple[str, str]]
    ) -> None:
        self._rules = [
            *rules,
            *(
                Rule(label, phrase, "phrase", PHRASE_CONFIDENCE)
                for phrase, label in phrases
            ),
        ]
        self._patterns = []
        keyword_index = defaultdict(set)
        for rule_id, rule in enumerate(self._rules):
            if rule_id < len(rules):
                pattern = f"({rule.pattern})"
                keywords = rule.keywords
            else:
                pattern = f"(?<![^ ])(?=({re.escape(rule.signature)})(?![^ ]))"
                keywords = rule.signature.split()[:1]
            if not keywords:
                raise ValueError(
                    f"the signature {rule.signature!r} has no keyword in capitals"
                )
            self._patterns.append(re.compile(pattern))
            for keyword in keywords:
                keyword_index[keyword].add(rule_id)
        self._keywords = pa.array(list(keyword_index), pa.string())
        self._gated = list(keyword_index.values())

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of the :func:`scan_licenses` output fields for each text."""
        data, byte_offsets = flatten_bytes(texts)
        words, offsets = split_words(
            to_binary_array(_FOLDED_BYTES[data], byte_offsets).view(pa.string())
        )
        keyword_ids = pc.index_in(words, value_set=self._keywords)
        keyword_hits = keyword_ids.drop_null().to_pylist()
        hit_offsets = np.searchsorted(
            pc.indices_nonzero(keyword_ids.is_valid()).to_numpy(), offsets
        ).tolist()
        phrases, detections = [], []
        for row, (start, end) in enumerate(pairwise(hit_offsets)):
            rule_ids = set().union(
                *(
                    self._gated[keyword_id]
                    for keyword_id in set(keyword_hits[start:end])
                )
            )
            matches = (
                list(
                    self._matches(
                        words[offsets[row] : offsets[row + 1]], sorted(rule_ids)
                    )
                )
                if rule_ids
                else []
            )
            phrases.append(sorted(match for match in matches if match.kind == "phrase"))
            resolved = resolve_overlaps(
                [match for match in matches if match.kind != "phrase"]
            )
            detections.append([match for match in resolved if match.kind != "denial"])
        arrays = (
            pa.array(values, pa.list_(_DETECTION_TYPE))
            for values in (phrases, detections)
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), *arrays], ["n_words", "phrases", "detections"]
        )

    def _matches(self, words: pa.Array, rule_ids: Iterable[int]) -> Iterator[Detection]:
        text = " ".join(words.to_numpy(zero_copy_only=False))
        for rule_id in rule_ids:
            rule = self._rules[rule_id]
            word_idx = 0
            char_offset = 0
            for match in self._patterns[rule_id].finditer(text):
                word_idx = word_idx + text.count(" ", char_offset, match.start())
                char_offset = match.start()
                yield Detection(
                    word_idx,
                    word_idx + match[1].count(" ") + 1,
                    rule.label,
                    rule.kind,
                    rule.confidence,
                )


@lru_cache(maxsize=1)
def _get_scanner(
    rules: tuple[Rule, ...], phrases: tuple[tuple[str, str], ...]
) -> LicenseScanner:
    return LicenseScanner(rules, phrases)
