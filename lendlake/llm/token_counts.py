"""Count tokens for a byte-level BPE tokenizer using vectorized, rank-synchronous merging.

Each task splits a batch of texts into pre-tokens and stores the distinct ones as a ragged array of
symbols. Each step merges the lowest-ranked pair of every sequence at once. Sequences with no merges
left are counted and removed from the array. No token ids are kept, and no shuffle is needed.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lendlake.llm.bpe import POST_UNICODE_16_CHARACTERS
from lendlake.llm.ragged import to_binary_array, lengths_to_offsets, flatten_bytes
from lendlake.llm.tasks import (
    make_sliced_udf,
    iter_slices,
    sanitize_text,
    expand_struct,
)

# Contraction suffixes that the byte-level pre-tokenizer splits off a word.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Sentinel ranks for adjacent symbols with no merge rule: they may become mergeable after other merges, or never.
NOT_YET, NEVER = 2**31 - 2, 2**31 - 1

_SIGN, _LETTER, _DIGIT, _SPACE = range(4)
_CHUNK_BYTES = 2**20


def count_tokens(
    docs: DataFrame, tokenizer_path: str | PathLike, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, matching the tokenizers library with the given JSON file.

    No special tokens are added, and one that appears in the text counts as a single token. Both counts are
    0 for null or empty text, and invalid UTF-8 bytes count as U+FFFD. All rows are kept, including duplicates;
    empty input gives empty output, and existing columns with either name are replaced. Long texts are never
    truncated and need about 40 bytes of memory per input byte.
    """
    # The merge table's size depends only on the vocabulary: 4 MB for 50,000 merges.
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(
        MergeTable.from_file(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        n_tokens = np.concatenate(
            [
                broadcast_merges.value.count(chunk)
                for chunk in iter_slices(texts, _CHUNK_BYTES)
            ]
        )
        n_bytes = np.diff(flatten_bytes(texts)[1]).astype(np.int64)
        return pa.StructArray.from_arrays([n_bytes, n_tokens], ["n_bytes", "n_tokens"])

    count_udf = make_sliced_udf(
        docs.sparkSession, count_batch, "struct<n_bytes: long, n_tokens: long>"
    )
    return expand_struct(docs, count_udf(sanitize_text(text_column)))


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup table. Symbols 0 to 255 are bytes, and the merge of rank r produces symbol 256 + r.

    ``pairs`` is the sorted array of all adjacent symbol pairs that a merge can ever span; ``ranks`` has their ranks.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    special_tokens: tuple[bytes, ...] = ()

    @classmethod
    def from_file(cls, path: str | PathLike) -> MergeTable:
        """Load a tokenizers JSON file, raising ``ValueError`` unless it is a plain byte-level BPE."""
        tokenizer = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(tokenizer)
        symbols = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        merges = []
        for merge in tokenizer["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Without this check a merge could create a lower-ranked pair, so its occurrences could not be merged at once.
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token of two earlier ones"
                )
            merges.append((symbols[left], symbols[right]))
            symbols[left + right] = len(symbols)
        special_tokens = sorted(
            (token["content"].encode() for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            *_build_pair_ranks(np.array(merges, np.int64).reshape(-1, 2)),
            tuple(special_tokens),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, merging each distinct pre-token only once."""
        data, offsets = flatten_bytes(texts)
        special_spans = self._special_spans(data, offsets)
        is_boundary = find_pre_token_boundaries(
            data, np.concatenate([offsets, special_spans.ravel()])
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        counts = self.surviving_symbols(*flatten_bytes(dict_encoded.dictionary))[
            dict_encoded.indices.to_numpy()
        ]
        counts[np.searchsorted(boundaries, special_spans[:, 0])] = 1
        return np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])

    def surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each pre-token after all merges. Pre-tokens must be non-empty.

        ``ranks`` holds the rank of each symbol paired with the next, and ``NEVER`` ends a sequence. This splits a
        pre-token wherever no merge can cross, so even a million-byte pre-token takes few more steps than a word.
        """
        counts = np.zeros(len(offsets) - 1, np.int64)
        symbols = data.astype(np.int32)
        pre_token_indices = np.repeat(
            np.arange(len(counts), dtype=np.int32), np.diff(offsets)
        )
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = NEVER
        while len(symbols):
            ends = np.flatnonzero(ranks == NEVER) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            is_finished = min_ranks >= NOT_YET
            np.add.at(
                counts, pre_token_indices[ends[is_finished] - 1], lengths[is_finished]
            )

            keep = np.repeat(~is_finished, lengths)
            is_merge = _drop_overlapping_pairs(
                keep & (ranks == np.repeat(min_ranks, lengths))
            )
            indices = np.flatnonzero(is_merge)
            symbols[indices], ranks[indices], keep[indices + 1] = (
                256 + ranks[indices],
                ranks[indices + 1],
                False,
            )
            symbols = symbols[keep]
            ranks = ranks[keep]
            pre_token_indices = pre_token_indices[keep]
            is_new = is_merge[keep]
            stale_indices = np.flatnonzero(
                (is_new | np.roll(is_new, -1)) & (ranks != NEVER)
            )
            ranks[stale_indices] = self._rank_of(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return counts

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(left), np.int32)
        for start in range(0, len(left), _CHUNK_BYTES):
            chunk = slice(start, start + _CHUNK_BYTES)
            dict_encoded = pa.array(
                _pack_pair(left[chunk], right[chunk])
            ).dictionary_encode()
            distinct_pairs = dict_encoded.dictionary.to_numpy()
            indices = np.searchsorted(self.pairs, distinct_pairs)
            ranks[chunk] = np.where(
                self.pairs[indices] == distinct_pairs, self.ranks[indices], NEVER
            )[dict_encoded.indices.to_numpy()]
        return ranks

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (start, end) spans of special tokens within each text, preferring the longest match."""
        pattern = re.compile(b"|".join(map(re.escape, self.special_tokens)))
        spans = []
        if self.special_tokens and pattern.search(data):
            spans = [
                match.span()
                for text_span in zip(offsets, offsets[1:])
                for match in pattern.finditer(data, *text_span)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)


def find_pre_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token boundaries over byte offsets 0 to ``len(data)``. Texts end at ``text_offsets``.

    A pre-token is a contraction or a run of letters, digits, whitespace or other characters. If more text follows
    a whitespace run, its last character is split off and, if it is a space, attached to the next run.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_lead_byte = np.append((data & 0xC0) != 0x80, True)
    char_classes = _classify_characters(data)
    first_byte = data[is_lead_byte[:-1]]
    is_text_boundary = is_boundary[is_lead_byte]
    is_space = char_classes == _SPACE
    split_before = is_text_boundary.copy()
    split_before[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        first_byte[:-1] != ord(" ")
    )
    split_before[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    apostrophes = np.flatnonzero((first_byte == ord("'")) & split_before[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(contraction)):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[first_byte[starts + offset] == contraction[offset]]
        split_before[starts + 1], split_before[starts + len(contraction)] = False, True
    is_boundary[is_lead_byte] = split_before
    return is_boundary


def _classify_characters(data: np.ndarray) -> np.ndarray:
    return _build_code_point_classes()[
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    ]


@cache
def _build_code_point_classes() -> np.ndarray:
    """Return each code point's character class in Unicode 16, the version the tokenizers library uses."""
    char_classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    all_chars = str(
        np.arange(len(char_classes), dtype="<u4"), "utf-32-le", "surrogatepass"
    )
    unicode_16_chars = POST_UNICODE_16_CHARACTERS.sub("?", all_chars)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, unicode_16_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _drop_overlapping_pairs(is_candidate: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping candidates such as ``aaaa``."""
    overlaps_previous = is_candidate & np.roll(is_candidate, 1)
    if not overlaps_previous.any():
        return is_candidate
    index_in_run = np.arange(len(is_candidate), dtype=np.int32)
    index_in_run -= np.maximum.accumulate(np.where(overlaps_previous, 0, index_in_run))
    return is_candidate & (index_in_run & 1 == 0)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_pair_ranks(merges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted pairs and ranks for the merges, adding their other (left suffix, right prefix) pairs as ``NOT_YET``."""
    pairs, left_expanded = [], merges
    while len(left_expanded):
        right_expanded = left_expanded
        while len(right_expanded):
            pairs.append(_pack_pair(*right_expanded.T))
            right_expanded = right_expanded[right_expanded[:, 1] >= 256]
            right_expanded[:, 1] = merges[right_expanded[:, 1] - 256, 0]
        left_expanded = left_expanded[left_expanded[:, 0] >= 256]
        left_expanded[:, 0] = merges[left_expanded[:, 0] - 256, 1]
    # Append a sentinel larger than any pair so that searchsorted always returns a valid index.
    pairs, first_seen = np.unique(
        np.concatenate([*pairs, [2**63 - 1]]), return_index=True
    )
    return pairs, np.where(first_seen < len(merges), first_seen, NOT_YET).astype(
        np.int32
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its tokenizer file character: itself if visible, else the next code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    unsupported = {
        "another model than BPE": model.get("type") != "BPE",
        "another pre-tokenizer than ByteLevel": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", 1),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "a normalizer": tokenizer.get("normalizer"),
        "bytes without a token": not all(
            char in model["vocab"] for char in _bytes_to_unicode()
        ),
        "added tokens that depend on their neighbours": any(
            token.get(option)
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        **{option: model.get(option) for option in options},
    }
    if violations := [
        feature for feature, is_present in unsupported.items() if is_present
    ]:
        raise ValueError(
            f"only a plain byte-level BPE can be counted; this tokenizer has {', '.join(violations)}"
        )
