"""Byte-level BPE encoding and decoding from a rank file, using a two-tier lookup.

Most pre-tokens are already in the vocabulary and are resolved directly by a minimal perfect hash. The rest
are merged from single bytes: the parts form a linked list, and a min-heap yields the lowest-ranked
adjacent pair, so even a million-byte pre-token is encoded in O(n log n). Neither encoding nor decoding
requires a shuffle.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from lendlake.llm.perfect_hash import PerfectHashMap
from lendlake.llm.ragged import (
    TOKEN_ID_DTYPE,
    CachedWordEncoder,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    pack_token_ids,
)
from lendlake.llm.tasks import make_sliced_udf, sanitize_text, expand_struct

# The pattern the rank files were trained with: contractions, letters, digits, other symbols, and whitespace.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken does not recognise them and splits them as symbols.
POST_UNICODE_16_CHARACTERS = regex.compile(
    r"[\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)
_MAY_START_WHITE_SPACE = np.isin(
    np.arange(256), [*b" \t\n\v\f\r", 0xC2, 0xE1, 0xE2, 0xE3]
)
_LONG_PIECE = 256
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def encode_texts(
    docs: DataFrame, ranks_path: str | PathLike, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each full text, without special tokens.

    ``ranks_path`` is a local file with a base64 token and its rank on each line. Null or empty text
    yields no ids. All rows are preserved, including duplicates; empty input gives empty output, and an existing
    ``token_ids`` column is replaced. A very long pre-token uses about 70 bytes of memory per input byte.
    """
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)
    encode_udf = make_sliced_udf(
        docs.sparkSession,
        lambda texts: _get_cached_codec(ranks.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode_tokens(
    df: DataFrame, ranks_path: str | PathLike, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes for each list of token ids, which may end mid-character.

    A null or empty list yields no bytes, and a null or unknown id decodes to U+FFFD. All rows are preserved;
    empty input gives empty output, and an existing ``decoded`` column is replaced.
    """
    ranks = _broadcast_ranks(df.sparkSession, ranks_path)
    decode_udf = make_sliced_udf(
        df.sparkSession,
        lambda id_lists: _get_cached_codec(ranks.value).decode(id_lists),
        "binary",
    )
    return df.withColumn("decoded", decode_udf(token_ids_col))


def round_trip_texts(
    docs: DataFrame, ranks_path: str | PathLike, text_col: str = "text"
) -> DataFrame:
    """Add each text's ``packed_ids``, as little-endian 32-bit integers, and the bytes ``decoded`` from them.

    Combines :func:`encode_texts` and :func:`decode_tokens` in one Python worker per task instead of two,
    with the same edge-case handling.
    """
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        codec = _get_cached_codec(ranks.value)
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [pack_token_ids(token_ids), codec.decode(token_ids)],
            ["packed_ids", "decoded"],
        )

    round_trip_udf = make_sliced_udf(
        docs.sparkSession,
        encode_and_decode,
        "struct<packed_ids: binary, decoded: binary>",
    )
    return expand_struct(docs, round_trip_udf(sanitize_text(text_col)))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-rank mapping."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE encoder and decoder for the texts within a task."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown_id = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, _UNKNOWN_TOKEN)
                for rank in range(self._unknown_id + 1)
            ]
        )
        self._whole_tokens = PerfectHashMap(ranks)
        self._ranks = ranks
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        A pre-token always starts at a space followed by non-whitespace, and at an ASCII non-letter that
        follows an ASCII letter. Texts are split at these boundaries, and each distinct word is encoded once.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAY_START_WHITE_SPACE[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._memo.token_ids(
            to_binary_array(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, list_offsets = flatten_lists(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < self._unknown_id)
        data, byte_offsets = flatten_bytes(
            self._tokens.take(np.where(is_known, ids, self._unknown_id))
        )
        return to_binary_array(data, byte_offsets[list_offsets])

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        ids, offsets = [], [0]
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            for piece in map(str.encode, pre_tokenize(word)):
                rank = self._whole_tokens.get(piece)
                ids += merge_bytes(piece, self._ranks) if rank is None else [rank]
            offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, TOKEN_ID_DTYPE), np.array(offsets) * TOKEN_ID_DTYPE.itemsize
        )


def pre_tokenize(text: str) -> list[str]:
    """Split ``text`` into pre-tokens to be encoded separately, using Unicode 16 character classes."""
    if text.isascii() or not POST_UNICODE_16_CHARACTERS.search(text):
        return PRE_TOKEN.findall(text)
    return [
        text[match.start() : match.end()]
        for match in PRE_TOKEN.finditer(POST_UNICODE_16_CHARACTERS.sub("?", text))
    ]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Parts are indexed by start offset, and a part merged into its predecessor has no successor. Each heap entry
    packs a pair's rank, start and end into one integer. It goes stale when a neighbour merges, and is skipped
    if it no longer spans exactly two parts. Links use lists for speed, or arrays to save memory on long pieces.
    """
    size = len(piece)
    base = len(piece) + 1
    get_rank = ranks.get
    make_links = list if size < _LONG_PIECE else partial(array, "i")
    next_start = make_links(range(1, size + 2))
    prev_start = make_links(range(-1, size))
    heap = [
        (rank * base + pos) * base + pos + 2
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        start, end = entry // base % base, entry % base
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end], left_start = (
            end,
            0,
            start,
            prev_start[start],
        )
        if start and (rank := get_rank(piece[left_start:end])) is not None:
            heappush(heap, (rank * base + left_start) * base + end)
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank * base + start) * base + next_start[end])
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_start[:size]) if end
    ]


def _broadcast_ranks(spark: SparkSession, ranks_path: str | PathLike) -> Broadcast:
    return spark.sparkContext.broadcast(Path(ranks_path).read_bytes())


@lru_cache(maxsize=1)
def _get_cached_codec(rank_file: bytes) -> BytePairCodec:
    """Return this Python worker's cached codec, so its perfect hash and word cache are reused across tasks."""
    return BytePairCodec(parse_ranks(rank_file))
