from __future__ import annotations

import hashlib
import struct
import sys
import tracemalloc
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from lendlake.llm.bpe import (
    BytePairCodec,
    decode_tokens,
    encode_texts,
    merge_bytes,
    parse_ranks,
    pre_tokenize,
)
from lendlake.llm.perfect_hash import PerfectHashMap
from lendlake.llm.queries import (
    BYTE_RANKS,
    byte_pair_round_trip,
    resolve_tokenizer_path,
)
from lendlake.llm.ragged import CachedWordEncoder, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import get_query_plan, collect_sorted_rows, get_sample_data_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def ranks() -> dict[bytes, int]:
    return parse_ranks(resolve_tokenizer_path(BYTE_RANKS).read_bytes())


@cache
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def codec() -> BytePairCodec:
    return BytePairCodec(ranks())


def test_perfect_hash_is_minimal_and_returns_none_for_unknown_keys():
    table = PerfectHashMap(ranks())
    assert sorted(table.keys) == sorted(ranks())
    assert all(table.get(token) == rank for token, rank in ranks().items())
    assert all(table.get(token + b"\xff\xfe") is None for token in ranks())


def test_equal_ranks_merge_leftmost_first():
    assert merge_bytes(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]
    assert merge_bytes(b"abc", {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4}) == [
        0,
        3,
    ]


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.text(" \n\t'sStdlre.,1é語  \u0085\x1ć—«@[`{"),
        min_size=1,
        max_size=6,
    )
)
def test_mixed_whitespace_and_punctuation_matches_tiktoken_and_round_trips(texts):
    ids = codec().encode(pa.array(texts))
    assert ids.to_pylist() == [library().encode_ordinary(text) for text in texts]
    assert codec().decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("character_class, member", [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_character_classes_match_tiktoken_for_every_code_point(character_class, member):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # tiktoken drops text that does not match the pattern, so a round trip filters to the character class.
    class_encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=ranks(), special_tokens={}
    )
    expected = set(
        class_encoding.decode(class_encoding.encode_ordinary("".join(characters)))
    )
    assert {
        character
        for character in characters
        if len(pre_tokenize(member + character)) == 1
    } == expected


def test_letters_newer_than_tiktoken_unicode_version_encode_as_symbols():
    texts = ["\U000323b0's", "a\u088f'll 1\U00011de0'd", " \ua7ce, \U0003d000語。"]
    assert codec().encode(pa.array(texts)).to_pylist() == [
        library().encode_ordinary(text) for text in texts
    ]


def test_round_trip_digests_for_edge_case_long_and_duplicate_texts(spark, tmp_path):
    sample = pq.read_table(f"{get_sample_data_path('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *sample,
        generate_text(1, 2000, "bb") * 250,
        "z" * 100_000,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library().encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result = byte_pair_round_trip(
        spark, write_corpus(tmp_path, documents=make_document_table(texts))
    )
    assert "Exchange" not in get_query_plan(result)
    assert collect_sorted_rows(result) == expected


def test_encodes_ten_megabytes_without_whitespace():
    text = (
        "".join(
            f"{generate_text(seed, 15_000, 'bb')},".replace(" ", "")
            for seed in range(3)
        )
        * 28
    )
    assert len(text) > 10_000_000
    assert codec().encode(
        pa.array([text])
    ).values.to_numpy().tolist() == library().encode_ordinary(text)


def test_long_pre_token_has_bounded_peak_memory_per_byte():
    pre_token = generate_text(1, 12_000, "bb").replace(" ", "").encode()
    vocabulary = ranks()
    tracemalloc.start()
    merge_bytes(pre_token, vocabulary)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 70 * len(pre_token)


def test_handles_column_name_collisions_invalid_utf8_and_empty_input(spark):
    path = resolve_tokenizer_path(BYTE_RANKS)
    docs = spark.sql(
        "SELECT CAST(X'61FF62' AS string) AS text, 'old' AS token_ids, 'old' AS decoded"
    )
    assert collect_sorted_rows(
        decode_tokens(encode_texts(docs, path), path), "decoded"
    ) == [("a�b".encode(),)]
    assert (
        encode_texts(make_documents_df(spark, []), path)
        .filter(F.size("token_ids") >= 0)
        .count()
        == 0
    )


def test_decode_handles_null_and_unknown_token_ids(spark):
    rows = [(0, None), (1, []), (2, [ranks()[b"a"], None, -1, 10**6])]
    result = decode_tokens(
        spark.createDataFrame(rows, "n int, token_ids array<int>"),
        resolve_tokenizer_path(BYTE_RANKS),
    )
    assert collect_sorted_rows(result, "n", "decoded") == [
        (0, b""),
        (1, b""),
        (2, "a���".encode()),
    ]


@pytest.mark.parametrize("max_bytes", [100, 600, 100_000])
def test_cache_eviction_does_not_change_results(max_bytes):
    encoder = CachedWordEncoder(
        lambda words: pa.array(
            [struct.pack("<i", int(word)) for word in words.to_pylist()]
        ),
        max_bytes,
    )
    for start in (0, 20, 10, 0):
        numbers = list(range(start, start + 30)) * 2
        assert encoder.token_ids(
            *split_words(pa.array([" ".join(map(str, numbers)), ""]))
        ).to_pylist() == [numbers, []]
