from __future__ import annotations

import json
import random
import sys
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    document_token_counts,
    resolve_tokenizer_path,
)
from lendlake.llm.token_counts import MergeTable, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import get_query_plan, collect_sorted_rows, get_sample_data_path

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_TOKENIZER)
TABLE = MergeTable.from_file(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
FRAGMENTS = [
    *"'' \n\tstrevmld1!aé語  \x1c\x85",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def get_reference_token_counts(texts: list[str | None]) -> list[int]:
    return list(
        map(
            len,
            LIBRARY.encode_batch_fast(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


def assert_counts_match_reference(texts: list[str]) -> None:
    assert TABLE.count(
        pa.array(texts, pa.string())
    ).tolist() == get_reference_token_counts(texts)


def test_sample_corpus_counts_match_reference_without_shuffle(spark):
    ids, texts = pq.read_table(
        f"{get_sample_data_path('sf0.01')}/documents.parquet",
        columns=["doc_id", "text"],
    ).columns
    counts_df = document_token_counts(spark, get_sample_data_path("sf0.01"))
    texts = texts.to_pylist()
    assert "Exchange" not in get_query_plan(counts_df)
    expected = zip(
        ids.to_pylist(), texts, get_reference_token_counts(texts), strict=True
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in expected
    )


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark):
    texts = EDGE_CASE_TEXTS * 2
    docs_df = make_documents_df(spark, texts).withColumns(
        {"n_tokens": F.lit("old"), "result": F.lit(1), "row": F.lit(2)}
    )
    expected = zip(texts, get_reference_token_counts(texts), strict=True)
    result = collect_by_id(
        count_tokens(docs_df, TOKENIZER_PATH).select(
            "doc_id", "n_bytes", "n_tokens", "result", "row"
        )
    )
    for doc_id, (text, n_tokens) in enumerate(expected):
        assert tuple(result[doc_id].values()) == (
            doc_id,
            len((text or "").encode()),
            n_tokens,
            1,
            2,
        )


def test_token_limit_is_inclusive(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=make_document_table([" a" * 1024, " a" * 1025])
    )
    assert collect_sorted_rows(document_token_counts(spark, corpus_dir)) == [
        (0, 2048, 1024, False),
        (1, 2050, 1025, True),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_handles_empty_and_null_input(spark, texts):
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, texts), TOKENIZER_PATH),
        "n_bytes",
        "n_tokens",
    ) == [(0, 0)] * len(texts)


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The text intentionally contains invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_rows(
        count_tokens(malformed_df, TOKENIZER_PATH), "n_bytes", "n_tokens"
    ) == [(5, *get_reference_token_counts(["a�b"]))]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_for_arbitrary_batches(texts):
    assert_counts_match_reference(texts)


def test_counts_match_reference_across_unicode_code_points():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        sys.maxunicode,
    ]
    assert_counts_match_reference(
        [
            f"{character}'s a{character}1 {character} "
            for character in map(chr, code_points)
        ]
    )


def test_repeated_pairs_merge_left_to_right():
    assert_counts_match_reference(
        [
            unit * n
            for unit in ("a", "ab", "0", "=", " ", "\n", "é", "-=")
            for n in range(1, 140)
        ]
    )


def test_counts_10mb_text_without_spaces_in_bounded_memory():
    letters = "".join(random.Random(0).choices("etaoinshr", k=2_000_000))
    text = letters + generate_text(1, 1_000_000, "bb").replace(" ", "") + "a" * 500_000
    assert len(text) > 10_000_000
    tracemalloc.start()
    counts = TABLE.count(pa.array([text])).tolist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == get_reference_token_counts([text]) and peak_bytes < 45 * len(
        text.encode()
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="a normalizer"):
        MergeTable.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    reordered_config = json.loads(TOKENIZER_PATH.read_bytes())
    reordered_config["model"]["merges"].reverse()
    (tmp_path / "reordered.json").write_text(json.dumps(reordered_config))
    with pytest.raises(ValueError, match="two earlier ones"):
        MergeTable.from_file(tmp_path / "reordered.json")
