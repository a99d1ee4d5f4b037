from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendlake.llm.bpe import decode_tokens
from lendlake.llm.queries import BYTE_RANKS, resolve_tokenizer_path
from lendlake.storage.workspace import materialize
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_document_table,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def stages(spark) -> list:
    """Return the input DataFrame followed by each stage's output. The PII in document 0 is synthetic."""
    langs = list(SYLLABLES) * 100
    texts = [generate_text(seed, 60, lang) for seed, lang in enumerate(langs)]
    texts[0] += " Mr. Qu jo@firm.example"
    texts += [
        texts[1],
        f"{texts[2]} kana",
        None,
        "",
        "1234 !!",
        "совсем другой язык",
        generate_text(999, 50_000),
    ]
    sources = ["big" if n % 10 else None for n in range(len(texts))]
    docs = make_documents_df(spark, texts, lang=langs + [None] * 7, source=sources)
    results = [
        docs.withColumns(
            {
                name: F.lit("mine")
                for name in ("score", "rejected", "other", "kinds", "copy")
            }
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused"), name))
    return results


def test_all_stages_except_last_preserve_columns(stages):
    for result in stages[:-1]:
        assert result.dtypes == stages[0].dtypes
        assert set(
            collect_sorted_rows(result, "score", "rejected", "other", "kinds", "copy")
        ) == {("mine",) * 5}


def test_each_filter_drops_only_expected_documents(stages):
    assert set(collect_by_id(stages[1])) == {*range(302), 306}
    assert set(collect_by_id(stages[2])) == {*range(300), 306}


def test_redaction_changes_only_document_with_pii(stages):
    before = collect_by_id(stages[2])
    after = collect_by_id(stages[3])
    assert [doc_id for doc_id in before if before[doc_id] != after[doc_id]] == [0]
    assert "jo@firm" not in after[0]["text"] and before[0]["n_chars"] < after[0][
        "n_chars"
    ] == len(after[0]["text"])


def test_small_source_is_upsampled_and_tokens_round_trip(stages):
    assert (
        stages[4].filter("source IS NULL").count()
        > 1.5 * stages[3].filter("source IS NULL").count()
    )
    decoded_df = decode_tokens(
        stages[5], resolve_tokenizer_path(BYTE_RANKS)
    ).selectExpr("doc_id", "string(decoded)")
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        stages[4], "doc_id", "text"
    )


def test_positions_match_shuffled_epoch_order(spark, stages):
    shuffled_rows = corpus_pipeline.mix_to_target_weights(
        spark, stages[3], "unused"
    ).collect()
    assert collect_sorted_rows(stages[5], "position", "doc_id") == list(
        enumerate(row.doc_id for row in shuffled_rows)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_and_duplicate_ids_in_isolation(spark, name, stage):
    texts = [generate_text(seed % 20, 30) for seed in range(40)] + [
        None,
        None,
        generate_text(99, 30),
    ]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=[*range(20), *range(20), 20, None, None],
        lang=["aa"] * 40 + [None] * 3,
    )
    before, after = (
        Counter(collect_sorted_rows(df, "doc_id"))
        for df in (docs, stage(spark, docs, "unused"))
    )
    if name == "mixing":
        assert after and all(after[doc_id,] % 2 == 0 for doc_id in range(20))
    else:
        assert after == before - Counter(
            [(20,), (None,)] if name == "language_id" else []
        )


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(spark, caplog):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark,
        make_documents_df(spark, [generate_text(1, 9), "текст", "12", None]),
        "unused",
    )
    assert (
        collect_sorted_rows(filtered_df, "doc_id") == [(0,), (1,)]
        and "no document has a language label" in caplog.text
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, documents=make_document_table([]))
    )
    assert (
        result.columns
        == ["doc_id", "lang", "source", "n_tokens", "token_ids", "position"]
        and result.count() == 0
    )
