from __future__ import annotations

import math
import tracemalloc
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendlake.functions.columns import union_by_name
from lendlake.llm import language
from lendlake.llm.language import (
    SubwordBag,
    TrainingConfig,
    sample_training_data,
    identify_language,
    train_language_model,
)
from lendlake.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_document_table,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows, get_sample_data_path

LANGS = list(SYLLABLES) * 100
TEXTS = [generate_text(seed, 5 + seed % 60, lang) for seed, lang in enumerate(LANGS)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents_df(spark, TEXTS, lang=LANGS))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_on_sample_corpus(spark):
    rows = pq.read_table(
        f"{get_sample_data_path('sf0.1')}/documents.parquet", columns=["doc_id", "lang"]
    ).to_pylist()
    result = collect_by_id(language_predictions(spark, get_sample_data_path("sf0.1")))
    assert len(result) == len(rows) and all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in result.items()
    )
    assert (
        np.mean(
            [
                result[r["doc_id"]]["lang_pred"] == r["lang"]
                for r in rows
                if is_held_out(r["doc_id"])
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in result.values()]) < 0.005


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path_factory):
    corrupted_langs = [
        "zz" if is_held_out(doc_id) else lang for doc_id, lang in enumerate(LANGS)
    ]
    tables = (
        make_document_table(TEXTS, lang=LANGS),
        make_document_table(TEXTS, lang=corrupted_langs, source=LANGS)[::-1],
    )
    corpus_dirs = (
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=table)
        for table in tables
    )
    expected, actual = (
        collect_sorted_rows(language_predictions(spark, corpus_dir))
        for corpus_dir in corpus_dirs
    )
    assert expected == actual


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 34 = ?",
        "совсем другой язык и другие буквы",
        TEXTS[30],
        TEXTS[30],
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"score": F.lit("old"), "row": F.lit(1), "result": F.lit(2)}
    )
    result = collect_by_id(identify_language(docs, model))
    for text, row in zip(texts, map(result.get, range(len(texts))), strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
        assert (row["row"], row["result"]) == (1, 2)
    assert [result[len(texts) - offset]["rejected"] for offset in (3, 2, 1)] == [
        True,
        False,
        False,
    ]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 80_000, 'bb')}"
    assert collect_sorted_rows(
        identify_language(make_documents_df(spark, [text]), model), "lang_pred"
    ) == [("bb",)]


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = np.random.default_rng(0)
    langs = list(SYLLABLES) * 1000
    noisy_langs = [
        lang if rng.random() < 0.7 else str(rng.choice(list(SYLLABLES)))
        for lang in langs
    ]
    docs = make_documents_df(
        spark,
        [generate_text(seed, 20, lang) for seed, lang in enumerate(langs)],
        lang=noisy_langs,
    )
    predictions = identify_language(
        docs.filter("doc_id >= 2000"),
        train_language_model(docs.filter("doc_id < 2000")),
    )
    metrics = predictions.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))", "avg(int(rejected))"
    )
    mean_score, accuracy, rejection_rate = metrics.first()
    assert mean_score == pytest.approx(accuracy, abs=0.06) and rejection_rate < 0.06


def test_small_sample_includes_rare_language_despite_duplicates(spark):
    langs = ["aa"] * 2000 + ["bb"] * 6
    docs = make_documents_df(
        spark,
        [generate_text(seed, 30, lang) for seed, lang in enumerate(langs)],
        lang=langs,
    )
    baseline_model, duplicates_model = (
        train_language_model(df, TrainingConfig(sample_rows=40))
        for df in (docs, union_by_name(docs, docs, docs))
    )
    assert baseline_model.languages == duplicates_model.languages == ("aa", "bb")


def test_heavily_duplicated_text_does_not_affect_sample_or_predictions(spark):
    docs = make_documents_df(spark, TEXTS, lang=LANGS)
    config = TrainingConfig(sample_rows=150)
    single_df, duplicates_df = (
        spark.range(n).selectExpr("'zu einung' AS text", "'bb' AS lang")
        for n in (1, 400_000)
    )
    sample = sample_training_data(union_by_name(docs, duplicates_df), config)
    assert (
        sample == sample_training_data(union_by_name(docs, single_df), config)
        and sample["lang"].to_pylist().count("bb") == 50
    )
    predictions = identify_language(
        docs.filter("lang = 'bb'"),
        train_language_model(union_by_name(docs, duplicates_df), config),
    )
    assert (
        collect_sorted_rows(predictions, "lang_pred", "rejected")
        == [("bb", False)] * 100
    )


def test_sampling_does_not_truncate_long_texts(spark):
    texts = [generate_text(seed, 5000) for seed in range(6)]
    sample = sample_training_data(
        make_documents_df(spark, texts, lang=["aa"] * 6),
        TrainingConfig(sample_buckets=2000),
    )
    assert 1 < len(sample) < 6
    bags = {
        tuple(np.repeat(*SubwordBag.unpack(packed)))
        for packed in sample["bag"].to_pylist()
    }
    assert bags < {tuple(sorted(hash_subwords(text))) for text in texts}


def hash_subwords(text: str) -> list[int]:
    """Return the hash bucket of each subword in the text (non-vectorized reference implementation)."""
    buckets = []
    for word in "".join(
        char.lower()[0] if char.isalpha() else " " for char in text
    ).split():
        subwords = (
            f" {word} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(word) + 3 - n)
        )
        for subword in filter(str.strip, subwords):
            state = 0
            for char in subword:
                state = (state ^ state >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            buckets.append(state >> 14)
    return buckets


@pytest.mark.parametrize("letters_at_once", [7, 2**20])
def test_scores_match_reference_implementation(model, monkeypatch, letters_at_once):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", letters_at_once)
    texts = ["a", "Zu-ka 7 ÑA, es!", f"{TEXTS[0]} {TEXTS[1]}", *EDGE_CASE_TEXTS[4:9]]
    low_confidence_model = replace(model, sharpness=0.2)
    for text, row in zip(
        texts,
        language._predict(
            pa.array(texts), low_confidence_model, model.subword_table()
        ).to_pylist(),
    ):
        n = len(buckets := hash_subwords(text))
        logits = (
            sum(model.embeddings[bucket].astype(float) for bucket in buckets)
            / n
            @ model.weights
        )
        exp_logits = [
            math.exp(logit * 0.2 * n / (n + model.half_length)) for logit in logits
        ]
        assert row["lang_pred"] == model.languages[exp_logits.index(max(exp_logits))]
        assert row["score"] == pytest.approx(
            max(exp_logits) / sum(exp_logits), rel=1e-5
        )


def test_memory_is_bounded_for_10mb_text_without_spaces(model):
    texts = pa.array(["kanamoro" * 250_000 + "einungkeit" * 800_000])
    table = model.subword_table()
    tracemalloc.start()
    (row,) = language._predict(texts, model, table).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row["lang_pred"] == "bb" and peak_bytes < 200_000_000


@pytest.mark.parametrize(
    "texts, langs, expected",
    [([], [], []), (["ka"], [None], ["und"]), (["ka"], ["aa"], ["aa"])],
)
def test_handles_empty_or_minimal_training_data(spark, texts, langs, expected):
    docs = make_documents_df(spark, texts, lang=langs)
    assert [
        row.lang_pred
        for row in identify_language(docs, train_language_model(docs)).collect()
    ] == expected
