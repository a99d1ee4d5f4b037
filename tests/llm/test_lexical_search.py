from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm.lexical_search import rank_documents
from lendlake.llm.norm_buckets import SparseVectors, TopKScores
from lendlake.llm.ragged import lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows


def tokenize(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def compute_score(counts: Counter, terms: list[bytes]) -> int:
        length_norm = 25 + 75 * counts.total() * n_docs // n_terms
        return sum(
            idf.get(term, 0)
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    hits = []
    for item_id, text in set(queries):
        top_k = sorted(
            (-compute_score(counts, tokenize(text)), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return hits


def search(
    spark, docs: list[tuple], queries: list[tuple], k: int = 10, **sizes: int
) -> list[tuple]:
    docs_df = make_documents_df(
        spark, [text for _, text in docs], doc_id=[doc_id for doc_id, _ in docs]
    ).repartition(3)
    colliding_columns = {
        name: F.lit("old")
        for name in ("score", "rank", "query", "terms", "n", "length")
    }
    queries_df = spark.createDataFrame(
        queries, "item_id long, text string"
    ).withColumns({**colliding_columns, "doc_id": F.lit(0)})
    hits = collect_sorted_rows(
        rank_documents(docs_df.withColumns(colliding_columns), queries_df, k, **sizes)
    )
    assert Counter(hits) == Counter(brute_force_search(docs, queries, k))
    return hits


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(
        dense.nonzero()[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


def test_score_matches_hand_computed_value(spark):
    # With 2 documents and 4 terms, IDF("red") = floor(1000 ln 2) = 693; length_norm = 137, so tf = 2 gives 2e9 // 3096.
    docs = [(1, "Red, red car"), (2, "car"), (3, "?!")]
    assert search(spark, docs, [(7, "RED red")]) == [(7, 1, 1, 2 * 693 * 645994)]


@pytest.mark.parametrize(
    "sizes", [{}, {"bucket_entries": 40}, {"block_bytes": 4000, "bucket_entries": 1}]
)
def test_scores_match_brute_force_across_bucket_and_block_sizes(spark, sizes):
    texts = [generate_text(seed, 1 + seed * 7 % 150) for seed in range(400)] + [
        generate_text(5, 30)
    ] * 40
    queries = [(seed, generate_text(seed, 1 + seed * 3)) for seed in range(25)]
    assert (
        len(search(spark, list(enumerate(texts, -100))[::-1], queries, **sizes)) > 200
    )


def test_handles_edge_case_texts_null_ids_and_duplicates_in_docs_and_queries(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "one one one"),
        (2**62, "ÉCOLE école x_y"),
    ]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "test"),
        (None, "Y éCOLE"),
        (99, "unheard"),
    ]
    assert [hit[1:3] for hit in search(spark, docs, queries, k=2) if hit[0] == 4] == [
        (1, 4),
        (1, 5),
        (2, 4),
    ]


def test_finds_term_at_end_of_long_text(spark):
    docs = [
        (1, f"{generate_text(1, 700_000)} needle"),
        (2, "x" * 10_000_000),
        (3, "hay"),
    ]
    assert [
        hit[2]
        for hit in search(
            spark, docs, [(0, "needle"), (1, "x" * 10_000_000)], block_bytes=2**25
        )
    ] == [1, 2]


def test_term_in_every_document_can_have_zero_idf(spark):
    assert search(spark, [(doc_id, "the") for doc_id in range(600)], [(0, "the")]) == []


@pytest.mark.parametrize(
    "docs, items", [([], [(0, "a")]), ([(0, "a")], []), ([(0, None)], [(0, None)])]
)
def test_empty_or_null_input_returns_no_hits(spark, docs, items):
    assert search(spark, docs, items) == []


@pytest.mark.parametrize("longest_first", [True, False])
def test_pruning_preserves_exact_top_k_and_skips_most_candidates(longest_first):
    rng = np.random.default_rng(0)
    doc_vectors = (
        rng.integers(1, 4, (4000, 30))
        * (rng.random((4000, 30)) < 0.3)
        * rng.integers(1, 30, (4000, 1))
    )
    query_vectors = rng.integers(1, 9, (50, 30)) * (rng.random((50, 30)) < 0.4)
    norms = np.linalg.norm(doc_vectors, axis=1)
    top_k = TopKScores(to_sparse_vectors(query_vectors), 30, k=5)
    for ids in np.split(np.argsort(-norms if longest_first else norms), 40):
        top_k.visit(ids, to_sparse_vectors(doc_vectors[ids]), norms[ids])
    scores = query_vectors @ doc_vectors.T
    assert (top_k.ids == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert (top_k.scores == np.take_along_axis(scores, top_k.ids, 1)).all()
    assert (
        not longest_first
        or top_k.skipped > scores.size / 2
        and top_k.rescored < scores.size / 100
    )
