"""Tests for the cover tree levels above the block roots."""

from __future__ import annotations

import numpy as np

from lendlake.llm import embedding_duplicates
from tests.llm.corpus import make_embedding_table
from tests.llm.test_embeddings import (
    brute_force_similar_pairs,
    make_embeddings_df,
    generate_mixed_vectors,
)
from tests.support import collect_sorted_rows


def test_upper_levels_prune_distant_clusters_without_losing_similar_pairs(
    spark, monkeypatch
):
    centroids = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [-1, 1, 1, -1], [-1, -1, 1, 1]])
    vectors = np.repeat(centroids, 64, axis=0) + 0.05 * np.random.default_rng(9).normal(
        size=(256, 4)
    )
    clustered_rows = make_embedding_table(
        (1000 + n, vector, 9) for n, vector in enumerate(vectors.tolist())
    ).to_pylist()
    rows = [*generate_mixed_vectors(), *clustered_rows]
    expanded_pair_counts = []
    original_close_children = embedding_duplicates._close_children

    def close_children_spy(pairs, children, threshold):
        expanded_pair_counts.append(pairs.filter("space = '4 9'").count())
        return original_close_children(pairs, children, threshold)

    monkeypatch.setattr(embedding_duplicates, "FAN_OUT", 8)
    monkeypatch.setattr(embedding_duplicates, "_close_children", close_children_spy)
    assert collect_sorted_rows(
        embedding_duplicates.find_similar_pairs(
            make_embeddings_df(spark, rows), block_rows=4
        )
    ) == brute_force_similar_pairs(rows)
    # The 64 roots have eight parents, two per cluster. Of the 36 parent pairs, only intra-cluster pairs are expanded.
    assert expanded_pair_counts == [1, 1, 4 * 3]
