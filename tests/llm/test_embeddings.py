from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import block_search, cover_tree
from lendlake.llm.block_search import Segment, build_block_index, quantize, search_top_k
from lendlake.llm.cover_tree import (
    CoverTree,
    chord_distance,
    pairwise_cosine_similarity,
    find_linked_nodes,
    within_reach,
)
from lendlake.llm.embedding_duplicates import (
    find_embedding_duplicates,
    find_similar_pairs,
)
from lendlake.llm.queries import embedding_duplicate_groups, nearest_embeddings
from tests.llm.corpus import (
    make_embedding_table,
    find_connected_components,
    write_corpus,
)
from tests.support import collect_sorted_rows

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0],
    [math.nan, 1.0, 0.0],
    [math.inf, 1.0, 0.0],
    [-math.inf, 1.0, 0.0],
]


def is_valid_vector(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def generate_mixed_vectors() -> list[dict]:
    """Generate transitive matches, tight and near-threshold clusters, exact duplicates, and unmatchable vectors."""
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    groups = [
        (rng.normal(size=(70, 3)), 1),
        (rng.normal(size=(60, 16)), 1),
        (centroid + 0.02 * rng.normal(size=(150, 16)), 1),
        (-centroid + 0.35 * rng.normal(size=(90, 16)), 1),
        (np.outer(rng.uniform(0.1, 9, 60), centroid), 2),
        (np.tile(centroid, (40, 1)), 2),
        (np.tile(centroid, (3, 1)), None),
        (np.zeros((2, 3)), 1),
        (np.array([[3e38, 0, 0], [1e-44, 0, 0]]), 3),
    ]
    rows = [(vector.tolist(), label) for vectors, label in groups for vector in vectors]
    rows += [(vector, 1) for vector in [*INVALID_VECTORS, *INVALID_VECTORS, [], []]]
    return make_embedding_table(
        (int(n) - 20, *row) for n, row in zip(rng.permutation(len(rows)), rows)
    ).to_pylist()


def brute_force_similar_pairs(rows: list[dict]) -> list[tuple[int, int]]:
    rows = [
        row
        for row in rows
        if row["label"] is not None
        and is_valid_vector(row["embedding"])
        and any(row["embedding"])
    ]
    return sorted(
        (min(a["vec_id"], b["vec_id"]), max(a["vec_id"], b["vec_id"]))
        for a, b in combinations(rows, 2)
        if a["label"] == b["label"]
        and len(x := a["embedding"]) == len(y := b["embedding"])
        and math.sumprod(x, y) / (math.hypot(*x) * math.hypot(*y)) >= 0.93
    )


def make_embeddings_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        make_embedding_table(tuple(row.values()) for row in rows)
    )


@pytest.mark.parametrize("block_rows", [1024, 24])
def test_similar_pairs_and_duplicate_groups_match_brute_force(spark, block_rows):
    rows = generate_mixed_vectors()
    pairs = brute_force_similar_pairs(rows)
    degree = Counter(vec_id for pair in pairs for vec_id in pair)
    component_ids = find_connected_components((row["vec_id"] for row in rows), pairs)
    vectors = make_embeddings_df(spark, rows).withColumns(
        {"vector": F.lit(1), "n_links": F.lit(2)}
    )
    expected = sorted(
        (n, degree[n], component_ids[n], n == component_ids[n]) for n in component_ids
    )
    assert (
        collect_sorted_rows(find_embedding_duplicates(vectors, block_rows=block_rows))
        == expected
    )
    assert (
        collect_sorted_rows(find_similar_pairs(vectors, block_rows=block_rows)) == pairs
    )


def test_cosine_threshold_is_inclusive_and_duplicate_ids_count_once(spark, tmp_path):
    axis = [1, 0, 0, 0, 0]
    at_threshold = [93, 35, 10, 5, 1]
    below_threshold = [93, -35, -10, -5, -1.001]
    rows = [
        (1, axis, 0),
        (1, axis, 0),
        (2, at_threshold, 0),
        (3, below_threshold, 0),
        (None, axis, 0),
    ]
    result = embedding_duplicate_groups(
        spark, write_corpus(tmp_path, embeddings=make_embedding_table(rows))
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(500), np.random.default_rng(2).normal(size=(500, 3))
    )
    distances = chord_distance(pairwise_cosine_similarity(tree.vectors, tree.vectors))
    for node in np.flatnonzero(tree.size > 1):
        children, members = tree.children(np.array([node])), tree.members(
            np.array([node])
        )
        cover_radius = 2.0 ** math.ceil(math.log2(tree.radius[node]))
        assert (
            tree.start[children[0]] == tree.start[node]
            and (tree.members(children) == members).all()
        )
        assert distances[tree.start[node], members].max() == pytest.approx(
            tree.radius[node]
        )
        assert tree.radius[children].max() <= cover_radius / 2
        assert all(
            distances[a, b] > cover_radius / 2
            for a, b in combinations(tree.start[children], 2)
        )


def test_traversal_prunes_most_comparisons_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(20, 32)), 50, axis=0) + 0.05 * rng.normal(
        size=(1000, 32)
    )
    tree = CoverTree.build(np.arange(1000), vectors)
    comparison_counts = []

    def within_reach_spy(left, right, chords):
        comparison_counts.append(len(left) * len(right))
        return within_reach(left, right, chords)

    monkeypatch.setattr(cover_tree, "within_reach", within_reach_spy)
    num_pairs = sum(
        tree.size[left_nodes] @ linked @ tree.size[right_nodes]
        for left_nodes, right_nodes, linked in find_linked_nodes(tree, tree, 0.93)
    )
    assert num_pairs == 20 * 50 * 50 and sum(comparison_counts) < 5000


@pytest.mark.parametrize("dimensions", [32, 1536])
def test_near_threshold_pairs_are_resolved_in_double_precision(dimensions):
    base, orthogonal = np.random.default_rng(6).normal(size=(2, 300, dimensions))
    base /= np.linalg.norm(base, axis=1)[:, None]
    orthogonal -= base * (base * orthogonal).sum(axis=1)[:, None]
    orthogonal /= np.linalg.norm(orthogonal, axis=1)[:, None]
    cosine = 0.93 + np.tile([1e-12, -1e-12], 150)[:, None]
    rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
    left, right = (
        CoverTree.build(np.arange(300), vectors) for vectors in (base, rotated)
    )
    pairs = [
        (
            left.ids[left.start[left_nodes[row]]],
            right.ids[right.start[right_nodes[column]]],
        )
        for left_nodes, right_nodes, linked in find_linked_nodes(left, right, 0.93)
        for row, column in np.argwhere(linked)
    ]
    assert sorted(pairs) == [(n, n) for n in range(0, 300, 2)]


def brute_force_top_ten(rows: list[tuple]) -> list[tuple]:
    quantized = {
        n: [math.floor(1024 * x) for x in vector]
        for n, vector, _ in rows
        if is_valid_vector(vector)
    }
    expected = []
    for query_id in sorted(n for n in quantized if n % 100 == 0):
        scores = {
            n: sum(a * b for a, b in zip(quantized[query_id], quantized[n]))
            for n in quantized
            if n != query_id
        }
        ranked = sorted(scores, key=lambda n: (-scores[n], n))[:10]
        expected += [
            (query_id, rank, n, max(-(2**63), min(scores[n], 2**63 - 1)))
            for rank, n in enumerate(ranked, 1)
        ]
    return expected


def test_top_k_handles_ties_extreme_values_and_invalid_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [
        *rng.integers(-1, 2, (500, 3)).tolist(),
        *rng.normal(size=(500, 4)).tolist(),
    ]
    edge_cases = [
        *INVALID_VECTORS,
        [0, 0, 0],
        [],
        [1e6 + 1, -1e6, 0.3],
        [3e38, 1, 1],
        [-0.0001],
    ]
    rows = [(n - 200, vector, None) for n, vector in enumerate(vectors)]
    rows += [
        (1000 + 50 * n, vector, None)
        for n, vector in enumerate(edge_cases + edge_cases[::-1])
    ]
    table = make_embedding_table(rows)
    quantized = quantize(
        spark.createDataFrame(table).withColumn("vector", F.lit("mine"))
    )
    index = build_block_index(quantized, block_rows=4, segment_rows=200)
    result = search_top_k(index, quantized.filter("vec_id % 100 = 0"), batch_rows=5)
    assert collect_sorted_rows(result) == brute_force_top_ten(
        [tuple(row.values()) for row in table.to_pylist()]
    )


def test_ranking_is_preserved_when_scores_overflow_int64(spark, tmp_path):
    rows = [
        (0, [1e30], None),
        *(
            (n, [value], None)
            for n, value in enumerate([-2e30, -1e30, 0, 1e30, 2e30], 1)
        ),
    ]
    result = nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=make_embedding_table(rows))
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == [
        (1, 5),
        (2, 4),
        (3, 3),
        (4, 2),
        (5, 1),
    ]


def test_top_k_handles_fewer_than_k_candidates_and_duplicate_rows(spark, tmp_path):
    rows = [
        (0, [1, 0], None),
        (1, [-1, 0], 5),
        (2, [0.5, 9], 6),
        (2, [0.5, 9], 6),
        (None, [1, 0], 1),
    ]
    result = nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=make_embedding_table(rows))
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result) == [
        (0, 1, 2, 2**19),
        (0, 2, 2, 2**19),
        (0, 3, 1, -(2**20)),
    ]


def test_blocks_are_pruned_when_adjacent_ids_have_similar_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 16)), 32, axis=0) + 0.05 * rng.normal(
        size=(1280, 16)
    )
    table = make_embedding_table(
        (n, vector, None) for n, vector in enumerate(vectors.tolist())
    )
    segment = Segment(
        build_block_index(quantize(spark.createDataFrame(table))).toArrow()
    )
    query = np.floor(1024 * vectors[:1])
    query_id = np.array([0])
    _, ids, _ = segment.top_k(query, query_id, floors=np.array([-(2**63)]), k=10)
    assert set(ids) <= set(range(1, 32)) and segment.blocks_scored <= 8
    segment.blocks_scored = 0
    _, ids, _ = segment.top_k(query, query_id, floors=np.array([2**40]), k=10)
    assert len(ids) == segment.blocks_scored == 0


def test_batched_search_breaks_ties_per_query_regardless_of_hit_buffer_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    vectors = np.where(rng.random((3000, 1)) < 0.4, 2, rng.integers(-2, 3, (3000, 4)))
    rows = [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    segment = Segment(
        build_block_index(
            quantize(spark.createDataFrame(make_embedding_table(rows)))
        ).toArrow()
    )
    query_ids = np.arange(0, 3000, 100)
    expected = [
        (query_id, n, score) for query_id, _, n, score in brute_force_top_ten(rows)
    ]
    for hit_buffer_size in (1, 10**6):
        monkeypatch.setattr(block_search, "_HITS_AT_ONCE", hit_buffer_size)
        query_indices, ids, scores = segment.top_k(
            1024.0 * vectors[query_ids], query_ids, np.full(30, -(2**63)), k=10
        )
        assert list(zip(query_ids[query_indices], ids, scores)) == expected


def test_only_vectors_that_stay_finite_when_scaled_are_quantized(spark):
    vectors = [
        [],
        [-0.0001, 0.5],
        [2.0**1000],
        [1e308],
        [0.0, -1e308],
        [None],
        [None, math.nan],
        *INVALID_VECTORS,
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    assert collect_sorted_rows(quantize(df)) == [
        (0, []),
        (1, [-1, 512]),
        (2, [2.0**1010]),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    corpus = write_corpus(tmp_path, embeddings=make_embedding_table([]))
    assert (
        embedding_duplicate_groups(spark, corpus).count()
        == nearest_embeddings(spark, corpus).count()
        == 0
    )
