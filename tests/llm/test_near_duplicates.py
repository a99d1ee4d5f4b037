from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendlake.llm.hamming import PROBES, MultiIndex, assign_tiles
from lendlake.llm.minhash import shingle_sets, compute_signatures
from lendlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    with_components,
)
from lendlake.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    find_connected_components,
)
from tests.support import (
    SMALL_CLUSTER_CONF,
    get_largest_task_share,
    collect_sorted_rows,
    get_sample_data_path,
)

INDEX = MultiIndex.for_similarity(0.75)
NO_SKEW_HANDLING = {
    **SMALL_CLUSTER_CONF,
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def extract_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    )


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_edge_case_corpus() -> list[str | None]:
    """Generate texts that cover edge cases in the similarity graph.

    Includes a star with no edges between leaves, a cluster near the threshold, a chain, and texts sharing a passage.
    """
    rng = random.Random(5)
    star_text = generate_text(1, 120)
    borderline_text = generate_text(2, 100)
    passage = generate_text(3, 80)
    chain_words = generate_text(4, 900).split()
    texts = [
        star_text,
        *(mutate_text(star_text, 3, rng) for _ in range(150)),
        *(mutate_text(star_text, 4, rng) for _ in range(30)),
    ]
    texts += [mutate_text(borderline_text, rng.randint(1, 3), rng) for _ in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 12)]
    texts += [
        f"{generate_text(100 + n, rng.randint(4, 70))} {passage}" for n in range(150)
    ]
    texts += (
        [generate_text(9, 40)] * 200
        + [generate_text(9, 40).upper(), "a b", "A\tB", "a b c", "É b", "é b"]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        long_text := generate_text(10, 60_000),
        mutate_text(long_text, 1500, rng),
        mutate_text(long_text, 2200, rng),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("part_rows", [512, 7])
def test_groups_match_brute_force(spark, part_rows):
    texts = generate_edge_case_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts), part_rows=part_rows)
    ) == brute_force_duplicate_groups(dict(enumerate(texts)))


def test_groups_match_brute_force_on_sample_corpus(spark):
    table = pq.read_table(
        f"{get_sample_data_path('sf0.001')}/documents.parquet"
    ).to_pydict()
    result = near_duplicate_groups(spark, get_sample_data_path("sf0.001"))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_sorted_rows(result) == brute_force_duplicate_groups(
        dict(zip(table["doc_id"], table["text"], strict=True))
    )


def test_threshold_is_inclusive_with_edge_case_ids_and_column_name_collisions(spark):
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:79], other_words, other_words[:78], words, words)
    ]
    docs = make_documents_df(spark, texts, doc_id=[-5, 2**62, 3, 4, -5, None])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("signature", "version", "kept", "key")}
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (-5, -5, 3, 4, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_pairs_within_hamming_radius_share_a_key(spark):
    """Spread mismatches to invalidate as many chunks as possible, with distractors colliding in the remaining buckets."""
    rng = np.random.default_rng(0)
    originals = rng.integers(
        0, 2**16, (200, INDEX.chunks, INDEX.chunk_symbols), np.uint16
    )
    mutated = originals.copy()
    distractors = originals.copy()
    for signature, distractor in zip(mutated, distractors, strict=True):
        mismatch_counts = rng.permutation(
            [2] * (INDEX.chunks - INDEX.keys_in_common) + [1] * INDEX.keys_in_common
        )
        for chunk, count in enumerate(mismatch_counts):
            signature[chunk, rng.choice(INDEX.chunk_symbols, count, replace=False)] ^= 1
        distractor[mismatch_counts == 2] ^= 2
    assert ((originals != mutated).sum(axis=(1, 2)) == INDEX.radius).all()
    packed = [signature.tobytes() for signature in (*originals, *mutated, *distractors)]
    signatures_df = spark.createDataFrame(
        pa.table({"doc_id": range(600), "signature": packed})
    )
    keys = {
        row.doc_id: set(row["keys"])
        for row in INDEX.shared_keys(signatures_df).collect()
    }
    assert all(keys[doc_id] & keys[doc_id + 200] for doc_id in range(200))


@pytest.mark.parametrize("probes", [PROBES, 150])
def test_skewed_bucket_is_spread_across_partitions_with_consistent_size(
    spark, settings, probes
):
    settings(NO_SKEW_HANDLING)
    signatures = np.random.default_rng(1).integers(
        0, 2**16, (900, INDEX.symbols), np.uint16
    )
    signatures[:300, : INDEX.chunk_symbols], signatures[899] = 7, signatures[898]
    signatures_df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": range(900),
                "signature": [signature.tobytes() for signature in signatures],
            }
        )
    )
    collisions_df = INDEX.bucket_sizes(signatures_df, probes).filter("size > 1")
    buckets = collect_sorted_rows(
        collisions_df.groupBy("key", "size").count(), "count", "size"
    )
    skewed_size = pytest.approx(300, rel=0.3 if probes < 900 else 0)
    assert (
        buckets == [(2, 2)] * INDEX.symbols + [(300, skewed_size)] * INDEX.chunk_symbols
    )
    partition_counts = collisions_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 30


def test_assigns_components_to_duplicates_and_empty_texts_without_skew(spark, settings):
    settings(NO_SKEW_HANDLING)
    sketch_exprs = "id % 3 AS n_shingles", "if(id % 3 < 2, id % 3, id) AS digest"
    sketches = spark.range(900).selectExpr("id AS doc_id", *sketch_exprs)
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    distinct_df = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    result = with_components(
        sketches,
        distinct_df,
        spark.createDataFrame([(5, 1)], "doc_id long, component long"),
    )
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (n, 1 if n % 3 == 1 or n == 5 else n) for n in range(900)
    ]
    assert get_largest_task_share(result, "component_id") < 0.1


def test_signature_distance_follows_binomial_distribution():
    tokenized_texts = [generate_text(seed, 404).split() for seed in range(1000)]
    full_shingles, prefix_shingles = (
        shingle_sets(pa.array([" ".join(words[:n]) for words in tokenized_texts]), 5)
        for n in (404, 304)
    )
    distances = (
        compute_signatures(full_shingles, 120)
        != compute_signatures(prefix_shingles, 120)
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(
        30, abs=0.6
    ) and distances.std() == pytest.approx(4.74, abs=0.4)


def test_tiles_are_bounded_and_cover_each_pair_exactly_once(spark):
    df = spark.range(60).selectExpr(
        "id AS doc_id",
        "1 AS key",
        "id < 50 AS host",
        "id >= 30 AS guest",
        "5L AS host_parts",
        "3L AS guest_parts",
    )
    tiled_rows = assign_tiles(df, "key").collect()
    pairs = [
        (left.doc_id, right.doc_id)
        for left in tiled_rows
        for right in tiled_rows
        if left.tile == right.tile and left.guest and right.host
    ]
    assert sorted(pairs) == [
        (left_id, right_id) for left_id in range(30, 60) for right_id in range(50)
    ]
    assert len({row.tile for row in tiled_rows}) == 15


def test_rejects_radius_too_large_to_guarantee_recall():
    with pytest.raises(ValueError):
        MultiIndex(chunks=10, chunk_symbols=5, radius=20, margin=0)
