"""Tests that queries and index blocks are shuffled only to search tiles that may contain a match."""

from __future__ import annotations

import numpy as np
import pytest

from lendlake.llm import block_search
from lendlake.llm.block_search import (
    build_block_index,
    assign_search_tiles,
    quantize,
    search_top_k,
)
from tests.llm.corpus import make_embedding_table
from tests.llm.test_embeddings import brute_force_top_ten
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "tile_components",
    [block_search.TILE_COMPONENTS, 100],
    ids=["one aisle", "many aisles"],
)
def test_query_skips_index_shards_of_other_clusters(
    spark, monkeypatch, tile_components
):
    monkeypatch.setattr(block_search, "TILE_COMPONENTS", tile_components)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 32)
    vectors = np.repeat(np.eye(8), 200, axis=0) + 0.03 * np.random.default_rng(
        8
    ).normal(size=(1600, 8))
    rows = [
        (n, vector, None)
        for n, vector in enumerate(vectors.astype(np.float32).tolist())
    ]
    quantized_df = quantize(spark.createDataFrame(make_embedding_table(rows)))
    index_df = build_block_index(quantized_df, segment_rows=100)
    queries_df = quantized_df.filter("vec_id % 100 = 0")
    blocks_df, routed_queries_df = assign_search_tiles(
        index_df, queries_df, k=10, batch_rows=4
    )
    shard_count = blocks_df.select("shelf").distinct().count()
    assert (
        shard_count >= 8
        and routed_queries_df.count() < 16 * shard_count * 0.6
        and blocks_df.count() < 4 * index_df.count()
    )
    assert collect_sorted_rows(
        search_top_k(index_df, queries_df, batch_rows=4)
    ) == brute_force_top_ten(rows)
