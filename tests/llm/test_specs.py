"""Tests that corpus queries expressible in plain SQL match their SQL specifications."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake.llm.queries import (
    benchmark_matches,
    embedding_duplicate_groups,
    near_duplicate_groups,
    nearest_embeddings,
)
from lendlake.specs import get_spec_path
from tests.llm.corpus import make_embedding_table, write_corpus
from tests.support import assert_same_table, get_sample_data_path

TABLES = ("documents", "embeddings", "benchmark")
JOBS_WITH_SPECS = (
    near_duplicate_groups,
    embedding_duplicate_groups,
    nearest_embeddings,
    benchmark_matches,
)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write the sample corpus, adding three noisy copies of some vectors because it has no near-duplicate embeddings."""
    documents, embeddings, benchmark = (
        pq.read_table(f"{get_sample_data_path('sf0.01')}/{name}.parquet")
        for name in TABLES
    )
    rng = np.random.default_rng(0)
    noisy_copies = make_embedding_table(
        (
            1000 + n,
            (row["embedding"] + rng.normal(scale=0.04, size=64)).tolist(),
            row["label"],
        )
        for n, row in enumerate(embeddings[:40].to_pylist() * 3)
    )
    embeddings = pa.concat_tables([embeddings.cast(noisy_copies.schema), noisy_copies])
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir, documents=documents, embeddings=embeddings, benchmark=benchmark
    )


@pytest.mark.parametrize("query", JOBS_WITH_SPECS)
def test_query_matches_sql_spec(spark, corpus, query):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = conn.sql(get_spec_path(query).read_text()).to_arrow_table()
    assert_same_table(query(spark, corpus).toArrow(), expected)
