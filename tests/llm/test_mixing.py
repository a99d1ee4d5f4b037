from __future__ import annotations

import math
import struct
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from lendlake.llm import mixing
from lendlake.llm.mixing import (
    mix_sources,
    poisson_steps,
    repetition_rates,
    with_positions,
)
from lendlake.llm.queries import balanced_source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_query_plan, collect_sorted_rows, get_sample_data_path


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'0123456789' AS text", f"{source_expr} AS source"
    )


@pytest.mark.parametrize("mean", [0.001, 0.7, 12.5, 900.0, 2e6])
def test_steps_match_poisson_cdf(mean):
    min_count, cdf = poisson_steps(mean)
    counts = range(min_count, min_count + len(cdf))
    pmf = [
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    ]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-7) and cdf[-1] > 1 - 1e-15


def test_computes_rates_from_weights_or_temperature(spark, corpus):
    rates = repetition_rates(corpus, {"web": 2, None: 3, "absent": 5}, epochs=2)
    assert collect_sorted_rows(rates) == [
        ("books", 30_000, 0, 0),
        ("web", 160_000, 0.4, 1),
        (None, 10_000, 0.6, 24),
    ]
    docs = make_documents_df(
        spark, ["x" * 90, "x" * 10, "", None], source=["a", "b", "c", "c"]
    )
    assert [
        rate
        for _, rate in collect_sorted_rows(repetition_rates(docs), "source", "rate")
    ] == pytest.approx([75 / 90, 2.5, 0])


def test_mix_matches_target_weights_with_poisson_counts_in_shuffled_order(corpus):
    rows = mix_sources(
        corpus, {"web": 0.4, "books": 0.45, None: 0.15}, copy_column="copy"
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert [
        source_counts[source] for source in ("web", "books", None)
    ] == pytest.approx([8000, 9000, 3000], rel=0.06)
    copy_counts = Counter(row.doc_id for row in rows)
    assert np.var(
        [copy_counts[doc_id] for doc_id in range(16_000, 19_000)]
    ) == pytest.approx(3, rel=0.1)
    assert {(row.doc_id, row.copy) for row in rows} == {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 12
    assert sum(row.source == "books" for row in rows[:2000]) == pytest.approx(
        900, rel=0.1
    )


def test_sampling_depends_on_seed_but_not_partitioning_or_join_strategy(
    corpus, monkeypatch
):
    baseline = mix_sources(corpus).collect()
    assert mix_sources(corpus, seed=1).collect() != baseline
    monkeypatch.setattr(mixing, "MAX_BROADCAST_STEPS", 0)
    assert mix_sources(corpus.repartition(5)).collect() == baseline


def spark_hash(formats: str, *values: int) -> int:
    """Compute Spark's xxhash64 over ints ("i") and longs ("q"), using each value's hash to seed the next."""
    state = 42
    for fmt, value in zip(formats, values, strict=True):
        state = xxhash.xxh64_intdigest(struct.pack(f"<{fmt}", value), state)
    return state - (state >> 63 << 64)


def test_sample_epoch_matches_reference_inverse_transform_sampling(spark):
    docs = pq.read_table(
        f"{get_sample_data_path('sf0.01')}/documents.parquet"
    ).to_pylist()
    source_sizes = Counter()
    copies = []
    for doc in docs:
        source_sizes[doc["source"]] += len(doc["text"])
    for doc in docs:
        rate = (
            source_sizes.total()
            / sum(map(math.sqrt, source_sizes.values()))
            / math.sqrt(source_sizes[doc["source"]])
        )
        doc_hash = spark_hash("iq", 0, doc["doc_id"])
        remaining_mass = (doc_hash % 2**64 >> 11) / 2**53
        copy = 0
        while (
            remaining_mass := remaining_mass
            - math.exp(-rate) * rate**copy / math.factorial(copy)
        ) >= 0:
            copies.append(
                (spark_hash("qq", doc_hash, copy), doc["doc_id"], copy, doc["text"])
            )
            copy += 1
    expected = [(position, *row[1:]) for position, row in enumerate(sorted(copies))]
    epoch = balanced_source_mix(spark, get_sample_data_path("sf0.01"))
    assert collect_sorted_rows(epoch, "position", "doc_id", "copy", "text") == expected


def test_positions_follow_write_order_regardless_of_read_order(spark, tmp_path):
    df = (
        spark.range(0, 3000, numPartitions=12)
        .filter("id % 250 < id DIV 20")
        .withColumn("position", F.lit("old"))
    )
    df.write.option("maxRecordsPerFile", 100).parquet(str(tmp_path / "epoch"))
    expected = list(enumerate(row.id for row in df.collect()))
    reloaded_df = with_positions(spark.read.parquet(str(tmp_path / "epoch")))
    assert (
        collect_sorted_rows(reloaded_df, "position", "id")
        == collect_sorted_rows(with_positions(df), "position", "id")
        == expected
    )
    odd_id_rows = collect_sorted_rows(
        with_positions(
            spark.read.parquet(str(tmp_path / "epoch")).filter("id % 2 = 1")
        ),
        "position",
        "id",
    )
    assert list(dict(odd_id_rows).values()) == [
        row_id for _, row_id in expected if row_id % 2
    ]
    assert (
        "SortMergeJoin" not in get_query_plan(reloaded_df)
        and with_positions(df.limit(0)).count() == 0
    )


def test_upsamples_single_document_thousands_of_times(corpus):
    docs = corpus.withColumn("source", F.expr("if(doc_id = 7, 'rare', 'common')"))
    mixed_df = mix_sources(docs, {"rare": 1}, copy_column="copy")
    row_count, distinct_count, max_copy = mixed_df.agg(
        F.count("*"), F.countDistinct("copy"), F.max("copy")
    ).first()
    assert (
        row_count == distinct_count == max_copy + 1 == pytest.approx(20_000, rel=0.03)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = make_documents_df(
        spark, texts, doc_id=[None, None, *range(len(texts) - 4), 99, 99]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("rate", "doc", "copies", "place", "copy")}
    )
    mixed_df = mix_sources(docs, epochs=30)
    assert mixed_df.columns == docs.columns and set(
        collect_sorted_rows(mixed_df)
    ) == set(collect_sorted_rows(docs))
    assert mixed_df.filter("doc_id = 99").count() % 2 == 0
    assert mix_sources(make_documents_df(spark, [])).count() == 0


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError):
        mix_sources(corpus, {"web": -1})
