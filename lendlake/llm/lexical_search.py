"""Ranked lexical search: integer BM25, computed as a maximum inner product search over norm buckets.

A document is a vector of per-term impact scores, which increase with term frequency and decrease with
document length. A query is a vector of term weights. The corpus is scanned once per query block, keeping
only that block's terms. Each task sorts its vectors by norm and searches them bucket by bucket
(:mod:`lendlake.llm.norm_buckets`). Only term counts and each task's top-k hits are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import union_by_name
from lendlake.llm.norm_buckets import SparseVectors, TopKScores
from lendlake.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
)
from lendlake.llm.tasks import (
    make_sliced_udf,
    iter_slices,
    sanitize_text,
    expand_struct,
)
from lendlake.storage.workspace import materialize

# BM25's k1 in tenths and b in hundredths.
SATURATION = 8
LENGTH_NORM_PERCENT = 75

QUERY_BLOCK_BYTES = 4 * 1024 * 1024
BUCKET_ENTRIES = 2**17

# Task memory a query needs in addition to its text: one score and one id per hit.
_BYTES_PER_HIT = 16
_MERGE_TASKS = 256

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_IS_TERM_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    block_bytes: int = QUERY_BLOCK_BYTES,
    bucket_entries: int = BUCKET_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` of ``docs`` for each item, as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Let N be the number of documents with any terms, L the total term count and n a document's term count. A term
    with document frequency df has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``. At term frequency tf, its impact
    is ``10^9 tf div (1000 tf + 8 (25 + 75 n N div L))``. The score sums weight times impact over the item's terms,
    including repeats. Only positive scores are returned, with ties broken by ascending ``doc_id``.

    Texts are not truncated; very long ones use about 15 bytes of memory per input byte. Null and empty texts
    have no terms, and documents with a null id are ignored. Duplicate documents each count, while items are
    deduplicated. Different texts with the same (or a null) ``item_id`` are ranked separately. If either input is
    empty, so is the result. No other columns are read. ``block_bytes`` and ``bucket_entries`` never affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    distinct_items = items.select("item_id", sanitize_text().alias("text")).distinct()
    queries = materialize(
        distinct_items.withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    total_bytes = (
        queries.agg(F.sum(F.octet_length("text") + _BYTES_PER_HIT * k)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    query_blocks = (
        queries.filter(f"pmod(xxhash64(query), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    )
    hits = union_by_name(
        *(
            _search_query_block(
                corpus, block.select("query", "text").toArrow(), k, bucket_entries
            )
            for block in query_blocks
        )
    )
    # Every search task emits hits for every query, so take a salted top-k before shuffling a query's hits to one task.
    partial_top_k = _top_k_per_group(
        hits, k, f"query, pmod(xxhash64(doc_id), {_MERGE_TASKS})"
    ).drop("rank")
    return (
        _top_k_per_group(partial_top_k, k, "query")
        .join(queries, "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def split_terms(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize ``texts``, lower-casing ASCII letters, and return the flattened terms and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    in_term = _IS_TERM_BYTE[data]
    continues_term = np.concatenate([[False], in_term[1:] & in_term[:-1], [False]])[
        : len(data) + 1
    ]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
    return to_binary_array(
        _LOWER_CASE[data[in_term]], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def term_frequencies(
    terms: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> SparseVectors:
    """Count each ``vocabulary`` term per text, where ``offsets`` delimits the texts in ``terms``."""
    term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    packed_keys, counts = np.unique(
        (text_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return SparseVectors(
        packed_keys.astype(np.int32),
        counts,
        np.searchsorted(packed_keys >> 32, np.arange(len(offsets))),
    )


def _search_query_block(
    corpus: DataFrame, block: pa.Table, k: int, bucket_entries: int
) -> DataFrame:
    """Return each task's top ``k`` hits per query in ``block``. The block size bounds all broadcast data."""
    sc = corpus.sparkSession.sparkContext
    terms, offsets = split_terms(block["text"].combine_chunks())
    vocabulary = terms.unique()
    term_counts = materialize(
        _count_terms(corpus, sc.broadcast(vocabulary)), "term-counts"
    )
    n_docs, n_terms = term_counts.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(1))
    ).first()
    query_tf = term_frequencies(terms, offsets, vocabulary)
    weights = (
        query_tf.values
        * _term_weights(term_counts, n_docs, len(vocabulary))[query_tf.coordinates]
    )
    queries = sc.broadcast(
        (
            block["query"].to_numpy(),
            SparseVectors(query_tf.coordinates, weights, query_tf.bounds),
        )
    )
    search = partial(
        _search_partition,
        queries=queries,
        dimensions=len(vocabulary),
        k=k,
        bucket_entries=bucket_entries,
    )
    sorted_vectors = _impact_vectors(term_counts, n_docs, n_terms).sortWithinPartitions(
        F.desc("length")
    )
    return sorted_vectors.mapInArrow(search, "query long, doc_id long, score long")


def _count_terms(corpus: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the term count ``n``, in-vocabulary ``terms`` and their ``counts`` for each document that has terms."""

    def count_batch(texts: pa.Array) -> pa.StructArray:
        terms, offsets = split_terms(texts)
        doc_tf = term_frequencies(terms, offsets, vocabulary.value)
        list_arrays = (
            pa.ListArray.from_arrays(doc_tf.bounds, values)
            for values in (doc_tf.coordinates, np.int32(doc_tf.values))
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), *list_arrays], ["n", "terms", "counts"]
        )

    count_udf = make_sliced_udf(
        corpus.sparkSession,
        count_batch,
        "struct<n: long, terms: array<int>, counts: array<int>>",
    )
    return expand_struct(corpus, count_udf("text")).drop("text").filter("n > 0")


def _term_weights(term_counts: DataFrame, n_docs: int, dimensions: int) -> np.ndarray:
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(dimensions, np.int64)
    for term_id, doc_freq in zip(*doc_freqs.to_pydict().values(), strict=True):
        weights[term_id] = math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )
    return weights


def _impact_vectors(term_counts: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    relative_length = f"{100 - LENGTH_NORM_PERCENT} + CAST({LENGTH_NORM_PERCENT} * n AS DECIMAL(18, 0)) * {n_docs}L DIV {n_terms}L"
    return (
        term_counts.filter("size(terms) > 0")
        # explode() stops the optimiser from inlining the division into the lambda, where it would run once per term.
        .selectExpr(
            "*", f"explode(array({SATURATION} * ({relative_length}))) AS damping"
        )
        .selectExpr(
            "*",
            "transform(counts, tf -> int(1000000000L * tf DIV (1000L * tf + damping))) AS impacts",
        )
        .selectExpr(
            "doc_id",
            "terms",
            "impacts",
            "sqrt(reduce(impacts, 0D, (sum, x) -> sum + 1D * x * x)) AS length",
        )
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    queries: Broadcast,
    dimensions: int,
    k: int,
    bucket_entries: int,
) -> Iterator[pa.RecordBatch]:
    query_ids, query_vectors = queries.value
    top_k = TopKScores(query_vectors, dimensions, k)
    for batch in batches:
        for terms in iter_slices(batch["terms"], bucket_entries):
            bucket = batch[: len(terms)]
            batch = batch[len(terms) :]
            term_ids, offsets = flatten_lists(terms)
            impacts = SparseVectors(
                term_ids.to_numpy(), bucket["impacts"].flatten().to_numpy(), offsets
            )
            top_k.visit(
                bucket["doc_id"].to_numpy(), impacts, bucket["length"].to_numpy()
            )
    is_hit = top_k.scores > 0
    hits = [
        np.repeat(query_ids, is_hit.sum(axis=1)),
        top_k.ids[is_hit],
        top_k.scores[is_hit],
    ]
    yield pa.record_batch(hits, ["query", "doc_id", "score"])


def _top_k_per_group(hits: DataFrame, k: int, partition_by: str) -> DataFrame:
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id)"
    )
    return hits.selectExpr("*", f"{rank_expr} AS rank").filter(f"rank <= {k}")
