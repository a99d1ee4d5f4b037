"""Exact top-k search by integer inner product, using block-max pruning.

The index splits the vectors, in id order, into small blocks. Each block stores its vectors (the forward
index) and the maximum of each term, where a term is a signed dimension. A query's upper bound for a
block is the sum of its term weights times those maxima. Blocks are scored in descending order of upper
bound, until the bounds fall below the query's k-th score.

Consecutive blocks form segments, segments form shards (``shelf``), and queries form batches. Each task searches
one shard for one batch (a tile), so its memory use is independent of data size and it emits at most k rows per query.
Vectors are shuffled as the narrowest integer type that fits. A query that is itself in the index first scores
its own block and uses the k-th score as its initial threshold (``floor``). Segment-level maxima, a tiny fraction
of the index, are then used for routing: a query is sent only to shards that may reach its threshold, and a shard
is replicated only for batches that contain such a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlake.functions.columns import aliased_columns
from lendlake.llm.ragged import lengths_to_offsets, flatten_lists
from lendlake.llm.tasks import (
    broadcast_if_within_limit,
    find_run_offsets,
    ship_package,
    force_repartition,
)
from lendlake.llm.vectors import is_finite_vector
from lendlake.storage.workspace import materialize

# Maximum number of vector components per shard or query batch: 32 MB as doubles.
TILE_COMPONENTS = 2**22
MAX_BROADCAST_TILES = 2_000_000

# ``overflow`` is the sort key for scores that were clamped to the int64 limits.
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "overflow": pa.binary(),
    }
)
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_OVERFLOW_BYTES = 272
_INT64_INFO = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_BOUNDS_PER_BATCH = 2 * 1024 * 1024
_HITS_AT_ONCE = 256 * 1024


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` quantized as floor(scale * x), stored as doubles to avoid overflow.

    Rows with a null id, a null ``embedding``, or a null or non-finite component are dropped.
    """
    scaled_expr = f"double(x) * {scale}"
    quantized_expr = f"transform(embedding, x -> if(abs({scaled_expr}) < 1e18, double(floor({scaled_expr})), {scaled_expr})) AS vector"
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return df.where(
        F.isnotnull("vec_id") & is_finite_vector("embedding", scale)
    ).selectExpr("vec_id", quantized_expr)


def build_block_index(
    vectors: DataFrame, block_rows: int = 16, segment_rows: int = 8192
) -> DataFrame:
    """Build and materialize an index with one row per block. ``vectors`` is the output of :func:`quantize`."""
    ship_package(vectors.sparkSession)
    vectors, n_vectors, _ = _downcast_vectors(vectors)
    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"segment int, vec_ids array<long>, forward array<{vector_type}>, maxima {vector_type}, minima {vector_type}"
    partitioned = vectors.repartitionByRange(
        max(1, math.ceil(n_vectors / segment_rows)), "vec_id"
    )
    blocks = partitioned.sortWithinPartitions("vec_id").mapInArrow(
        lambda batches: _build_blocks(batches, block_rows), schema
    )
    return materialize(blocks, "block-index")


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 10, batch_rows: int | None = None
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    A query never matches its own id, and returns all other vectors if there are fewer than ``k``. Ties go to
    the smaller id. Shorter vectors are zero-padded. Ranking uses exact scores, but the returned scores are
    clamped to the int64 range. Duplicate rows are separate candidates, and queries with the same id share
    one result list. Other columns are ignored. The result is empty if ``index`` or ``queries`` is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks, routed_queries = assign_search_tiles(index, queries, k, batch_rows)
    hits = _search_tiles(blocks, routed_queries, ("shelf", "batch"), k)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.desc("overflow"), "vec_id"
        )
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def assign_search_tiles(
    index: DataFrame, queries: DataFrame, k: int, batch_rows: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks and queries to shuffle, replicated for each (``shelf``, ``batch``) tile that needs them."""
    ship_package(index.sparkSession)
    queries, n_queries, dimensions = _downcast_vectors(
        materialize(queries.select("vec_id", "vector"), "queries")
    )
    n_batches = max(
        1,
        math.ceil(
            n_queries / (batch_rows or max(1, TILE_COMPONENTS // (dimensions + 3 * k)))
        ),
    )
    stats_exprs = (
        "max(segment) + 1",
        "sum(size(vec_ids) * size(maxima))",
        "max(size(maxima))",
    )
    n_segments, n_components, index_dimensions = (
        max(1, n or 0) for n in index.selectExpr(*stats_exprs).first()
    )
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        n_segments,
        math.ceil(max(n_components / TILE_COMPONENTS, parallelism / n_batches)),
    )
    sharded_index = index.selectExpr(
        "*", f"int(bigint(segment) * {n_shards} DIV {n_segments}) AS shelf"
    )

    # Range-partition by id, since queries with adjacent ids are likely to need the same shards.
    queries_with_thresholds = queries.join(
        materialize(_initial_score_thresholds(index, queries, k), "floors"),
        "vec_id",
        "left",
    )
    batched_queries = queries_with_thresholds.repartitionByRange(
        n_batches, "vec_id"
    ).withColumn("batch", F.spark_partition_id())
    n_shard_groups = math.ceil(2 * n_segments * index_dimensions / TILE_COMPONENTS)
    routes = materialize(
        _route_queries(
            sharded_index,
            materialize(batched_queries, "batches"),
            n_batches,
            n_shard_groups,
        ),
        "routes",
    )
    routed_queries = routes.selectExpr(
        "vec_id", "vector", "floor", "batch", "explode(shelves) AS shelf"
    )
    required_tiles = materialize(
        routed_queries.select("shelf", "batch").distinct(), "tiles"
    )
    return (
        sharded_index.join(
            broadcast_if_within_limit(required_tiles, MAX_BROADCAST_TILES), "shelf"
        ),
        routed_queries,
    )


class Segment:
    """An in-memory index segment holding each block's vector ids, forward index and term maxima."""

    def __init__(self, blocks: pa.Table) -> None:
        ids, offsets = flatten_lists(blocks["vec_ids"].combine_chunks())
        vectors = _to_padded_matrix(blocks["forward"].combine_chunks().flatten())
        self.dimensions = vectors.shape[1]
        self.ids = np.split(ids.to_numpy(), offsets[1:-1])
        self.forward = np.split(vectors, offsets[1:-1])
        maxima, minima = (
            _to_padded_matrix(blocks[name].combine_chunks(), self.dimensions)
            for name in ("maxima", "minima")
        )
        self.term_maxima = np.hstack([maxima, -minima])
        self.largest = float(np.abs(self.term_maxima).max(initial=0))
        self.blocks_scored = 0

    def top_k(
        self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the query row, vector id and score of each query's top ``k`` hits at or above its threshold.

        Each query scans blocks by descending upper bound, in rounds that double in size. Its threshold starts
        at ``floors`` and rises to its k-th score after each round. A block whose bound equals the threshold is
        still scored, since it may win the tie-break. Each round uses one matrix multiplication per scored block.
        """
        fits_doubles = (
            self.largest * float(np.abs(queries).sum(axis=1).max())
            < _MAX_EXACT_DOUBLE_INT
        )
        inner_products = (
            _float_inner_products if fits_doubles else _exact_inner_products
        )
        upper_bounds = inner_products(
            self.term_maxima, np.hstack([queries, -queries]).clip(min=0)
        )
        rounds = _assign_search_rounds(upper_bounds)
        accumulator = _TopKAccumulator(query_ids, floors, k)
        for round_idx in range(len(upper_bounds).bit_length()):
            should_score = (rounds == round_idx) & (upper_bounds >= accumulator.floors)
            for block in np.flatnonzero(should_score.any(axis=1)):
                rows = np.flatnonzero(should_score[block])
                accumulator.offer(
                    rows,
                    self.ids[block],
                    inner_products(queries[rows], self.forward[block]),
                )
                self.blocks_scored += len(rows)
            accumulator.settle()
        return accumulator.hits


class _TopKAccumulator:
    """Tracks each query's running top ``k`` ``hits``, and the score threshold and tie-break id for new candidates."""

    def __init__(self, query_ids: np.ndarray, floors: np.ndarray, k: int) -> None:
        self.own_ids, self.k = query_ids, k
        self.floors = floors.copy()
        self.last_ids = np.full(len(floors), _INT64_INFO.max)
        self.hits = np.empty((3, 0), np.int64)
        self._offered, self._n_offered = [], 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer the entries of ``scores`` (query ``rows`` by vector ``ids``) that could enter the top k."""
        row, column = np.divmod(
            np.flatnonzero(scores >= self.floors[rows, None]), len(ids)
        )
        rows = rows[row]
        ids = ids[column]
        scores = scores[row, column]
        is_candidate = (ids != self.own_ids[rows]) & (
            (scores > self.floors[rows]) | (ids <= self.last_ids[rows])
        )
        self.add(np.array([rows, ids, scores])[:, is_candidate])

    def add(self, hits: np.ndarray) -> None:
        """Buffer candidate hits (query rows, vector ids, scores), merging them when the buffer is full."""
        self._offered.append(hits)
        self._n_offered += hits.shape[1]
        if self._n_offered > _HITS_AT_ONCE:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the top k and update the score thresholds."""
        hits = np.hstack([self.hits, *self._offered])
        rows, ids, scores = hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        rows, self.floors = rows.astype(int), self.floors.astype(
            np.result_type(self.floors, scores)
        )
        rank = np.arange(1, len(rows) + 1) - lengths_to_offsets(np.bincount(rows))[rows]
        is_kth = rank == self.k
        self.floors[rows[is_kth]], self.last_ids[rows[is_kth]] = (
            scores[is_kth],
            ids[is_kth],
        )
        self.hits, self._offered, self._n_offered = hits[:, rank <= self.k], [], 0


def _assign_search_rounds(upper_bounds: np.ndarray) -> np.ndarray:
    """Assign a round per block and query: 0 for the query's highest bound, 1 for the next two, 2 for the next four."""
    rounds = np.empty(upper_bounds.T.shape, np.int8)
    np.put_along_axis(
        rounds,
        np.argsort(~upper_bounds.T),
        np.log2(np.arange(1, len(upper_bounds) + 1)).astype(np.int8),
        axis=1,
    )
    return rounds.T.copy()


def _float_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.T).astype(np.int64)


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to Python integers only where doubles could lose precision."""
    with np.errstate(over="ignore", invalid="ignore"):
        is_large = np.abs(left) @ np.abs(right).T >= _MAX_EXACT_DOUBLE_INT
        products = np.where(is_large, 0, left @ right.T).astype(np.int64).astype(object)
    for row, column in np.argwhere(is_large):
        products[row, column] = math.sumprod(
            map(int, left[row]), map(int, right[column])
        )
    return products


def _downcast_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return ``vectors`` cast to the narrowest type that fits, with the row count and maximum vector length."""
    stats_exprs = (
        "count(*)",
        "max(size(vector))",
        "max(greatest(array_max(vector), -array_min(vector)))",
    )
    n_vectors, dimensions, max_abs = vectors.selectExpr(*stats_exprs).fillna(0).first()
    element_type = (
        "smallint" if max_abs < 2**15 else "int" if max_abs < 2**31 else "double"
    )
    return (
        vectors.select("vec_id", F.col("vector").cast(f"array<{element_type}>")),
        n_vectors,
        dimensions,
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.arange(0, len(batch), block_rows, dtype=np.int32)
        offsets = pa.array([*starts, len(batch)], pa.int32())
        vectors = _to_padded_matrix(batch["vector"])
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(starts), TaskContext.get().partitionId(), np.int32
                ),
                "vec_ids": pa.ListArray.from_arrays(offsets, batch["vec_id"]),
                "forward": pa.ListArray.from_arrays(offsets, batch["vector"]),
                "maxima": pa.array(
                    list(np.maximum.reduceat(vectors, starts)), _DOUBLE_LIST_TYPE
                ).cast(batch["vector"].type),
                "minima": pa.array(
                    list(np.minimum.reduceat(vectors, starts)), _DOUBLE_LIST_TYPE
                ).cast(batch["vector"].type),
            }
        )


def _initial_score_thresholds(
    index: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Compute a lower bound (``floor``) on each indexed query's k-th score from the blocks that contain queries."""
    vector_locations = index.selectExpr(
        "explode(vec_ids) AS vec_id", "segment", "vec_ids[0] AS first_id"
    )
    locations_by_query = vector_locations.join(queries, "vec_id", "left_semi").groupBy(
        "vec_id"
    )
    query_locations = materialize(
        locations_by_query.agg(F.expr("min((segment, first_id)) AS home")).select(
            "vec_id", "home.*"
        ),
        "homes",
    )
    query_blocks = index.selectExpr("*", "vec_ids[0] AS first_id").join(
        query_locations, ["segment", "first_id"], "left_semi"
    )
    indexed_queries = queries.join(query_locations, "vec_id").selectExpr(
        "*", "bigint(NULL) AS floor"
    )
    initial_hits = _search_tiles(query_blocks, indexed_queries, ["segment"], k)
    kth_score = F.expr(
        f"if(count(*) >= {k}, nullif(min(score), {_INT64_INFO.min}), NULL) AS floor"
    )
    return initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)


def _route_queries(
    sharded_index: DataFrame,
    batched_queries: DataFrame,
    batches: int,
    n_shard_groups: int,
) -> DataFrame:
    """Add the shards (``shelves``) each query must search, using one task per batch and shard group (``aisle``)."""
    bounds = sharded_index.select("segment", "shelf", "maxima", "minima")
    bounds = bounds.mapInArrow(
        lambda blocks: map(_aggregate_segment_bounds, blocks), bounds.schema
    )
    bounds = bounds.select(
        "*",
        *aliased_columns(
            aisle=f"shelf % {n_shard_groups}",
            batch=f"explode(sequence(0, {batches - 1}))",
        ),
    )
    replicated_queries = batched_queries.selectExpr(
        "*", f"explode(sequence(0, {n_shard_groups - 1})) AS aisle"
    )
    return _tiles(bounds, replicated_queries, "aisle", "batch").applyInArrow(
        _route_query_batch, f"{replicated_queries.schema.toDDL()}, shelves array<int>"
    )


def _aggregate_segment_bounds(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate consecutive ``blocks`` of the same segment into one row of maxima and minima."""
    starts = find_run_offsets(blocks["segment"])[:-1]
    bounds = [
        pa.array(
            list(ufunc.reduceat(_to_padded_matrix(blocks[name]), starts)),
            _DOUBLE_LIST_TYPE,
        ).cast(blocks[name].type)
        for name, ufunc in (("maxima", np.maximum), ("minima", np.minimum))
    ]
    return pa.record_batch(
        [*blocks.select(["segment", "shelf"]).take(starts).columns, *bounds],
        blocks.column_names,
    )


def _route_query_batch(segments: pa.Table, queries: pa.Table) -> pa.Table:
    """Add the shards (``shelves``) where a segment's bound reaches the query's threshold, within rounding error."""
    if not len(segments) or not len(queries):
        return queries.append_column(
            "shelves", pa.nulls(len(queries), pa.list_(pa.int32()))
        )
    segments = segments.sort_by("shelf")
    shard_ids, starts = np.unique(segments["shelf"].to_numpy(), return_index=True)
    maxima, minima = (
        _to_padded_matrix(segments[name].combine_chunks())
        for name in ("maxima", "minima")
    )
    term_maxima = np.hstack([maxima, -minima])
    routes = []
    tolerance = (
        (term_maxima.shape[1] + 2)
        * np.finfo(float).eps
        * np.abs(term_maxima).max(axis=1, initial=0)
    )
    for chunk in queries.to_batches(max(1, _MAX_BOUNDS_PER_BATCH // len(segments))):
        vectors = _to_padded_matrix(chunk["vector"], maxima.shape[1])
        thresholds = chunk["floor"].to_numpy(zero_copy_only=False)
        weights = np.hstack([vectors, -vectors]).clip(min=0)
        # A null threshold (NaN) or an overflowed bound never prunes a segment.
        with np.errstate(over="ignore", invalid="ignore"):
            upper_bounds = weights @ term_maxima.T + np.outer(
                weights.sum(axis=1), tolerance
            )
            is_pruned = np.isfinite(upper_bounds) & (upper_bounds < thresholds[:, None])
        should_search = ~np.logical_and.reduceat(is_pruned, starts, axis=1)
        offsets = lengths_to_offsets(should_search.sum(axis=1)).astype(np.int32)
        routes.append(
            pa.ListArray.from_arrays(offsets, shard_ids[np.nonzero(should_search)[1]])
        )
    return queries.append_column("shelves", pa.chunked_array(routes))


def _search_tiles(
    blocks: DataFrame, queries: DataFrame, tile: Sequence[str], k: int
) -> DataFrame:
    """Cogroup blocks and queries on the ``tile`` columns and return each query's top ``k`` hits per group."""
    tiles = _tiles(blocks, queries, *tile)
    return tiles.applyInArrow(
        lambda tile_blocks, tile_queries: _search_segments(
            tile_blocks, tile_queries, k
        ),
        from_arrow_schema(_HITS_SCHEMA),
    )


def _tiles(index: DataFrame, queries: DataFrame, *tile: str) -> PandasCogroupedOps:
    return (
        force_repartition(index, *tile)
        .groupBy(*tile)
        .cogroup(force_repartition(queries, *tile).groupBy(*tile))
    )


def _search_segments(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Search the segments sequentially, carrying each query's updated score threshold to the next segment."""
    if not len(blocks) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    blocks = blocks.sort_by("segment")
    offsets = find_run_offsets(blocks["segment"].combine_chunks())
    segments = [Segment(blocks[start:end]) for start, end in pairwise(offsets)]
    hit_tables = []
    dimensions = max(segment.dimensions for segment in segments)
    max_abs = max(segment.largest for segment in segments)
    for chunk in queries.to_batches(
        max(1, _MAX_BOUNDS_PER_BATCH // np.diff(offsets).max())
    ):
        vectors = _to_padded_matrix(chunk["vector"], dimensions)
        query_ids = chunk["vec_id"].to_numpy()
        min_score = -int(max_abs) * int(np.abs(vectors).max(initial=0)) * dimensions
        thresholds = [
            min_score if threshold is None else threshold
            for threshold in chunk["floor"].to_pylist()
        ]
        accumulator = _TopKAccumulator(
            query_ids,
            np.array(thresholds, object if min_score < _INT64_INFO.min else np.int64),
            k,
        )
        for segment in segments:
            accumulator.add(
                segment.top_k(
                    vectors[:, : segment.dimensions], query_ids, accumulator.floors, k
                )
            )
            accumulator.settle()
        hit_tables.append(
            _build_hits_table(
                query_ids[accumulator.hits[0].astype(int)], *accumulator.hits[1:]
            )
        )
    return pa.concat_tables(hit_tables)


def _build_hits_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    clamped_scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    overflow = [None] * len(scores)
    for hit_idx in np.flatnonzero(
        (clamped_scores == _INT64_INFO.min) | (clamped_scores == _INT64_INFO.max)
    ):
        overflow[hit_idx] = (
            int(scores[hit_idx]) + 2 ** (8 * _OVERFLOW_BYTES - 1)
        ).to_bytes(_OVERFLOW_BYTES)
    return pa.table(
        [query_ids, ids.astype(np.int64), clamped_scores, overflow], schema=_HITS_SCHEMA
    )


def _to_padded_matrix(
    vectors: pa.ListArray, dimensions: int | None = None
) -> np.ndarray:
    """Convert ``vectors`` to a matrix, zero-padded or truncated to ``dimensions`` (default: the maximum length)."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(lengths.max(), dimensions or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix[:, :dimensions]
