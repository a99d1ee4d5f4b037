"""Build a prefix trie of conversation turns and compute the tokens saved by deduplicating shared prefixes.

The trie is built bottom-up by truncation peeling (:mod:`lendlake.llm.peeling`). Text is read once and
never shuffled: each turn is reduced to a 128-bit digest and a token count. Three sources of skew are
handled without collecting their data in one place:

- A prefix shared by many conversations. Paths are sorted and split into blocks by size. Each block is
  peeled independently, and the few nodes that span a block boundary are aggregated afterwards.
- A conversation with many duplicates. These are aggregated into one row before the sort.
- A very long conversation. Depths are processed in bands, deepest first, and the root nodes of one band
  are unioned with the conversations that end in the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import aliased_columns, union_by_name
from lendlake.llm.peeling import DIGEST_BYTES, NODES_SCHEMA, SUM_COLUMNS, peel_blocks
from lendlake.llm.tasks import broadcast_if_within_limit, ship_package
from lendlake.operators.ordered import (
    previous_non_null,
    row_number,
    scan,
    next_non_null,
)
from lendlake.storage.workspace import materialize

BAND_TURNS = 16_384
MAX_BROADCAST_NODES = 500_000

EMPTY_SHA256 = hashlib.sha256().hexdigest()

# Ids of duplicate conversations are concatenated in runs, each covering an id range of this many bits.
_ID_RUN_BITS = 12
_ENDINGS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "n_convs": pa.int64(), "ends_sha256": pa.string()}
)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
    band_turns: int = BAND_TURNS,
) -> DataFrame:
    """Return one row per distinct conversation prefix, compared by ``role`` and ``text``, plus the root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list more ``conv_id``s, which
    are counted even without turns. A node's members are the conversations that start with its prefix. Each node has
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    the ``n_leaves`` of its subtree, and ``saved_tokens``: the subtree sum of each node's ``n_convs - 1`` times the
    ``tokens`` of its last turn, where ``tokens`` is a SQL expression over role and text. ``ends_sha256`` is the
    SHA-256 of the ascending, comma-separated ids of the members that end at the node.

    Turns are ordered by ``turn``, nulls first. Ties are broken by digest, so consistently across conversations, and
    a duplicate row counts as an extra turn. A null role or text is treated as empty, and rows with a null ``conv_id``
    are dropped. Text is never truncated, and no other columns are read. With no conversations the result is empty,
    without even a root. ``band_turns`` limits the turns held in one row and does not affect the result.
    """
    if band_turns < 1:
        raise ValueError("a band needs at least one turn")
    ship_package(turns.sparkSession)
    segments = materialize(
        _split_into_bands(
            _hash_and_number_turns(turns, tokens), conversations, band_turns
        ),
        "trie-pieces",
    )
    band_results, carried_roots = [], []
    for band in range(segments.agg(F.max("band")).first()[0] or 0, -1, -1):
        paths = _build_band_paths(segments, band)
        path_ends = union_by_name(
            _aggregate_endings(paths.filter(f"size(tokens) < {band_turns}")),
            *carried_roots,
        ).join(paths, "conv_id")
        nodes = _build_band_nodes(materialize(path_ends, "trie-tips"))
        carried_roots = [
            nodes.filter("depth = 0").select("conv_id", *SUM_COLUMNS, "ends_sha256")
        ]
        band_nodes = nodes.filter("depth > 0") if band else nodes
        band_results.append(
            band_nodes.withColumn("depth", F.col("depth") + band * band_turns)
        )
    return union_by_name(*band_results).fillna({"ends_sha256": EMPTY_SHA256})


def _digest_sql(expr: str) -> str:
    """Return a SQL expression for the SHA-256 of ``expr``, truncated to ``DIGEST_BYTES``."""
    return f"unhex(left(sha2({expr}, 256), {2 * DIGEST_BYTES}))"


def _hash_and_number_turns(turns: DataFrame, tokens: str) -> DataFrame:
    """Compute each turn's ``digest``, ``tokens`` and 1-based position (``place``) in its conversation."""
    normalized = turns.filter("conv_id IS NOT NULL").select(
        *aliased_columns(
            conv_id="bigint(conv_id)",
            turn="turn",
            role="coalesce(role, '')",
            text="coalesce(text, '')",
        )
    )
    digest_expr = _digest_sql("concat(octet_length(role), ':', role, text)")
    hashed = normalized.select(
        "conv_id",
        "turn",
        *aliased_columns(digest=digest_expr, tokens=f"coalesce(bigint({tokens}), 0)"),
    )
    # The row id breaks ties between duplicates, so even a conversation of identical rows can be sliced.
    materialized = materialize(
        hashed.withColumn("row", F.monotonically_increasing_id()), "trie-turns"
    )
    return scan(
        materialized, ["conv_id"], ["turn", "digest", "row"], {"place": row_number()}
    )


def _split_into_bands(
    numbered_turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Collect the turns' ``digests`` and ``tokens`` into one segment per conversation and ``band``.

    A conversation ends in the first band it does not fill, so its last segment may be empty.
    """
    band_expr = f"(place - 1) DIV {band_turns}"
    banded = numbered_turns.selectExpr(
        "*", f"explode(sequence({band_expr}, place DIV {band_turns})) AS band"
    )
    if conversations is not None:
        conversation_ids = conversations.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS band"
        )
        banded = union_by_name(banded, conversation_ids)
    sorted_turns_expr = f"sort_array(collect_list((place, digest, tokens)) FILTER (WHERE {band_expr} = band))"
    digests_expr = (
        "unhex(array_join(transform(turns.digest, digest -> hex(digest)), ''))"
    )
    grouped = banded.groupBy("conv_id", "band").agg(
        *aliased_columns(turns=sorted_turns_expr)
    )
    return grouped.select(
        "conv_id", "band", *aliased_columns(digests=digests_expr, tokens="turns.tokens")
    )


def _build_band_paths(segments: DataFrame, band: int) -> DataFrame:
    """Build a ``path`` for each segment in a band: one digest of all earlier turns, then the segment's digests."""
    band_segments = segments.filter(f"band = {band}")
    if band:
        earlier_segments = (
            segments.filter(f"band < {band}")
            .join(band_segments, "conv_id", "left_semi")
            .groupBy("conv_id")
        )
        prefix_expr = "array_join(sort_array(collect_list((band, sha2(digests, 256) AS piece))).piece, '')"
        band_segments = band_segments.join(
            earlier_segments.agg(*aliased_columns(earlier=prefix_expr)), "conv_id"
        )
    else:
        band_segments = band_segments.withColumn("earlier", F.lit(""))
    return band_segments.select(
        "conv_id",
        "band",
        "tokens",
        *aliased_columns(path=f"concat({_digest_sql('earlier')}, digests)"),
    )


def _aggregate_endings(paths: DataFrame) -> DataFrame:
    """Aggregate the conversations that end on each path into their minimum ``conv_id``, count and id digest.

    SHA-256 must be computed sequentially, so the ids are first sorted and concatenated in bounded runs in
    parallel. The runs are then streamed through the hash without being buffered.
    """
    runs = paths.groupBy(
        *aliased_columns(
            ending=_digest_sql("path"), run=f"shiftright(conv_id, {_ID_RUN_BITS})"
        )
    ).agg(
        *aliased_columns(
            first="min(conv_id)",
            size="count(*)",
            ids="concat_ws(',', sort_array(collect_list(conv_id)))",
        )
    )
    sorted_runs = (
        runs.drop("run").repartition("ending").sortWithinPartitions("ending", "first")
    )
    endings = sorted_runs.mapInArrow(
        _hash_id_runs, "conv_id long, n_convs long, ends_sha256 string"
    )
    return endings.withColumns(
        {
            name: F.lit(0).cast("long")
            for name in SUM_COLUMNS
            if name not in endings.columns
        }
    )


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_runs(runs: Iterator[tuple]) -> tuple[int, int, str]:
        _, min_conv_id, n_convs, ids = next(runs)
        digest = hashlib.sha256(ids.encode())
        for _, _, size, ids in runs:
            digest.update(f",{ids}".encode())
            n_convs += size
        return min_conv_id, n_convs, digest.hexdigest()

    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    for endings in batched(
        (aggregate_runs(runs) for _, runs in groupby(rows, itemgetter(0))), 10_000
    ):
        yield pa.record_batch(list(zip(*endings, strict=True)), schema=_ENDINGS_SCHEMA)


def _build_band_nodes(path_ends: DataFrame) -> DataFrame:
    """Build the trie nodes for one band's distinct paths, aggregating the nodes that span multiple blocks."""
    with_neighbours = scan(
        path_ends,
        ["band"],
        ["path"],
        {"before": previous_non_null("path"), "after": next_non_null("path")},
    )
    block_nodes = materialize(
        with_neighbours.mapInArrow(peel_blocks, NODES_SCHEMA), "trie-nodes"
    )
    min_columns = ("conv_id", "depth", "parent_conv_id", "parent_key", "ends_sha256")
    aggregations = {
        **{name: f"min({name})" for name in min_columns},
        **{name: f"sum({name})" for name in SUM_COLUMNS},
    }
    shared_nodes = materialize(
        block_nodes.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*aliased_columns(**aggregations)),
        "trie-shared",
    )
    nodes = union_by_name(block_nodes.filter("key IS NULL"), shared_nodes)
    parents = broadcast_if_within_limit(
        shared_nodes.selectExpr("key AS parent_key", "conv_id AS parent_conv_id"),
        MAX_BROADCAST_NODES,
    )
    resolved_nodes = nodes.drop("parent_conv_id").join(parents, "parent_key")
    return union_by_name(nodes.filter("parent_key IS NULL"), resolved_nodes).drop(
        "key", "parent_key"
    )
