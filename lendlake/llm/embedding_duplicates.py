"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Each label's vectors are sorted to keep similar directions together, then split into size-bounded blocks,
each with its own tree. Neighbouring roots are grouped under parent nodes, up to a single node per label.
Traversal starts from that node in Spark, with a join per level, and expands only the node pairs whose
covering radii allow a link. Block pairs that are fully linked or have no links can therefore be resolved
without shuffling vectors. Neighbouring blocks form shards, and one task traverses the remaining pairs between
two shards, so a tree is shuffled once per shard that needs it. This spreads a large label or duplicate group
over many tasks, and links within a dense cluster are counted rather than enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import aliased_columns, union_by_name
from lendlake.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_linked_nodes,
)
from lendlake.llm.tasks import find_run_offsets, ship_package, force_repartition
from lendlake.llm.vectors import is_finite_vector
from lendlake.operators.graph import connected_components
from lendlake.operators.ordered import row_number, scan
from lendlake.storage.workspace import materialize

BLOCK_ROWS = 4096
FAN_OUT = 64
SHARD_BYTES = 24 * 1024 * 1024

_BLOCK_SCHEMA = (
    "space string, ids array<long>, centre array<double>, radius double, tree binary"
)
_ORTHANT = (
    "aggregate(slice(vector, 1, 62), 0L, (code, x) -> 2 * code + if(x > 0, 1, 0))"
)


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest connected id) and a ``kept`` flag for each ``vec_id``.

    Two rows are linked if they share a non-null ``label`` and the double-precision cosine similarity of their
    ``embedding`` values is at least ``threshold``. Vectors that are null, empty or zero, or contain a null or
    non-finite element, have no links, and vectors of different lengths never link. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the row with the greatest label and vector.
    Other columns are ignored, and empty input gives empty output.
    """
    vectors = _deduplicate_by_id(embeddings)
    blocks = _build_blocks(vectors, block_rows)
    pairs = _find_candidate_block_pairs(blocks, threshold)
    traversed_counts = _traverse_block_pairs(
        pairs.filter("NOT whole"),
        blocks,
        threshold,
        _aggregate_links,
        "vec_id long, links long, anchor long",
    )

    fully_linked_pairs = pairs.filter("whole")
    sides_expr = "array_distinct(array((a AS block, b_size AS partners), (b AS block, a_size AS partners)))"
    block_links = fully_linked_pairs.selectExpr(
        f"inline({sides_expr})", "int(a = b) AS itself"
    ).groupBy("block")
    block_links = block_links.agg(F.expr("sum(partners - itself) AS links"))
    fully_linked_counts = blocks.join(block_links, "block").selectExpr(
        "explode(ids) AS vec_id", "links", "block AS anchor"
    )

    link_counts = materialize(
        union_by_name(traversed_counts, fully_linked_counts), "vector-links"
    )
    edges = union_by_name(
        link_counts.selectExpr("vec_id AS a", "anchor AS b"),
        fully_linked_pairs.select("a", "b"),
    )
    partial_results = union_by_name(
        vectors.selectExpr("vec_id", "0L AS links", "vec_id AS reached"),
        link_counts.select("vec_id", "links"),
        connected_components(edges).toDF("vec_id", "reached"),
    )
    result = partial_results.groupBy("vec_id").agg(
        F.sum("links").alias("n_links"), F.min("reached").alias("component_id")
    )
    return result.withColumn("kept", F.expr("vec_id = component_id"))


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each pair linked by :func:`find_embedding_duplicates` once, as ids ``a`` < ``b``.

    A group of n duplicates produces about n^2 / 2 pairs.
    """
    blocks = _build_blocks(_deduplicate_by_id(embeddings), block_rows)
    return _traverse_block_pairs(
        _find_candidate_block_pairs(blocks, threshold),
        blocks,
        threshold,
        _list_pairs,
        "a long, b long",
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per id, shuffling the vectors only if there are duplicate ids."""
    columns = (
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    df = embeddings.filter("vec_id IS NOT NULL").selectExpr(*columns)
    if df.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy("vec_id")
        .agg(*aliased_columns(content="max((label, vector))"))
        .select("vec_id", "content.*")
    )


def _build_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Materialize one row per ``block``, keyed by its root's id. Blocks are only compared within a ``space``."""
    ship_package(vectors.sparkSession)

    def build_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(find_run_offsets(batch["space"])):
                offsets = (
                    np.linspace(start, end, -((start - end) // block_rows) + 1)
                    .round()
                    .astype(int)
                )
                yield from (
                    _build_block(batch[block_start:block_end])
                    for block_start, block_end in pairwise(offsets)
                )

    valid_vectors = vectors.filter(
        is_finite_vector("vector")
        & F.expr("label IS NOT NULL AND exists(vector, x -> x != 0)")
    )
    keyed_vectors = valid_vectors.selectExpr(
        "concat(size(vector), ' ', label) AS space",
        f"{_ORTHANT} AS orthant",
        "vec_id",
        "vector",
    )
    sorted_vectors = keyed_vectors.repartitionByRange(
        "space", "orthant", "vec_id"
    ).sortWithinPartitions("space", "orthant", "vec_id")
    metadata_exprs = (
        "ids[0] AS block",
        "monotonically_increasing_id() AS place",
        "octet_length(tree) AS bytes",
    )
    return materialize(
        sorted_vectors.mapInArrow(build_partition_blocks, _BLOCK_SCHEMA).selectExpr(
            "*", *metadata_exprs
        ),
        "cover-trees",
    )


def _build_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    tree = CoverTree.build(
        rows["vec_id"].to_numpy(),
        rows["vector"].flatten().to_numpy().reshape(len(rows), -1),
    )
    centre = tree.vectors[0] / np.linalg.norm(tree.vectors[0])
    columns = {
        "ids": [tree.ids],
        "centre": [centre],
        "radius": tree.radius[:1],
        "tree": [tree.to_bytes()],
    }
    return pa.record_batch({"space": rows["space"][:1], **columns})


def _find_candidate_block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs ``a`` <= ``b`` that may contain a link; ``whole`` flags fully linked pairs."""
    top_level, *lower_levels = _build_tree_levels(blocks)
    pairs = top_level.selectExpr("space", "node AS one", "node AS other")
    for nodes in lower_levels:
        pairs = _close_children(pairs, nodes, threshold)
    block_pairs = pairs.selectExpr(
        "least(one.block, other.block) AS a",
        "greatest(one.block, other.block) AS b",
        "array(one.place, other.place) AS places",
        "if(a = one.block, one.size, other.size) AS a_size",
        "if(a = one.block, other.size, one.size) AS b_size",
        "excess <= -radii AS whole",
    )
    return materialize(block_pairs, "root-pairs")


def _build_tree_levels(blocks: DataFrame) -> list[DataFrame]:
    """Build each level's ``node`` rows and ``parent`` numbers, from a space's top node down to the block roots."""
    roots = blocks.selectExpr(
        "space", "block", "place", "size(ids) AS size", "centre", "radius"
    )
    roots = scan(roots, ["space"], ["place"], {"turn": row_number()})
    root_expr = "(turn - 1 AS number, centre, radius, block, place, size) AS node"
    parent_expr = f"node.number DIV {FAN_OUT} AS parent"
    levels = [materialize(roots.selectExpr("space", root_expr, parent_expr), "roots")]
    max_root_number = levels[0].agg(F.max("node.number")).first()[0] or 0
    radius_expr = f"max({_euclidean_distance('centre', 'node.centre')} + node.radius)"
    while len(levels) == 1 or max_root_number >= FAN_OUT ** (len(levels) - 1):
        parent_level = (
            levels[0]
            .selectExpr(
                "*",
                "first(node.centre) OVER (PARTITION BY space, parent ORDER BY node.number) AS centre",
            )
            .groupBy("space", F.col("parent").alias("number"))
            .agg(*aliased_columns(centre="first(centre)", radius=radius_expr))
        )
        levels.insert(
            0,
            parent_level.selectExpr(
                "space", "(number, centre, radius) AS node", parent_expr
            ),
        )
    return levels


def _close_children(
    pairs: DataFrame, children: DataFrame, threshold: float
) -> DataFrame:
    """Expand node ``pairs``, ordered ``one`` <= ``other``, into the child pairs that may contain a link."""
    left = children.selectExpr("space", "parent AS row", "node AS one")
    right = children.selectExpr("space", "parent AS column", "node AS other")
    expanded = force_repartition(
        pairs.selectExpr("space", "one.number AS row", "other.number AS column"),
        "space",
        "row",
        "column",
    )
    expanded = (
        expanded.join(left, ["space", "row"])
        .join(right, ["space", "column"])
        .filter("one.number <= other.number")
    )
    excess_expr = f"{_euclidean_distance('one.centre', 'other.centre')} - {float(chord_distance(threshold))}D AS excess"
    return expanded.selectExpr(
        "*", excess_expr, f"one.radius + other.radius + {TOLERANCE}D AS radii"
    ).filter("excess <= radii")


def _euclidean_distance(left_col: str, right_col: str) -> str:
    return f"sqrt(aggregate(zip_with({left_col}, {right_col}, (x, y) -> (x - y) * (x - y)), 0D, (s, x) -> s + x))"


def _traverse_block_pairs(
    pairs: DataFrame,
    blocks: DataFrame,
    threshold: float,
    visit: Callable[[CoverTree, CoverTree, float], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply ``visit`` to each pair's trees, grouped by shard pair. Shards shrink to use the available parallelism."""
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    max_blocks_per_shard = SHARD_BYTES // (blocks.agg(F.max("bytes")).first()[0] or 1)
    blocks_per_shard = max(
        1, min(max_blocks_per_shard, math.isqrt(pairs.count() // (4 * parallelism)))
    )

    def traverse_shard_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees, partners = {}, {}
        for batch in batches:
            for position, tree, partner_positions in zip(
                batch["place"].to_pylist(),
                batch["tree"],
                batch["partners"],
                strict=True,
            ):
                trees[position], partners[position] = (
                    CoverTree.from_bytes(tree.as_py()),
                    partner_positions.as_py(),
                )
        for position, partner_positions in partners.items():
            for partner_position in partner_positions:
                yield from visit(
                    trees[position], trees[partner_position], threshold
                ).to_batches()

    shard_keys = aliased_columns(
        row=f"places[0] DIV {blocks_per_shard}",
        column=f"places[1] DIV {blocks_per_shard}",
    )
    required_blocks = pairs.selectExpr(
        "places", "explode(array_distinct(places)) AS place"
    ).groupBy(*shard_keys, "place")
    required_blocks = required_blocks.agg(
        *aliased_columns(
            partners="collect_list(places[1]) FILTER (WHERE place = places[0])"
        )
    )
    shard_pair_trees = force_repartition(
        required_blocks.join(blocks.select("place", "tree"), "place"), "row", "column"
    )
    return shard_pair_trees.groupBy("row", "column").applyInArrow(
        traverse_shard_pair, output_schema
    )


def _aggregate_links(left: CoverTree, right: CoverTree, threshold: float) -> pa.Table:
    """Return each linked vector's number of ``links`` between the two trees and its smallest connected id."""
    ids = left.ids if left is right else np.concatenate([left.ids, right.ids])
    right_offset = len(ids) - len(right.ids)
    link_counts = np.full(len(ids), -1 if left is right else 0)
    components = np.arange(len(ids))
    for left_nodes, right_nodes, linked in find_linked_nodes(left, right, threshold):
        rows, columns = np.nonzero(linked)
        components = _merge_components(
            components,
            left.start[left_nodes[rows]],
            right_offset + right.start[right_nodes[columns]],
        )
        sides = [
            (left, 0, left_nodes, linked @ right.size[right_nodes]),
            (right, right_offset, right_nodes, left.size[left_nodes] @ linked),
        ]
        for tree, offset, nodes, neighbour_counts in sides[: 1 if left is right else 2]:
            nodes = nodes[neighbour_counts > 0]
            neighbour_counts = neighbour_counts[neighbour_counts > 0]
            members = offset + tree.members(nodes)
            link_counts[members] += np.repeat(neighbour_counts, tree.size[nodes])
            components = _merge_components(
                components,
                members,
                offset + np.repeat(tree.start[nodes], tree.size[nodes]),
            )
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    return pa.table(
        {"vec_id": ids, "links": link_counts, "anchor": min_ids[components]}
    ).filter(link_counts > 0)


def _merge_components(
    components: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Union ``first`` and ``second`` element-wise, and return the lowest index in each element's component."""
    while (is_disjoint := components[first] != components[second]).any():
        first = components[first[is_disjoint]]
        second = components[second[is_disjoint]]
        np.minimum.at(components, np.maximum(first, second), np.minimum(first, second))
        while ((parents := components[components]) != components).any():
            components = parents
    return components


def _list_pairs(left: CoverTree, right: CoverTree, threshold: float) -> pa.Table:
    is_linked = np.zeros((len(left.ids), len(right.ids)), bool)
    for left_nodes, right_nodes, linked in find_linked_nodes(left, right, threshold):
        vector_links = np.repeat(
            np.repeat(linked, left.size[left_nodes], axis=0),
            right.size[right_nodes],
            axis=1,
        )
        is_linked[
            np.ix_(left.members(left_nodes), right.members(right_nodes))
        ] |= vector_links
    rows, columns = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
    endpoints = np.sort([left.ids[rows], right.ids[columns]], axis=0)
    return pa.table({"a": endpoints[0], "b": endpoints[1]})
