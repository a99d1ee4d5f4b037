"""Find tree roots and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor recomputes at most one iteration. The
graph shrinks with each iteration, and once its row count is small enough, lookups are broadcast instead of shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import aliased_columns, union_by_name
from lendlake.storage.workspace import materialize

MAX_BROADCAST_NODES = 500_000


def find_roots(nodes: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Find the ``root`` of each ``node`` in a forest and sum the ``totals`` columns along the root-to-node path.

    ``nodes`` has one row per node with its ``parent`` (null for a root). Every parent must be a
    node, and the graph must be acyclic. Other columns are preserved. Uses pointer jumping: each
    iteration doubles the path length covered, and only unresolved nodes are rewritten.
    """
    passthrough_cols = [name for name in nodes.columns if name not in totals]
    dtypes = dict(nodes.dtypes)
    ancestor_struct = f"struct({', '.join(['root', '_next', *totals])}) AS _above"
    resolved = []
    paths = materialize(
        nodes.selectExpr("*", "node AS root", "parent AS _next"), "paths"
    )
    node_count = paths.count()
    while not (unresolved := paths.filter("_next IS NOT NULL")).isEmpty():
        ancestors = union_by_name(*resolved, paths).selectExpr(
            "node AS _next", ancestor_struct
        )
        extended_paths = unresolved.join(
            _broadcast_nodes_if_small(ancestors, node_count), "_next"
        ).selectExpr(
            *passthrough_cols,
            *(
                f"CAST({name} + _above.{name} AS {dtypes[name]}) AS {name}"
                for name in totals
            ),
            "_above.root AS root",
            "_above._next AS _next",
        )
        resolved.append(paths.filter("_next IS NULL"))
        paths = materialize(extended_paths, "paths")
    return union_by_name(*resolved, paths).drop("_next")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with the minimum node it can reach, as ``component``.

    The minimum node of each component is itself omitted. Each iteration links every node to its
    smallest lower neighbor, contracts the resulting trees into their roots, and keeps the edges between
    different trees. The node count at least halves every two iterations. High-degree nodes only go
    through aggregations with map-side combine and joins that Spark can split on skew.
    """
    components = edges.selectExpr("a AS node", "b AS component").filter("false")
    while (
        max_node_count := 2
        * (edges := materialize(_canonicalize_edges(edges), "edges")).count()
    ):
        endpoints = edges.selectExpr(
            "inline(array((a AS node, b AS lower), (b AS node, NULL AS lower)))"
        )
        roots = find_roots(
            endpoints.groupBy("node").agg(*aliased_columns(parent="min(lower)"))
        ).select("node", "root")
        non_roots = roots.filter("node != root")
        components = (
            components.join(
                _broadcast_nodes_if_small(non_roots, max_node_count).toDF(
                    "component", "root"
                ),
                "component",
                "left",
            )
            .selectExpr("node", "coalesce(root, component) AS component")
            .union(non_roots)
        )
        roots = _broadcast_nodes_if_small(roots, max_node_count)
        contracted = edges.join(roots.toDF("a", "root_a"), "a").join(
            roots.toDF("b", "root_b"), "b"
        )
        edges = contracted.selectExpr("root_a AS a", "root_b AS b")
    return components


def _broadcast_nodes_if_small(nodes: DataFrame, max_node_count: int) -> DataFrame:
    return F.broadcast(nodes) if max_node_count <= MAX_BROADCAST_NODES else nodes


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
