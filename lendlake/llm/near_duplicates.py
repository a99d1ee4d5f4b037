"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

Every pair within the index's radius shares a bucket, and is either verified on its full shingle sets
or already connected through other verified edges. The join runs in two stages, so that a group of n
near-duplicates costs about n comparisons instead of n²:

1. Each document is assigned to a bounded-size cell of its hub, the most frequent leader of its
   buckets. A self-join within each cell fully connects most groups.
2. Documents that remain unconnected are compared by signature, in tiles, after merging the buckets
   dominated by the same hub. A document with a close signature in another cell is then compared
   against that cell once.

Documents with identical shingle sets are deduplicated before the join. Only texts with shared buckets
are shuffled, and each task emits a spanning tree of its edges rather than a list of all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import aliased_columns, union_by_name
from lendlake.llm.hamming import MultiIndex, salt_expr, assign_tiles
from lendlake.llm.minhash import (
    SKETCH_SCHEMA,
    shared_shingle_upper_bounds,
    count_shared_shingles,
    shingle_sets,
    compute_signatures,
    sketch,
)
from lendlake.llm.tasks import (
    broadcast_if_within_limit,
    map_groups,
    make_sliced_udf,
    sanitize_text,
)
from lendlake.operators.graph import connected_components
from lendlake.operators.joins import join_per_key
from lendlake.storage.workspace import materialize

PART_ROWS = 512
PART_SHINGLES = 1_000_000
MAX_BROADCAST_IDS = 2_000_000
MAX_SALTED_SETS = 16_384

# A hub represents its followers in a bucket if the bucket contains at least this fraction of them.
_FILLING_SHARE = 0.125


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    index: MultiIndex | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest connected id) and a ``kept`` flag per ``doc_id``.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets, computed on the
    full texts, is at least ``threshold``. Null texts and texts without words never match. Rows with a
    null id are dropped, and rows that share an id are deduplicated to the text with the greatest digest.
    Other columns are ignored, and empty input returns no rows. ``part_rows`` only affects task size.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator()
    hamming_join = _HammingJoin(
        width, exact_threshold, index or MultiIndex.for_similarity(threshold), part_rows
    )
    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS version"
    )
    sketches = materialize(hamming_join.sketches(docs), "sketches")
    first_doc = F.min(F.struct("doc_id", "version", "n_shingles", "signature")).alias(
        "first"
    )
    per_digest = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    distinct_sets = materialize(
        per_digest.select("digest", "copies", "first.*"), "sets"
    )

    components = connected_components(hamming_join.links(docs, distinct_sets)).toDF(
        "doc_id", "component"
    )
    clustered = with_components(sketches, distinct_sets, components)
    return clustered.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Drop rows whose id :func:`find_near_duplicates` marks as a duplicate. Rows with a null id are kept."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, width, threshold)
        .filter("NOT kept")
        .select("doc_id"),
        "duplicates",
    )
    return docs.join(
        broadcast_if_within_limit(duplicate_ids, MAX_BROADCAST_IDS),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def with_components(
    sketches: DataFrame, distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Add to each sketch the ``component_id`` of the distinct set with the same digest, defaulting to its own id.

    To avoid skew, the ``copies`` of a frequent set are salted into equal-sized partitions, and empty sets are
    salted by id. Partitions are large enough that fewer than ``MAX_SALTED_SETS`` sets need more than one,
    which bounds the broadcast.
    """
    part_rows = sketches.count() // MAX_SALTED_SETS + 1
    part_counts = distinct_sets.selectExpr(
        "digest", "doc_id", f"ceil(copies / {part_rows}) AS parts"
    )
    hot_digests = F.broadcast(part_counts.filter("parts > 1").drop("doc_id"))
    salt = F.expr(
        f"if(n_shingles = 0, doc_id, {salt_expr('digest', 'coalesce(parts, 1)')})"
    )
    salted = sketches.join(hot_digests, "digest", "left").withColumn("salt", salt)
    salted_components = part_counts.join(components, "doc_id", "left").selectExpr(
        "digest",
        "coalesce(component, doc_id) AS lowest",
        "explode(sequence(0, parts - 1)) AS salt",
    )
    return salted.join(salted_components, ["digest", "salt"], "left").withColumn(
        "component_id", F.coalesce("lowest", "doc_id")
    )


@dataclass(frozen=True)
class _HammingJoin:
    width: int
    threshold: Fraction
    index: MultiIndex
    part_rows: int

    def sketches(self, docs: DataFrame) -> DataFrame:
        sketch_batch = partial(sketch, width=self.width, symbols=self.index.symbols)
        sketch_udf = make_sliced_udf(docs.sparkSession, sketch_batch, SKETCH_SCHEMA)
        rows = docs.select(
            "doc_id", "version", sketch_udf(sanitize_text()).alias("sketch")
        )
        max_sketch = F.expr(
            "max((sketch.digest, version, sketch.n_shingles, sketch.signature)) AS chosen"
        )
        return rows.groupBy("doc_id").agg(max_sketch).select("doc_id", "chosen.*")

    def links(self, docs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return enough edges (``a``, ``b``) between ``distinct_sets`` to give the same components as all matching pairs."""
        candidates = materialize(
            self.index.shared_keys(distinct_sets).join(distinct_sets, "doc_id"),
            "suspects",
        )
        cell_assignments = materialize(self._homes(candidates), "cells")
        candidate_keys = broadcast_if_within_limit(
            cell_assignments.select("doc_id", "version"), MAX_BROADCAST_IDS
        )
        texts = docs.join(candidate_keys, ["doc_id", "version"], "left_semi").select(
            "doc_id", "text"
        )
        texts = materialize(texts.distinct(), "suspect-texts")

        cells = cell_assignments.selectExpr(
            "cell AS tile", "hub", "explode(array(doc_id, hub)) AS doc_id"
        ).distinct()
        cells = cells.selectExpr(
            "tile", "doc_id", "true AS host", "true AS guest", "doc_id = hub AS leads"
        )
        intra_cell_edges = materialize(self._confirm(cells, texts), "links")
        labels = intra_cell_edges.groupBy(F.col("a").alias("doc_id")).agg(
            F.min("b").alias("label")
        )
        labeled = cell_assignments.join(labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
        labeled = materialize(labeled, "labels")
        cross_cell_candidates = materialize(
            self._visits(materialize(self._unsettled(labeled), "unsettled"), labeled),
            "visits",
        )
        return union_by_name(
            intra_cell_edges,
            self._confirm(
                self._tiles(cross_cell_candidates, "cell").withColumn(
                    "leads", F.col("guest")
                ),
                texts,
            ),
        )

    def _tiles(self, materialized: DataFrame, group_col: str) -> DataFrame:
        """Split each group into tiles. Most groups fit in one, so only the sizes of larger groups are joined."""
        part_counts = materialized.groupBy(group_col).agg(
            *aliased_columns(
                host_parts=self._parts("host"), guest_parts=self._parts("guest")
            )
        )
        large_groups = materialize(
            part_counts.filter("host_parts > 1 OR guest_parts > 1"), "large-groups"
        )
        with_counts = materialized.join(
            broadcast_if_within_limit(large_groups, MAX_BROADCAST_IDS),
            group_col,
            "left",
        )
        return assign_tiles(
            with_counts.fillna(1, ["host_parts", "guest_parts"]).filter(
                "guest_parts > 0"
            ),
            group_col,
        )

    def _parts(self, condition: str = "true") -> str:
        """Build a SQL aggregate for the number of partitions a group needs so that each one's texts fit in a task."""
        total_shingles = f"sum(n_shingles) FILTER (WHERE {condition})"
        return f"ceil(greatest(count_if({condition}) / {self.part_rows}, {total_shingles} / {PART_SHINGLES}))"

    def _homes(self, candidates: DataFrame) -> DataFrame:
        """Assign a ``hub``, its ``followers`` count and a ``cell`` to each candidate that still shares a bucket key."""
        entries = candidates.selectExpr("doc_id", "weight", "explode(keys) AS key")
        leaders = entries.groupBy("key").agg(
            *aliased_columns(leader="max((weight, doc_id)).doc_id", size="count(*)")
        )
        with_leaders = join_per_key(
            entries.drop("weight"), leaders.filter("size > 1"), ["key"]
        )
        hubs = with_leaders.groupBy("doc_id").agg(
            F.mode("leader", deterministic=True).alias("hub")
        )
        with_hubs = hubs.join(candidates, "doc_id")
        hub_sizes = with_hubs.groupBy("hub").agg(
            *aliased_columns(followers="count(*)", parts=self._parts())
        )
        cell = F.xxhash64("hub", F.expr(salt_expr("hub", "parts")))
        return join_per_key(with_hubs, hub_sizes, ["hub"]).withColumn("cell", cell)

    def _unsettled(self, labeled: DataFrame) -> DataFrame:
        """Build groups by ``key`` so that every pair sharing a bucket but no cell or label is a ``guest``/``host`` pair.

        In a hub's group, the guests are the followers that did not link to the hub. In a bucket with several
        hubs and labels, the guests are all documents except the followers of the dominant hub. If those reach
        ``_FILLING_SHARE``, they are excluded from the bucket and the other documents become guests in that
        hub's group instead, only once regardless of how many buckets the hub dominates.
        """
        entries = labeled.selectExpr(
            "doc_id", "n_shingles", "hub", "followers", "label", "explode(keys) AS key"
        )
        hub_stats = entries.groupBy("key", "hub", "followers")
        hub_stats = hub_stats.agg(
            *aliased_columns(size="count(*)", low="min(label)", high="max(label)")
        )
        dominant_hub = (
            f"max((size, hub, size >= {_FILLING_SHARE} * followers AS fills))"
        )
        buckets = hub_stats.groupBy("key").agg(
            *aliased_columns(
                largest=dominant_hub, divided="count(*) > 1 AND min(low) != max(high)"
            )
        )
        unresolved = join_per_key(entries, buckets.filter("divided"), ["key"]).filter(
            "hub != largest.hub OR NOT largest.fills"
        )

        bucket_role = "(key, true AS host, hub != largest.hub AS guest)"
        dominant_hub_role = "(largest.hub AS key, false AS host, true AS guest)"
        roles = f"inline(if(largest.fills, array({bucket_role}, {dominant_hub_role}), array({bucket_role})))"
        own_hub_role = (
            "hub AS key",
            "true AS host",
            "parts > 1 AND label != hub AS guest",
        )
        doc_cols = "doc_id", "n_shingles"
        return union_by_name(
            unresolved.selectExpr(*doc_cols, roles).distinct(),
            labeled.selectExpr(*doc_cols, *own_hub_role),
        )

    def _visits(self, unresolved: DataFrame, labeled: DataFrame) -> DataFrame:
        """Return cross-cell candidates per ``cell``: close documents from other cells (guests) and their matches (hosts)."""
        doc_attributes = labeled.select(
            "doc_id", "n_shingles", "label", "cell", "followers", "signature"
        )
        rows = (
            self._tiles(unresolved, "key")
            .select("tile", "host", "guest", "doc_id")
            .join(doc_attributes, "doc_id")
        )
        candidates = map_groups(
            rows,
            "tile",
            self._find_visits,
            "cell long, doc_id long, n_shingles long, guest boolean",
        )
        return candidates.distinct().withColumn("host", ~F.col("guest"))

    def _find_visits(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> pa.RecordBatch:
        ids, sizes, label, cell, followers = (
            batch[name].to_numpy()
            for name in ("doc_id", "n_shingles", "label", "cell", "followers")
        )
        # Rank cells by ascending size. In each close pair, the document in the smaller cell is the guest.
        cells, rank = np.unique(
            np.column_stack([followers, cell]), axis=0, return_inverse=True
        )
        matches = []
        for left, right in self.index.close_pairs(
            self.index.matrix(batch["signature"]), batch, offsets
        ):
            is_unresolved = (label[left] != label[right]) & (cell[left] != cell[right])
            pairs = np.stack([left[is_unresolved], right[is_unresolved]])
            matches.append(np.unique(rank[pairs].max(axis=0) * len(batch) + pairs))
        target_rank, row = np.divmod(np.unique(np.concatenate(matches)), len(batch))
        columns = {
            "doc_id": ids[row],
            "n_shingles": sizes[row],
            "guest": rank[row] != target_rank,
        }
        return pa.record_batch({"cell": cells[target_rank, 1], **columns})

    def _confirm(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified edges from each document ``a`` to the first connected ``b`` in its tile; ``leads`` rows sort first."""
        rows = candidates.join(texts, "doc_id").select(
            "tile", "host", "guest", "leads", "doc_id", "text"
        )
        return map_groups(
            rows,
            "tile",
            self._spanning_links,
            "a long, b long",
            [F.desc("leads"), "doc_id"],
        )

    def _spanning_links(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], self.width)
        sizes = np.array([len(shingles) for shingles in sets])
        max_overlap = shared_shingle_upper_bounds(sets)
        parents = list(range(len(batch)))

        def find_root(row: int) -> int:
            while parents[row] != row:
                parents[row] = row = parents[parents[row]]
            return row

        for lefts, rights in self.index.close_pairs(
            compute_signatures(sets, self.index.symbols), batch, offsets
        ):
            may_match = self._similar(
                np.minimum(max_overlap[lefts], max_overlap[rights]),
                sizes[lefts] + sizes[rights],
            )
            for left, right in zip(
                lefts[may_match].tolist(), rights[may_match].tolist(), strict=True
            ):
                left_root = find_root(left)
                right_root = find_root(right)
                if left_root != right_root and self._similar(
                    count_shared_shingles(sets[left], sets[right]),
                    sizes[left] + sizes[right],
                ):
                    parents[max(left_root, right_root)] = min(left_root, right_root)
        ids = batch["doc_id"].to_numpy()
        root_ids = ids[[find_root(row) for row in range(len(batch))]]
        return pa.record_batch({"a": ids, "b": root_ids}).filter(ids != root_ids)

    def _similar(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )
