"""A cover tree over a size-bounded block of vectors, with dual-tree traversal.

The metric is the chord distance between unit vectors, sqrt(2 - 2 cosine), which obeys the triangle inequality.
Each node is centred on one of its own vectors and shares that centre with its first child. A node's children
cover it with half its level's radius, and their centres are separated by more than that distance.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lendlake.llm.ragged import concat_ranges

# Well above the rounding error of a chord distance, so borderline pairs are decided by cosine similarity alone.
TOLERANCE = 1e-6

_MAX_PAIRS_PER_BATCH = 1024 * 1024


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between each row of ``left`` and each row of ``right``."""
    squared_norm_products = np.einsum("ij,ij->i", left, left)[:, None] * np.einsum(
        "ij,ij->i", right, right
    )
    return left @ right.T / np.sqrt(squared_norm_products)


def within_reach(
    left: np.ndarray, right: np.ndarray, max_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the unit vectors in ``left`` and ``right`` that may have a neighbour on the other side.

    ``max_distances`` is the chord distance limit for each row of ``left``. The bound allows for the
    worst-case single-precision rounding error, so there are no false negatives.
    """
    min_cosine = (
        1 - max_distances**2 / 2 - (left.shape[1] + 2) * float(np.finfo(np.float32).eps)
    )
    approx_cosine = left @ right.T
    row_mask = approx_cosine.max(axis=1) >= min_cosine
    return row_mask, (approx_cosine[row_mask] >= min_cosine[row_mask, None]).any(axis=0)


@dataclass(frozen=True)
class CoverTree:
    """Vectors in depth-first order, with each node's vector range, child range and covering radius.

    Node 0 is the root. A node's centre is the first vector in its range. A leaf holds one vector
    and is treated as its own only child.
    """

    ids: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        """Build a tree from finite, non-zero ``vectors``."""
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        order = np.argsort(-(unit_vectors @ unit_vectors.sum(axis=0)), kind="stable")
        ranges, nodes = [(0, len(ids))], []
        for node, (start, size) in enumerate(ranges):
            if size == 1:
                nodes.append((node, 1, 0.0))
                continue
            members = order[start : start + size]
            radius = float(
                chord_distance(unit_vectors[members] @ unit_vectors[members[0]]).max()
            )
            groups = _split_node(unit_vectors[members], radius)
            order[start : start + size] = members[np.concatenate(groups)]
            nodes.append((len(ranges), len(groups), radius))
            for group in groups:
                ranges.append((start, len(group)))
                start += len(group)
        columns = (*zip(*ranges, strict=True), *zip(*nodes, strict=True))
        return cls(ids[order], vectors[order], *map(np.array, columns))

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**arrays | {"vectors": arrays["vectors"].astype(np.float64)})

    def to_bytes(self) -> bytes:
        """Serialize the tree for shuffling, storing vectors in single precision when that is lossless."""
        buffer = io.BytesIO()
        vectors_f32 = self.vectors.astype(np.float32)
        np.savez(
            buffer,
            **vars(self)
            | {
                "vectors": (
                    vectors_f32 if (vectors_f32 == self.vectors).all() else self.vectors
                )
            },
        )
        return buffer.getvalue()

    def rough_centres(self) -> np.ndarray:
        """Return each node's centre as a single-precision unit vector."""
        return (self.vectors / np.linalg.norm(self.vectors, axis=1)[:, None]).astype(
            np.float32
        )[self.start]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the vectors under each of ``nodes``, concatenated in node order."""
        return concat_ranges(self.start[nodes], self.size[nodes])


def _split_node(unit_vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Split a node greedily, using the next power of two below its radius; single-child levels are skipped."""
    if radius < TOLERANCE:
        return list(np.arange(len(unit_vectors))[:, None])
    child_radius = 2.0 ** (math.ceil(math.log2(radius - TOLERANCE / 2)) - 1)
    min_cosine = 1 - child_radius**2 / 2
    is_near = np.vstack(
        [
            batch @ unit_vectors.T >= min_cosine
            for batch in _split_into_batches(unit_vectors, len(unit_vectors))
        ]
    )
    uncovered = np.ones(len(unit_vectors), bool)
    groups = []
    for centre in range(len(unit_vectors)):
        if uncovered[centre]:
            groups.append(np.flatnonzero(is_near[centre] & uncovered))
            uncovered[groups[-1]] = False
    return groups


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left nodes, right nodes and a boolean matrix marking the node pairs whose vectors are all linked.

    Each vector pair with cosine similarity of at least ``threshold`` falls under exactly one such node pair.
    A node pair is pruned if its centres are too far apart after subtracting both radii, reported as fully
    linked if they are close enough after adding both, and expanded otherwise. A vector is linked to itself.
    Most pairs are pruned in single precision; all reported pairs are evaluated in double precision.
    """
    distance_threshold = chord_distance(threshold)
    left_centres = left.rough_centres()
    right_centres = right.rough_centres()
    stack = [(np.zeros(1, int), np.zeros(1, int))]

    def push_candidates(
        left_candidates: np.ndarray, right_candidates: np.ndarray
    ) -> None:
        # Batch leaves separately from internal nodes, whose radii would loosen the leaves' initial bound.
        is_leaf = right.size[right_candidates] == 1
        for right_group in filter(
            len, (right_candidates[is_leaf], right_candidates[~is_leaf])
        ):
            stack.extend(
                (batch, right_group)
                for batch in _split_into_batches(left_candidates, len(right_group))
            )

    while stack:
        left_nodes, right_nodes = stack.pop()
        max_distances = (
            distance_threshold
            + left.radius[left_nodes]
            + right.radius[right_nodes].max()
            + TOLERANCE
        )
        left_mask, right_mask = within_reach(
            left_centres[left_nodes], right_centres[right_nodes], max_distances
        )
        left_nodes = left_nodes[left_mask]
        right_nodes = right_nodes[right_mask]
        if not len(left_nodes):
            continue
        cosine = pairwise_cosine_similarity(
            left.vectors[left.start[left_nodes]],
            right.vectors[right.start[right_nodes]],
        )
        if left is right:
            cosine[left.start[left_nodes][:, None] == right.start[right_nodes]] = 1
        is_left_leaf = left.size[left_nodes] == 1
        is_leaf_pair = is_left_leaf[:, None] & (right.size[right_nodes] == 1)
        excess = chord_distance(cosine) - distance_threshold
        radii = left.radius[left_nodes][:, None] + right.radius[right_nodes] + TOLERANCE
        linked = np.where(is_leaf_pair, cosine >= threshold, excess <= -radii)
        if linked.any():
            yield left_nodes, right_nodes, linked

        undecided = ~is_leaf_pair & ~linked & (excess <= radii)
        for row in np.flatnonzero(~is_left_leaf & undecided.any(axis=1)):
            push_candidates(
                left.children(left_nodes[[row]]),
                right.children(right_nodes[undecided[row]]),
            )
        for column in np.flatnonzero(undecided[is_left_leaf].any(axis=0)):
            push_candidates(
                left_nodes[is_left_leaf & undecided[:, column]],
                right.children(right_nodes[[column]]),
            )


def _split_into_batches(rows: np.ndarray, partners: int) -> list[np.ndarray]:
    """Split ``rows`` into batches small enough to compare against ``partners`` vectors in a single matrix."""
    return np.array_split(rows, math.ceil(len(rows) * partners / _MAX_PAIRS_PER_BATCH))
