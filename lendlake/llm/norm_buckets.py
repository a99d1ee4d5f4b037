"""Exact top-k inner product search over sparse integer vectors, bucketed by descending norm.

All values are non-negative. A query skips a bucket if, by the Cauchy-Schwarz inequality, its largest-norm
vector cannot reach the query's k-th best score. Within a bucket, the query computes partial scores on a few
focus coordinates, bounds the residual, and computes exact scores only for the remaining candidates. Bounds
are floating point with a tolerance; scores are 64-bit integers.
See Teflioudi, Gemulla and Mykytiuk, "LEMP", SIGMOD 2015.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lendlake.llm.ragged import lengths_to_offsets, concat_ranges

# Well above the rounding error of any bound, so rounding never prunes a valid candidate.
_TOLERANCE_FACTOR = 1 + 1e-6

# Non-focus coordinates may together contribute at most this fraction of the score threshold.
_RESIDUAL_RATIO = 0.25


@dataclass(frozen=True)
class SparseVectors:
    """CSR layout: vector ``i`` has ``values`` at the distinct ``coordinates`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    coordinates: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[i], self.bounds[i + 1])
        return self.coordinates[entries], self.values[entries]

    def owners(self) -> np.ndarray:
        """Return the vector index of each entry."""
        return np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.bounds))

    def lengths(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(self.owners(), np.square(self.values, dtype=float), len(self))
        )


class NormBucket:
    """Vectors of similar norm, with an inverted index and the maximum value for each coordinate."""

    def __init__(
        self, vectors: SparseVectors, norms: np.ndarray, dimensions: int
    ) -> None:
        self.vectors, self.lengths = vectors, norms
        by_coordinate = np.argsort(vectors.coordinates)
        self._holders = vectors.owners()[by_coordinate]
        self._values = vectors.values[by_coordinate].astype(float)
        self._sizes = np.bincount(vectors.coordinates, minlength=dimensions)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._highest = np.zeros(dimensions)
        self._highest[self._sizes > 0] = np.maximum.reduceat(
            self._values, self._starts[self._sizes > 0]
        )
        self._dense_query = np.zeros(dimensions, np.int64)

    def candidates(
        self, coordinates: np.ndarray, weights: np.ndarray, threshold: float, k: int
    ) -> np.ndarray:
        """Return the indices of all vectors that may score at least ``threshold`` and rank in the bucket's top ``k``."""
        upper_bounds = weights * self._highest[coordinates]
        order = np.argsort(upper_bounds)
        residual = np.cumsum(upper_bounds[order]) < threshold * _RESIDUAL_RATIO
        non_focus = order[residual]
        focus = order[~residual]
        if upper_bounds.sum() * _TOLERANCE_FACTOR < threshold:
            return np.empty(0, int)

        sizes = self._sizes[coordinates[focus]]
        entries = concat_ranges(self._starts[coordinates[focus]], sizes)
        vector_indices = self._holders[entries]
        values = self._values[entries]
        partial_scores = np.bincount(
            vector_indices, values * np.repeat(weights[focus], sizes)
        )
        matched = np.flatnonzero(partial_scores)
        partial_scores = partial_scores[matched]
        if len(matched) > k:
            threshold = max(threshold, np.partition(partial_scores, -k)[-k])
        residual_norms = np.sqrt(
            self.lengths[matched] ** 2 * _TOLERANCE_FACTOR
            - np.bincount(vector_indices, values**2)[matched]
        )
        residual = np.minimum(
            upper_bounds[non_focus].sum(),
            np.linalg.norm(weights[non_focus]) * residual_norms,
        )
        return matched[(partial_scores + residual) * _TOLERANCE_FACTOR >= threshold]

    def exact_scores(
        self, coordinates: np.ndarray, weights: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Compute integer inner products with the vectors at ``indices``. None of those vectors may be empty."""
        starts = self.vectors.bounds[indices]
        sizes = self.vectors.bounds[indices + 1] - starts
        entries = concat_ranges(starts, sizes)
        self._dense_query[coordinates] = weights
        products = (
            self._dense_query[self.vectors.coordinates[entries]]
            * self.vectors.values[entries]
        )
        self._dense_query[coordinates] = 0
        return np.add.reduceat(products, lengths_to_offsets(sizes)[:-1])


class TopKScores:
    """The running top ``k`` positive scores of each query, with ties broken by the smaller id.

    ``skipped`` counts the query-vector pairs pruned by norm alone, and ``rescored`` those scored exactly.
    """

    def __init__(self, queries: SparseVectors, dimensions: int, k: int) -> None:
        self._queries = queries
        self._lengths = queries.lengths()
        self._dimensions = dimensions
        self._k = k
        self.scores, self.ids = np.zeros((2, len(queries), k), np.int64)
        self.skipped = self.rescored = 0

    def visit(self, ids: np.ndarray, vectors: SparseVectors, norms: np.ndarray) -> None:
        """Update the scores with one bucket. Order does not affect the result, but descending norm prunes the most."""
        thresholds = np.maximum(self.scores[:, -1], 1)
        active_queries = np.flatnonzero(
            self._lengths * norms.max() * _TOLERANCE_FACTOR >= thresholds
        )
        self.skipped += (len(thresholds) - len(active_queries)) * len(ids)
        bucket = (
            NormBucket(vectors, norms, self._dimensions)
            if len(active_queries)
            else None
        )
        for query in active_queries:
            candidates = bucket.candidates(
                *self._queries[query], thresholds[query], self._k
            )
            if len(candidates):
                self.rescored += len(candidates)
                self._keep_best(
                    query,
                    bucket.exact_scores(*self._queries[query], candidates),
                    ids[candidates],
                )

    def _keep_best(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[query], scores])
        ids = np.concatenate([self.ids[query], ids])
        top_k = np.lexsort((ids, -scores))[: self._k]
        self.scores[query], self.ids[query] = scores[top_k], ids[top_k]
