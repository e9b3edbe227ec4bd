"""Exact maximum inner product search (MIPS) over sparse vectors of non-negative integers.

Each node covers the vectors within a radius of its centroid, so their scores are at most
``query . centroid + |query| * radius`` (Ram and Gray, 2012). Nodes are visited best-first by that
bound until no remaining node can improve the top k. The bound is loose for sparse vectors, so it is
tightened by using only the query columns present in the node and capping it with the column maxima.

Bounds are doubles and always rounded up. Scores are computed at the leaves in integer arithmetic.
"""

import math
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

from cartcast.llm.arrays import (
    SparseRows,
    lengths_to_bounds,
    segment_ids,
    positions,
    segment_sums,
)

# Maximum number of vectors per leaf and of children per internal node.
FAN_OUT = 16

# Exceeds the relative rounding error of summing a billion doubles.
_BOUND_TOLERANCE = 2.0**-20


class SparseQuery(NamedTuple):
    """A sparse query vector with distinct column indices and non-negative 64-bit weights."""

    columns: np.ndarray
    weights: np.ndarray


class TopKCollector:
    """Collect the top ``limit`` positive scores, breaking ties by the smaller key.

    ``floor`` is the minimum score that can still qualify; ``scored`` counts the candidates seen.
    """

    def __init__(self, limit: int) -> None:
        self.floor, self.scored = 1, 0
        self._limit, self._ranked = limit, []

    def offer(self, scores: np.ndarray, keys: np.ndarray) -> None:
        """Merge a batch of scored candidates into the top k."""
        self.scored += len(scores)
        if (qualifies := scores >= self.floor).any():
            self._ranked += zip((-scores[qualifies]).tolist(), keys[qualifies].tolist())
            self._ranked = sorted(self._ranked)[: self._limit]
            if len(self._ranked) == self._limit:
                self.floor = -self._ranked[-1][0]

    @property
    def hits(self) -> list[tuple]:
        """The ``(key, score)`` pairs in descending score order."""
        return [(key, -neg_score) for neg_score, key in self._ranked]


class BallTree:
    """A ball tree over ``vectors``, identified by ``keys``.

    Each node remaps the columns it contains to local indices. Its matrices have one row per local
    column, and one column per vector (leaves) or child (internal nodes).
    """

    def __init__(self, vectors: SparseRows, keys: np.ndarray) -> None:
        self.columns, local_columns = np.unique(vectors.columns, return_inverse=True)
        vectors = vectors._replace(columns=local_columns)
        n_cols = len(self.columns)
        self.keys, self.children = keys, []
        if len(keys) <= FAN_OUT:
            self._values = np.zeros((n_cols, len(keys)), vectors.values.dtype)
            self._values[local_columns, segment_ids(vectors.bounds)] = vectors.values
            return
        parts = [(vectors, keys)]
        while len(parts) < FAN_OUT and len(parts[-1][1]) > FAN_OUT:
            parts = [half for part in parts for half in _split_node(*part, n_cols)]
        self.children = [BallTree(*part) for part in parts]
        child_stats = zip(
            *(_compute_node_bounds(members, n_cols) for members, _ in parts)
        )
        self._centroids, self._radii, self._peaks = (
            np.stack(x, axis=-1) for x in child_stats
        )

    def search(self, query: SparseQuery, top_k: TopKCollector) -> None:
        """Add qualifying vectors to ``top_k``. Existing hits from other trees prune the search."""
        tiebreaker = count()
        frontier = [(-math.inf, next(tiebreaker), self, query)]
        while frontier and -frontier[0][0] >= top_k.floor:
            _, _, node, query = heappop(frontier)
            query = node.narrowed(query)
            if not node.children:
                top_k.offer(
                    query.weights @ node._values.take(query.columns, axis=0), node.keys
                )
                continue
            for child, bound in zip(node.children, node.bounds(query).tolist()):
                if bound >= top_k.floor:
                    heappush(frontier, (-bound, next(tiebreaker), child, query))

    def narrowed(self, query: SparseQuery) -> SparseQuery:
        """Project ``query`` onto this node's columns, using local column indices."""
        indices = self.columns.searchsorted(query.columns)
        is_present = indices < self.columns.searchsorted(query.columns, "right")
        return SparseQuery(indices[is_present], query.weights[is_present])

    def bounds(self, local_query: SparseQuery) -> np.ndarray:
        """Return an upper bound on the scores in each child node."""
        weights = local_query.weights.astype(float)
        maxima = self._peaks[local_query.columns]
        query_norms = np.sqrt(np.square(weights) @ (maxima > 0))
        ball_bounds = (
            weights @ self._centroids[local_query.columns] + query_norms * self._radii
        )
        return np.minimum(ball_bounds, weights @ maxima) * (1 + _BOUND_TOLERANCE)


def _compute_node_bounds(
    vectors: SparseRows, n_cols: int
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the rounded centroid, a covering radius around it, and the per-column maxima."""
    column_sums = np.bincount(vectors.columns, vectors.values, n_cols)
    centroid = np.rint(column_sums / (len(vectors.bounds) - 1))
    sq_norm_sums = (_squared_norms(vectors) + np.square(centroid).sum()) * (
        1 + _BOUND_TOLERANCE
    )
    radius = np.sqrt((sq_norm_sums - 2 * _dot_products(vectors, centroid)).max())
    maxima = np.zeros(n_cols, vectors.values.dtype)
    np.maximum.at(maxima, vectors.columns, vectors.values)
    return centroid.astype(maxima.dtype), radius, maxima


def _split_node(vectors: SparseRows, keys: np.ndarray, n_cols: int) -> list[tuple]:
    """Split at the median along the axis between two distant pivots. The larger half is last."""
    sq_norms = _squared_norms(vectors)

    def relative_sq_dists(row: int) -> np.ndarray:
        row_slice = slice(*vectors.bounds[row : row + 2])
        point = np.zeros(n_cols)
        point[vectors.columns[row_slice]] = vectors.values[row_slice]
        return sq_norms - 2 * _dot_products(vectors, point)

    pivot_dists = relative_sq_dists(relative_sq_dists(0).argmax())
    order = np.argsort(
        pivot_dists - relative_sq_dists(pivot_dists.argmax()), kind="stable"
    )
    return [
        (_take_rows(vectors, rows), keys[rows])
        for rows in np.split(order, [len(order) // 2])
    ]


def _take_rows(vectors: SparseRows, rows: np.ndarray) -> SparseRows:
    sizes = np.diff(vectors.bounds)[rows]
    bounds = lengths_to_bounds(sizes)
    indices = vectors.bounds[rows].repeat(sizes) + positions(bounds)
    return SparseRows(vectors.columns[indices], vectors.values[indices], bounds)


def _squared_norms(vectors: SparseRows) -> np.ndarray:
    return segment_sums(np.square(vectors.values, dtype=float), vectors.bounds, float)


def _dot_products(vectors: SparseRows, point: np.ndarray) -> np.ndarray:
    return segment_sums(point[vectors.columns] * vectors.values, vectors.bounds, float)
