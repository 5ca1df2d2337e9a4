"""Branch-and-bound maximum inner product search over the integer vectors of one shard.

The score of any point in a ball is at most ``query . centre + |query| * radius`` (Ram and Gray, "Maximum
Inner-Product Search using Cone Trees"). Bounds are floating point with a safety margin; scores are exact.
"""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Relative to the norms of the two vectors, and well above the worst-case rounding error of a bound.
PRUNING_MARGIN = 1e-9


@dataclass(frozen=True)
class BallNode:
    """A tree node holding the row indices of its points, their bounding ball, and two children unless it is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallNode, ...]


class TopKResults:
    """The running top ``k`` points for each query, and the score threshold that new candidates must meet."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors = thresholds.copy()
        self.scores = np.full((len(thresholds), k), LOWEST)
        self.ids = np.full((len(thresholds), k), HIGHEST)
        self.vacant = np.ones((len(thresholds), k), bool)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        barred: np.ndarray,
    ) -> None:
        """Merge a query-by-point score matrix, excluding ``barred`` entries. Ties go to the smaller id."""
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        is_empty = np.hstack(
            [
                self.vacant[query_indices],
                barred | (scores < self.floors[query_indices, None]),
            ]
        )
        scores = np.where(
            is_empty, LOWEST, np.hstack([self.scores[query_indices], scores])
        )
        order = np.lexsort((ids, ~scores, is_empty))[:, : self.scores.shape[1]]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.vacant, is_empty),
        ):
            target[query_indices] = np.take_along_axis(merged, order, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )

    def in_reach(self, query_indices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the queries whose upper bound meets their score threshold."""
        return np.maximum(bounds, LOWEST) >= self.floors[query_indices]


class BallTree:
    """A ball tree that bisects points along their widest direction until leaves hold at most ``leaf_rows``."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = 64
    ) -> None:
        self._ids = ids
        self._points = points
        self._rounded = points.astype(np.float64)
        self._leaf_rows = leaf_rows
        self._margin = PRUNING_MARGIN * np.linalg.norm(self._rounded, axis=1).max()
        self._root = self._ball(np.arange(len(points)))
        self.pairs_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKResults
    ) -> None:
        """Update ``top_k`` with each query's best matches, excluding points with the query's own id.

        Queries traverse the tree as a batch. The node with the highest upper bound is visited first, and
        only for the queries whose kth best score it can still reach.
        """
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        heap, tiebreaker = [], itertools.count()

        def push_node(node: BallNode, active: np.ndarray) -> None:
            bounds = float_queries[active] @ node.centre + norms[active] * (
                node.radius + self._margin
            )
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        push_node(self._root, np.arange(len(queries)))
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[top_k.in_reach(active, bounds)]
            if len(active) and node.halves:
                for child in node.halves:
                    push_node(child, active)
            elif len(active):
                estimates = float_queries[active] @ self._rounded[node.rows].T
                self.pairs_scored += estimates.size
                can_improve = top_k.in_reach(
                    active, estimates.max(axis=1) + norms[active] * self._margin
                )
                active, ids = active[can_improve], self._ids[node.rows]
                scores = _clamp_overflow(
                    queries[active] @ self._points[node.rows].T, estimates[can_improve]
                )
                top_k.offer(active, scores, ids, barred=query_ids[active, None] == ids)

    def _ball(self, rows: np.ndarray) -> BallNode:
        points = self._rounded[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        if len(rows) <= self._leaf_rows:
            return BallNode(rows, centre, distances.max(), ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        sorted_rows = rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")]
        return BallNode(
            rows,
            centre,
            distances.max(),
            tuple(map(self._ball, np.array_split(sorted_rows, 2))),
        )


def drop_excess_duplicates(
    ids: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and points after dropping duplicates that cannot appear in any query's top ``k``.

    Identical points always tie, so bounds cannot prune them. However, an id fills at most ``k`` ranks and a
    query excludes only one id, so each point needs at most ``k`` copies per id, and of those only the
    ``2 * k`` with the smallest ids.
    """
    rows = np.column_stack([ids, points])
    rows = rows[np.lexsort(rows.T)]
    for first_column, max_copies in ((0, k), (1, 2 * k)):
        is_excess = (
            rows[max_copies:, first_column:] == rows[:-max_copies, first_column:]
        ).all(axis=1)
        rows = np.delete(rows, np.flatnonzero(is_excess) + max_copies, axis=0)
    return rows[:, 0], rows[:, 1:]


def _clamp_overflow(scores: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Clamp overflowed scores to the int64 range."""
    overflowed = np.abs(estimates - scores) > HIGHEST
    return np.where(overflowed, np.where(estimates > 0, HIGHEST, LOWEST), scores)
