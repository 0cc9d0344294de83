"""Bounding-box pruning for nearest-neighbour search within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Prune a box only if it is too far by more than this margin, so rounding errors cannot affect the result.
TOLERANCE_KM = 1e-4
MAX_PAIRS_PER_BATCH = 2**14


class BoundingBoxTree:
    """Bounding volume hierarchy that splits each node at the median of its widest axis.

    Each leaf box spans ``lows`` to ``highs`` and contains one of the ``points``.
    All coordinate arrays have one row per axis.
    """

    def __init__(self, points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> None:
        num_points = points.shape[1]
        self.order = np.arange(num_points)
        self.levels = []
        starts = np.zeros(1, np.int64)
        while True:
            sizes = np.diff(starts, append=num_points)
            low = np.minimum.reduceat(lows.take(self.order, axis=1), starts, axis=1)
            high = np.maximum.reduceat(highs.take(self.order, axis=1), starts, axis=1)
            sort_keys = points[
                np.repeat((high - low).argmax(axis=0), sizes), self.order
            ]
            self.order = self.order[np.lexsort((sort_keys, np.repeat(starts, sizes)))]
            mids = starts + sizes // 2
            child_starts = np.union1d(starts, mids)
            self.levels.append(
                (
                    low,
                    high,
                    points[:, self.order[mids]],
                    np.searchsorted(child_starts, starts),
                    sizes > 1,
                )
            )
            if len(starts) == num_points:
                break
            starts = child_starts

    def candidates(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, box indices) for the boxes that may contain a query's nearest point."""
        num_queries = queries.shape[1]
        upper_bounds = np.full(num_queries, np.inf)
        stack = [(0, np.arange(num_queries), np.zeros(num_queries, np.int64))]
        while stack:
            level, rows, nodes = stack.pop()
            if len(rows) > MAX_PAIRS_PER_BATCH and rows.min() < rows.max():
                in_lower_half = rows <= (rows.min() + rows.max()) // 2
                stack += [
                    (level, rows[mask], nodes[mask])
                    for mask in (~in_lower_half, in_lower_half)
                ]
                continue
            low, high, point, left_child, is_split = (
                values.take(nodes, axis=-1) for values in self.levels[level]
            )
            coords = queries.take(rows, axis=1)
            np.minimum.at(
                upper_bounds,
                rows,
                np.linalg.norm(coords - point, axis=0) + TOLERANCE_KM,
            )
            in_range = (
                np.linalg.norm(coords - coords.clip(low, high), axis=0)
                <= upper_bounds[rows]
            )
            if level + 1 == len(self.levels):
                yield rows[in_range], self.order[nodes[in_range]]
            else:
                visit_right = in_range & is_split
                nodes = np.append(left_child[in_range], left_child[visit_right] + 1)
                stack.append(
                    (level + 1, np.append(rows[in_range], rows[visit_right]), nodes)
                )
