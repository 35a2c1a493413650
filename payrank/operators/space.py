"""The NumPy geometry that neighbour-search tasks run on their own share of the points."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# The task code travels with the job, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUCKET_POINTS = 64
_QUERY_BATCH_SIZE = 256

# Widens a search radius enough that rounding cannot hide a point which lies exactly on it.
_MARGIN = 1 + 1e-9


class KDTree:
    """A division of space into boxes with similar numbers of points (a k-d tree; Bentley, 1975)."""

    def __init__(self, points: np.ndarray, capacity: int):
        """Halve `points` along their widest axis until no box holds more than `capacity`."""
        self.splits: dict[int, tuple[int, float, int]] = {}
        pending = [(0, points)]
        while pending:
            box, inside = pending.pop()
            if (
                len(inside) <= capacity
                or not (varies := (inside != inside[0]).any(axis=0)).any()
            ):
                continue
            with np.errstate(all="ignore"):
                axis = int(np.argmax(np.where(varies, inside.std(axis=0), -1)))
            values = np.sort(inside[:, axis])
            steps = np.flatnonzero(values[1:] != values[:-1])
            step = steps[np.argmin(np.abs(steps + 1 - len(values) / 2))]
            middle = values[step] / 2 + values[step + 1] / 2
            edge = float(
                middle if values[step] <= middle < values[step + 1] else values[step]
            )
            lower = 2 * len(self.splits) + 1
            self.splits[box] = (axis, edge, lower)
            below = inside[:, axis] <= edge
            pending += [(lower, inside[below]), (lower + 1, inside[~below])]

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with the indexes of the points whose radius may reach into it."""
        radii = radii * _MARGIN
        pending = [(0, np.arange(len(points)))]
        while pending:
            box, indexes = pending.pop()
            if len(indexes) == 0:
                continue
            if box not in self.splits:
                yield box, indexes
                continue
            axis, edge, lower = self.splits[box]
            values = points[indexes, axis]
            reach = radii[indexes]
            pending += [
                (lower, indexes[values - reach <= edge]),
                (lower + 1, indexes[values + reach > edge]),
            ]

    def holding(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with the indexes of the points that lie in it."""
        return self.within(points, np.zeros(len(points)))


class PointIndex:
    """The points of one task, bucketed so that a search measures only the nearby ones."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.cells = KDTree(points, _BUCKET_POINTS)
        self.buckets = {
            cell: (ids[rows], points[rows]) for cell, rows in self.cells.holding(points)
        }

    def nearest(
        self, ids: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of each point's `k` nearest other residents within its radius.

        They come nearest first, ties to the lower id. An unfilled place has distance NaN.
        """
        best_ids = np.zeros((len(ids), k), dtype=np.int64)
        best = np.full((len(ids), k), np.nan)

        def visit(cell: int, visitors: np.ndarray) -> None:
            their_ids, theirs = self.buckets[cell]
            for start in range(0, len(visitors), _QUERY_BATCH_SIZE):
                rows = visitors[start : start + _QUERY_BATCH_SIZE]
                # Plain differences: expanding the square would lose small features beside money amounts.
                gaps = points[rows, None, :] - theirs
                distances = np.sqrt(np.einsum("ijk,ijk->ij", gaps, gaps))
                distances[
                    (ids[rows, None] == their_ids)
                    | (distances > radii[rows, None] * _MARGIN)
                ] = np.nan
                pool = np.hstack([best[rows], distances])
                pool_ids = np.hstack(
                    [best_ids[rows], np.broadcast_to(their_ids, distances.shape)]
                )
                keep = np.lexsort((pool_ids, pool))[:, :k]
                best[rows] = np.take_along_axis(pool, keep, axis=1)
                best_ids[rows] = np.take_along_axis(pool_ids, keep, axis=1)

        home = np.empty(len(ids), dtype=np.int64)
        for cell, visitors in self.cells.holding(points):
            home[visitors] = cell
            visit(cell, visitors)
        for cell, visitors in self.cells.within(points, np.fmin(radii, best[:, -1])):
            visit(cell, visitors[home[visitors] != cell])
        return best_ids, best
