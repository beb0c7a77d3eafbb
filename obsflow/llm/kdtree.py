"""Two-tier kd-tree for low-dimensional points: the top levels partition the space, and the leaves are searched."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KDTreePartitioner:
    """Top levels of a kd-tree, stored in heap order. Its cells, bounded by ``low`` and ``high``, cover all space."""

    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> KDTreePartitioner:
        """Build ``depth`` levels from a sample, splitting each node at the median of its highest-variance axis."""
        num_internal = 2**depth - 1
        axes = np.zeros(num_internal, int)
        cuts = np.zeros(num_internal)
        low = np.full((2 * num_internal + 1, sample.shape[1]), -np.inf)
        high, node_points = -low, [sample]
        for node in range(num_internal):
            points = node_points[node]
            left = 2 * node + 1
            right = 2 * node + 2
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                cuts[node] = np.median(points[:, axes[node]])
            axis, cut = axes[node], cuts[node]
            node_points += [
                points[points[:, axis] < cut],
                points[points[:, axis] >= cut],
            ]
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis], low[right, axis] = min(cut, high[node, axis]), max(
                cut, low[node, axis]
            )
        return cls(axes, cuts, low[num_internal:], high[num_internal:])

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), int)
        for _ in range(len(self.axes).bit_length()):
            node = 2 * node + 1 + (points[rows, self.axes[node]] >= self.cuts[node])
        return node - len(self.axes)

    def cells_within(self, point: np.ndarray, sq_radius: float) -> np.ndarray:
        """Return the indices of the cells within squared distance ``sq_radius`` of a point."""
        return np.flatnonzero(
            _squared_box_distances(point, self.low, self.high) <= sq_radius
        )


def assign_leaves(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return each point's leaf id, bisecting on the highest-variance axis to ``leaf_size``. Duplicates are split too."""
    leaf_ids = np.zeros(len(points), np.int32)
    stack = [np.arange(len(points))]
    num_leaves = 0
    while stack:
        indices = stack.pop()
        if len(indices) <= leaf_size:
            leaf_ids[indices], num_leaves = num_leaves, num_leaves + 1
        else:
            axis_values = points[indices, points[indices].var(axis=0).argmax()]
            stack += np.array_split(indices[np.argsort(axis_values, kind="stable")], 2)
    return leaf_ids


def iter_nearest_candidates(
    points: np.ndarray, leaf_ids: np.ndarray, queries: np.ndarray, sq_radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search incrementally, visiting each query's next nearest leaf per step and yielding (query, point) index pairs.

    ``points`` must be sorted by ``leaf_ids``. Only points within a query's squared radius are yielded, and the caller
    may shrink ``sq_radii`` in place between steps. A query's search stops at the first leaf outside its radius.
    """
    _, leaf_starts, leaf_sizes = np.unique(
        leaf_ids, return_index=True, return_counts=True
    )
    low = np.minimum.reduceat(points, leaf_starts)
    high = np.maximum.reduceat(points, leaf_starts)
    distances = np.stack(
        [_squared_box_distances(query, low, high) for query in queries]
    )
    active = np.arange(len(queries))
    offsets = np.arange(leaf_sizes.max())
    for next_leaf in distances.argsort(axis=1, kind="stable").T:
        active = active[distances[active, next_leaf[active]] <= sq_radii[active]]
        if not len(active):
            return
        current_leaf = next_leaf[active, None]
        point_indices = leaf_starts[current_leaf] + offsets
        diffs = points.take(point_indices, axis=0, mode="clip") - queries[active, None]
        in_radius = (offsets < leaf_sizes[current_leaf]) & (
            np.einsum("pmd,pmd->pm", diffs, diffs) <= sq_radii[active, None]
        )
        yield active[in_radius.nonzero()[0]], point_indices[in_radius]


def _squared_box_distances(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.square(np.maximum(np.maximum(low - point, point - high), 0)).sum(axis=1)
