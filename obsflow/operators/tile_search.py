"""Task-local step of a nearest-neighbour join: reduce a tile's targets to a few candidates per origin."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 6
_ORIGIN_BATCH_SIZE = 2048


def shortlists(
    batches: Iterator[pa.RecordBatch], k: int, reach_km: float, slack_km: float
) -> Iterator[pa.RecordBatch]:
    """Yield each ``_origin`` with its candidate targets in ``_found``.

    Candidates are at most ``slack_km`` beyond the lesser of ``reach_km`` and the distance to the ``k``-th nearest.

    Each input row holds either an ``_origin`` or a ``_target``, plus its ``_point``. A group starts where ``_first``
    is true and must list its targets, sorted by position and id, before its origins.
    """
    for batch in _repeat_targets_per_batch(batches):
        group_ids = np.cumsum(_to_numpy(batch["_first"]))
        points = np.stack([_to_numpy(axis) for axis in batch["_point"].flatten()])
        has_coords = np.isfinite(points).all(axis=0)
        is_target = _to_numpy(batch["_target"].is_valid())
        targets = np.flatnonzero(
            has_coords
            & is_target
            & ~_is_redundant_target(batch["_target"], group_ids, k)
        )
        groups, sizes = np.unique(group_ids[targets], return_counts=True)
        origins = np.flatnonzero(has_coords & ~is_target & np.isin(group_ids, groups))
        if not len(origins):
            continue
        forest = _KDForest(points[:, targets], sizes, k)
        for start in range(0, len(origins), _ORIGIN_BATCH_SIZE):
            chunk = origins[start : start + _ORIGIN_BATCH_SIZE]
            origin, target = forest.search(
                points[:, chunk],
                np.searchsorted(groups, group_ids[chunk]),
                reach_km,
                slack_km,
            )
            offsets = pa.array(
                np.searchsorted(origin, np.arange(len(chunk) + 1)), pa.int32()
            )
            candidates = pa.ListArray.from_arrays(
                offsets, batch["_target"].take(targets[target])
            )
            yield pa.record_batch(
                {"_origin": batch["_origin"].take(chunk), "_found": candidates}
            )


class _KDForest:
    """One k-d tree per contiguous group of points, with construction and traversal vectorized level by level."""

    def __init__(self, points: np.ndarray, size: np.ndarray, k: int) -> None:
        self.k = k
        self.order = np.arange(points.shape[1])
        levels = []
        start = np.cumsum(size) - size
        while len(size):
            node, point_idx = _expand_ranges(start, size)
            coords = points.take(self.order[point_idx], axis=1)
            offsets = np.cumsum(size) - size
            low = np.minimum.reduceat(coords, offsets, axis=1)
            high = np.maximum.reduceat(coords, offsets, axis=1)
            split_coords = coords[
                (high - low).argmax(axis=0)[node], np.arange(len(node))
            ]
            self.order[point_idx] = self.order[
                point_idx[np.lexsort((split_coords, node))]
            ]
            should_split = size > max(_LEAF_SIZE, 2 * k)
            half = size // 2
            levels.append(
                (
                    start,
                    size,
                    low,
                    high,
                    np.where(should_split, 2 * np.cumsum(should_split) - 2, -1),
                )
            )
            start = np.column_stack([start, start + half])[should_split].ravel()
            size = np.column_stack([half, size - half])[should_split].ravel()
        self.points = points.take(self.order, axis=1)
        self.levels = [(*level, *self._balls(*level[:2])) for level in levels]

    def search(
        self, points: np.ndarray, node: np.ndarray, max_km: float, slack_km: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the origin and target indices of candidate pairs, sorted by origin. ``node`` is each origin's root."""
        origin = np.arange(len(node))
        upper_bound = np.full(len(node), max_km)
        leaves = []
        for start, size, low, high, left_child, centre, radius in self.levels:
            coords = points.take(origin, axis=1)
            np.minimum.at(
                upper_bound,
                origin,
                _vector_norms(coords - centre.take(node, axis=1)) + radius[node],
            )
            box_distance = _vector_norms(
                coords - coords.clip(low.take(node, axis=1), high.take(node, axis=1))
            )
            should_visit = box_distance <= upper_bound[origin] + slack_km
            child = left_child[node]
            leaf = np.flatnonzero(should_visit & (child < 0))
            inner = np.flatnonzero(should_visit & (child >= 0))
            leaves.append((origin[leaf], start[node[leaf]], size[node[leaf]]))
            origin = np.tile(origin[inner], 2)
            node = np.concatenate([child[inner], child[inner] + 1])

        origin, start, size = map(np.concatenate, zip(*leaves))
        leaf, target = _expand_ranges(start, size)
        origin = origin[leaf]
        distance_km = _vector_norms(
            points.take(origin, axis=1) - self.points.take(target, axis=1)
        )
        in_range = np.flatnonzero(distance_km <= upper_bound[origin] + slack_km)
        in_range = in_range[np.lexsort((distance_km[in_range], origin[in_range]))]
        origin = origin[in_range]
        target = target[in_range]
        distance_km = distance_km[in_range]
        is_kth = np.arange(len(origin)) - np.searchsorted(origin, origin) == self.k - 1
        upper_bound[origin[is_kth]] = distance_km[is_kth]
        is_candidate = distance_km <= upper_bound[origin] + slack_km
        return origin[is_candidate], self.order[target[is_candidate]]

    def _balls(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and radius of a ball bounding ``k`` points of each node (infinite if it has fewer)."""
        first = start + (size - self.k).clip(0, size // 2)
        centre = self.points.take(first, axis=1)
        last = start + size - 1
        radii = [
            _vector_norms(
                self.points.take(np.minimum(first + n, last), axis=1) - centre
            )
            for n in range(self.k)
        ]
        return centre, np.where(size >= self.k, np.max(radii, axis=0), np.inf)


def _repeat_targets_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows, repeating a group's targets in every batch that its origins span."""
    carryover, buffered = [], []
    for batch in chain(filter(len, batches), [None]):
        if batch is not None:
            buffered.append(batch)
        # Buffer at least as many new rows as are carried over, to keep the total work linear in the input size.
        if buffered and (
            batch is None or sum(map(len, buffered)) >= sum(map(len, carryover))
        ):
            (combined,) = (
                pa.Table.from_batches(carryover + buffered)
                .combine_chunks()
                .to_batches()
            )
            yield combined
            last_group = combined.slice(
                np.flatnonzero(_to_numpy(combined["_first"])).max(initial=0)
            )
            carryover = [last_group.filter(last_group["_target"].is_valid())]
            buffered = []


def _is_redundant_target(
    targets: pa.StructArray, group_ids: np.ndarray, k: int
) -> np.ndarray:
    """Flag targets that share a position with ``k`` targets of lower id, and so can never rank in the top ``k``."""
    keys = np.stack(
        [
            group_ids,
            _to_numpy(targets.field("target_lat")),
            _to_numpy(targets.field("target_lon")),
        ]
    )
    return (np.arange(len(group_ids)) >= k) & (keys == np.roll(keys, k, axis=1)).all(
        axis=0
    )


def _expand_ranges(
    start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of every integer in the given ranges."""
    range_idx = np.repeat(np.arange(len(size)), size)
    return (
        range_idx,
        np.arange(len(range_idx)) + (start + size - np.cumsum(size))[range_idx],
    )


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", vectors, vectors))


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
