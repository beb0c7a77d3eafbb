"""Helpers for rebatching Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def compute_run_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based run id for each row, where a run is consecutive rows with equal numeric keys."""
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.cumsum(key_changed)])


def align_batches_to_keys(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows so that no run of equal keys is split. At most one batch and one run are held in memory."""
    pending = None
    for batch in filter(len, batches):
        table = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        run_ids = compute_run_ids(table, keys)
        last_run_start = int(np.searchsorted(run_ids, run_ids[-1]))
        if last_run_start:
            yield table.slice(0, last_run_start)
        pending = table.slice(last_run_start)
    if pending is not None:
        yield pending


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding each slice's last row, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )
