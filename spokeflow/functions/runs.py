"""Executor-side helpers for runs of equal keys in sorted arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``target_rows`` rows per batch, never splitting a key group."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            combined = pa.concat_batches(buffer)
            split_idx = find_run_starts(combined[key].to_numpy())[-1]
            if split_idx:
                yield combined[:split_idx]
            buffer = [combined[split_idx:]]
            buffered_rows = buffered_rows - split_idx
    if buffered_rows:
        yield pa.concat_batches(buffer)
