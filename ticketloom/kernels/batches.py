"""Utilities to regroup sorted Arrow batches by task and enumerate the row pairs to compare."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task compares its LEFT rows with its RIGHT rows, or its BOTH rows with each other.
LEFT, RIGHT, BOTH = 0, 1, 2

# Rows scored at a time: enough for a fast matrix product, few enough to keep the scores in cache.
CHUNK_ROWS = 128

# A kernel uses many times its input size in memory, so batches of small tasks are capped.
_MAX_BATCH_BYTES = 2**22


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length numeric lists to a float64 matrix."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to an Arrow binary column."""
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def joined(values: pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.cast(pa.binary())
    )
    return pc.binary_join(lists, b"")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return (
        values.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def deduplicate_by_fingerprint(
    table: pa.Table, task_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate rows by ``fingerprint`` within each task, keeping the first occurrence.

    Returns the indices of the retained rows, the total ``weight`` of each duplicate group, and the
    inverse index that maps every input row to its position among the retained rows.
    """
    inverse = factorize(
        pa.chunked_array([task_ids * len(task_ids) + factorize(table["fingerprint"])])
    )
    weight = np.bincount(inverse, table["weight"].to_numpy()).astype(np.int64)
    return np.unique(inverse, return_index=True)[1], weight, inverse


def assign_run_ids(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based ID to each run of consecutive rows with equal, non-null keys."""
    is_run_start = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        is_run_start[1:] |= np.asarray(
            pc.not_equal(table[key][1:], table[key][:-1]), dtype=bool
        )
    return np.cumsum(is_run_start)


def run_starts(run_ids: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative values."""
    return np.flatnonzero(np.diff(run_ids, prepend=-1))


def expand_ranges(
    offsets: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each index in the selected ``offsets`` ranges and its range's position in ``selected``."""
    lengths = offsets[selected + 1] - offsets[selected]
    parent_indices = np.repeat(np.arange(len(selected)), lengths)
    return (
        np.arange(len(parent_indices))
        + (offsets[selected + 1] - np.cumsum(lengths))[parent_indices],
        parent_indices,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal keys are never split across tables.

    Apart from its first key group, each table has a bounded size in bytes, regardless of row width.
    """
    buffered: list[pa.RecordBatch] = []
    buffered_key = None
    for batch in _split_large_batches(batches):
        last_key = batch.select(keys)[-1:]
        if buffered and last_key.equals(buffered_key):
            buffered.append(batch)
            continue
        last_run_start = run_starts(assign_run_ids(batch, keys))[-1]
        if buffered or last_run_start:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_run_start]]
            ).combine_chunks()
        buffered = [batch[last_run_start:]]
        buffered_key = last_key
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > _MAX_BATCH_BYTES:
            yield from _split_large_batches(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]]
            )
        elif batch.num_rows:
            yield batch


class ComparisonRanges:
    """The range of rows to compare each row with, for input sorted by task and side.

    This lets many small tasks share one matrix product. Each pair is visited once, from its earlier
    row, or in both directions with ``both_ways``. Rows with the same ``camp`` (task and side) are
    compared with the same other rows.
    """

    def __init__(
        self,
        task_ids: np.ndarray,
        side: np.ndarray | int = BOTH,
        both_ways: bool = False,
    ):
        group_key = 3 * task_ids + side
        self.task, self.camp = task_ids, group_key
        target_key = np.where(
            side == BOTH, group_key, 3 * task_ids + (LEFT + RIGHT - side)
        )
        self.start = np.searchsorted(group_key, target_key, "left")
        self.stop = np.searchsorted(group_key, target_key, "right")
        if not both_ways:
            self.start = np.maximum(self.start, np.arange(1, len(task_ids) + 1))

    def among(self, rows: np.ndarray) -> ComparisonRanges:
        """Return the ranges restricted to the given ascending rows, reindexed from 0."""
        subset = copy(self)
        subset.task, subset.camp = self.task[rows], self.camp[rows]
        subset.start, subset.stop = np.searchsorted(
            rows, [self.start[rows], self.stop[rows]]
        )
        return subset

    def strips(self) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield chunks of row indices, each with a slice covering all their comparison ranges."""
        active = np.flatnonzero(self.start < self.stop)
        for offset in range(0, len(active), CHUNK_ROWS):
            rows = active[offset : offset + CHUNK_ROWS]
            yield rows, slice(self.start[rows].min(), self.stop[rows].max())

    def excludes(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the (row, column) pairs that must not be compared."""
        rows = rows[:, None]
        return (
            (columns < self.start[rows])
            | (columns >= self.stop[rows])
            | (columns == rows)
        )
