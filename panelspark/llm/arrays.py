"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 64


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of strings.

    A task's working memory then follows its longest text, whatever the session's batch size.
    """
    for batch in batches:
        sizes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*find_run_starts(sizes.cumsum() // limit), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch(
    batches: Iterable[pa.RecordBatch], rows: int, max_bytes: float = np.inf
) -> Iterator[pa.Table]:
    """The same rows in tables of the given size. The last is shorter, and so is one that has reached ``max_bytes``."""
    held, size = [], 0
    for batch in batches:
        while size + len(batch) >= rows:
            yield pa.Table.from_batches([*held, batch[: rows - size]])
            batch, held, size = batch[rows - size :], [], 0
        held.append(batch)
        size += len(batch)
        if size and sum(part.nbytes for part in held) >= max_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows begins that are equal in all of some parallel arrays."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """How many equal values directly precede each one."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All the ranges ``start, ..., end - 1``, one after another."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_sorted_positions(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's position in a sorted array, or -1 if it is absent."""
    if not len(ordered):
        return np.full(len(values), -1)
    positions = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[positions] == values, positions, -1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A list column whose n-th row holds ``values[offsets[n]:offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column; the inverse of :func:`to_lists`."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
