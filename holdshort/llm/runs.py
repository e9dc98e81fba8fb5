"""Helpers for ragged arrays, stored as a flat NumPy array plus the length of each list (run)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(start_values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return concatenated integer ranges with the given start values and lengths."""
    return np.repeat(start_values - starts(lengths), lengths) + np.arange(lengths.sum())


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    non_empty = lengths > 0
    totals = np.add.reduceat(values, starts(lengths)[non_empty])
    result = np.zeros(len(lengths), totals.dtype)
    result[non_empty] = totals
    return result


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from their predecessor; the first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run, returning the values and the new lengths."""
    sorted_values = values.copy()
    offsets = starts(lengths)
    for start, length in zip(offsets.tolist(), lengths.tolist(), strict=True):
        sorted_values[start : start + length].sort()
    is_first = change_mask(sorted_values)
    is_first[offsets[lengths > 0]] = True
    return sorted_values[is_first], sums(is_first, lengths)


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert the runs to an Arrow list array."""
    return pa.ListArray.from_arrays(_offsets(lengths), pa.array(values))


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert the runs to an Arrow binary array holding each run's raw bytes."""
    buffers = [
        None,
        _offsets(lengths * values.itemsize).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
