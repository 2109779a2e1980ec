"""Helpers for ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[..., nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], axis=-1)
    return sums


def batch_ranges(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``batch_size`` elements. An oversized row gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def from_arrow_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_arrow_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets. Inverse of :func:`from_arrow_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two non-negative 32-bit integers into one int64 that preserves the pair's sort order."""
    return high.astype(np.int64) << 32 | low


def unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed integers into their high and low 32 bits. Inverse of :func:`pack_pair`."""
    return packed >> 32, packed & 0xFFFFFFFF
