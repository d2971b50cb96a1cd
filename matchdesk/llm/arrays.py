"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def select_rows_in_place(columns: list[np.ndarray], rows: np.ndarray) -> None:
    """Replace each column with ``column[rows]``, copying one column at a time to limit peak memory."""
    for index in range(len(columns)):
        columns[index] = columns[index][rows]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster on large integer arrays than the hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign zero-based codes to the distinct rows of non-negative integer columns, in order of first appearance."""
    codes = np.zeros(len(columns[0]), np.int64)
    num_codes = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if num_codes * radix >= 1 << 63:
            codes, num_codes = _dictionary_encode(codes), len(codes)
        codes = codes * radix + column.astype(np.int64)
        num_codes = num_codes * radix
    return _dictionary_encode(codes)


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of unsigned integer columns. The hash depends on column order."""
    hashes = np.uint64(1)
    for column in columns:
        hashes = hashes + column
        hashes ^= hashes >> 30
        hashes *= _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 27
        hashes *= _HASH_MULTIPLIERS[1]
        hashes ^= hashes >> 31
    return hashes


def crosstab(
    row_indices: np.ndarray, column_indices: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a contingency table that counts each (row, column) pair."""
    return np.bincount(
        row_indices * shape[1] + column_indices, minlength=shape[0] * shape[1]
    ).reshape(shape)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    _, offsets_buffer, data_buffer = (
        large_binary := strings.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds one list's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
