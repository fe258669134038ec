"""NumPy and Arrow helpers for vectorized processing of document batches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def scale_hashes(hashes: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Scale hashes to integers in ``[0, n)``, preserving their order."""
    return ((hashes >> 32) * np.asarray(n, np.uint64) >> 32).astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning a mask of the ``keys`` found and their indices in the array."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_by_bytes(column: pa.Array, slice_bytes: int) -> list[pa.Array]:
    """Split a string column at value boundaries into one or more slices of about ``slice_bytes`` bytes."""
    split_indices = 1 + np.flatnonzero(
        np.diff(get_bytes_and_offsets(column)[1][:-1] // slice_bytes)
    )
    return [
        column[start:end]
        for start, end in pairwise([0, *split_indices.tolist(), len(column)])
    ]


def release_free_memory() -> None:
    """Release unused Arrow and NumPy memory. Their allocators do not share it, and workers outlive their tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = whole(column).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split token ids at ``offsets`` and pack each sequence as little-endian unsigned 32-bit integers."""
    return binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(pa.binary())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()
