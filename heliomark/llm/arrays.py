"""NumPy helpers for ragged arrays: lists flattened into one array, with `bounds` holding their offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, so that each output bit depends on all input bits."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> np.uint64(30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to one of `n_buckets` (under 2**32) equal-width buckets, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive elements that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


class HashIndex:
    """Index over sorted 64-bit hashes. A bitmap prefilter rejects most misses before the binary search."""

    SLOTS_PER_HASH = 16

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._occupied = np.zeros(self.SLOTS_PER_HASH * len(sorted_hashes) + 1, bool)
        self._occupied[hash_bucket(sorted_hashes, len(self._occupied))] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that are present, and their positions in the sorted array."""
        candidates = np.flatnonzero(
            self._occupied[hash_bucket(hashes, len(self._occupied))]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        found = self.hashes[positions] == hashes[candidates]
        return candidates[found], positions[found]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list as one Arrow binary value containing the raw bytes of its elements."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_binary_array` into values and bounds. Also reads the bytes of string arrays."""
    column = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
