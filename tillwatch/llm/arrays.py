"""NumPy helpers shared by several operators."""

import numpy as np
import pyarrow as pa

# Multipliers from the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    mixed = values * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 29
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 32
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine unsigned arrays element-wise into 64-bit hashes. Argument order matters."""
    combined = first.astype(np.uint64)
    for other in others:
        combined *= _GOLDEN_RATIO_64
        combined += other
    return mix64(combined)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each index, zero-padding the end."""
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    return combine_hashes(
        *(padded[offset : offset + len(values)] for offset in range(width))
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the offsets of contiguous groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each contiguous group. Empty groups sum to 0."""
    non_empty = bounds[:-1] < bounds[1:]
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums
