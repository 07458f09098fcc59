"""NumPy helpers for ragged arrays, stored as a flat array where segment ``i`` is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``starts[i]:starts[i] + lengths[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Booleans and integers are accumulated as int64."""
    sums = np.zeros(
        len(offsets) - 1, values.dtype if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` index pair as a zero-based code, in order of first appearance."""
    return to_numpy(
        pa.array(left.astype(np.int64) << 32 | right).dictionary_encode().indices
    )


def is_repeated(codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes)[codes] > 1


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range ``starts[i]:ends[i]``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(
    values: pa.Array, segment_ids: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into one list per segment. ``segment_ids`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids, np.arange(n_lists + 1)).astype(np.int32), values
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end
