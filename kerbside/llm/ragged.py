"""Ragged array utilities for variable-length segments stored as a flat NumPy array with start offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def totals(
    values: np.ndarray, offsets: np.ndarray, reducer: np.ufunc = np.add, fill_value=0
) -> np.ndarray:
    """Reduce each segment with ``reducer`` (sum by default), returning ``fill_value`` for empty segments."""
    non_empty = np.diff(offsets) > 0
    result = np.full(
        len(non_empty),
        fill_value,
        dtype=np.int64 if values.dtype == bool else values.dtype,
    )
    result[non_empty] = reducer.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element in each run of equal values."""
    result = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=result[1:])
    return result


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integer keys.

    Packing each key and its index into one integer before sorting is several times faster than ``np.argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
