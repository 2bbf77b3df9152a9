"""Executor-side NumPy and Arrow helpers shared by several operators."""

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all columns are constant."""
    size = len(columns[0])
    is_run_start = np.zeros(size, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=size)


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any of the half-open ranges."""
    boundaries = np.column_stack(merge_ranges(starts, stops)).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position, given the items' `offsets`."""
    return np.searchsorted(offsets, positions, "right") - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = values * np.uint64(_GOLDEN_RATIO_64)
    mixed ^= mixed >> 32
    mixed *= np.uint64(_MIX_MULTIPLIER)
    mixed ^= mixed >> 29
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window by repeatedly doubling the hashed width."""
    values = values.astype(np.uint64, copy=False)
    hashes, width = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_GOLDEN_RATIO_64, width, 2**64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_RATIO_64) + values[width:]
            width += 1
    return mix64(hashes)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def sliding_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a view of each sliding window as a single byte string, for exact comparisons."""
    num_windows = max(len(values) - window_size + 1, 0)
    return np.ndarray(
        num_windows,
        f"S{window_size * values.itemsize}",
        values,
        strides=values.itemsize,
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array with no nulls. Inverse of `to_binary`."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
