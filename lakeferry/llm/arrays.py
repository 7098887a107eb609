"""NumPy and Arrow helpers for vectorized operations on ragged arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], run_lengths(starts, len(sorted_values))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into slices whose total weight, excluding the last row, is at most `limit`."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit)
    return pairwise([*starts.tolist(), len(weights)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values in place for full bit avalanche."""
    values ^= values >> np.uint64(30)
    values *= _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight-byte window at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each row of counts, with seven data bits and a high continuation bit per byte.

    Spark copies a binary value in bulk, but an array element by element, at eight bytes each.
    """
    width = max(1, -(-int(counts.max(initial=0)).bit_length() // 7))
    octets = np.empty((len(counts), width), np.uint8)
    is_used = np.ones((len(counts), width), bool)
    for byte_idx in range(width):
        remaining = counts >> 7 * byte_idx
        has_more = remaining > 127
        octets[:, byte_idx] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        is_used[:, byte_idx + 1 : byte_idx + 2] = has_more[:, None]
    data = octets.ravel().compress(is_used.ravel())
    return to_binary_array(data, np.append(0, np.flatnonzero(data < 128) + 1)[offsets])


def decode_varints(column: pa.Array) -> np.ndarray:
    """Decode the output of `encode_varints` into a flat array of counts."""
    data, _ = flatten_bytes(column)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)[:-1]
    octets, byte_idx = data[starts], 0
    counts = (octets & 127).astype(np.int64)
    pending = np.flatnonzero(octets > 127)
    while len(pending):
        byte_idx += 1
        octets = data[starts[pending] + byte_idx]
        counts[pending] |= (octets & 127).astype(np.int64) << 7 * byte_idx
        pending = pending.compress(octets > 127)
    return counts


def to_list_array(rows: list[np.ndarray]) -> pa.Array:
    """Convert rows of 64-bit integers to an Arrow list array."""
    values = np.concatenate([np.empty(0, np.int64), *rows])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def from_list_array(column: pa.Array) -> list[np.ndarray]:
    """Convert an Arrow list array to one NumPy array per row. Inverse of `to_list_array`."""
    values = column.values.to_numpy()
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]
