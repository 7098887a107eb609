"""Task-local bucketing and sorting of suffixes by their window (the first `width` bytes)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakeferry.llm import arrays

_DIGIT_BYTES = 8

# Number of windows per chunk when computing anchors, sized to keep the arrays in the CPU cache.
_CHUNK_WINDOWS = 1 << 15

# Periodic text has the same anchor throughout, so split runs at multiples of this length.
_RUN_WINDOWS = 1 << 10


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows that fall into the same bucket.

    Attributes:
        rows, starts, counts: Each run's text index, start offset in that text, and window count.
        n_anchors: Upper bound on the anchor occurrences in each run. A bucket needs at least two
            occurrences to contain duplicate windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray
    n_anchors: np.ndarray


def bucket_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> Runs:
    """Assign each window of each text to a bucket determined only by the window's bytes.

    The bucket is the hash of the window's anchor (minimizer): the substring of length
    `anchor_bytes` with the smallest hash. Adjacent windows usually share an anchor, so they can be
    shuffled as one piece of text.
    """
    n_windows = len(data) - width + 1
    if n_windows <= 0:
        return Runs(*[np.empty(0, np.int64)] * 5)
    changes, hashes = [], []
    for chunk_start in range(0, n_windows, _CHUNK_WINDOWS):
        chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + width - 1]
        chunk_changes, anchor_hashes = _anchor_changes(chunk, width, anchor_bytes)
        changes.append(chunk_start + chunk_changes)
        hashes.append(anchor_hashes)
    changes = np.concatenate(changes)
    hashes = np.concatenate(hashes)
    # Also split at each text's start and after its last window, then drop windows that cross texts.
    limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    bounds, _ = arrays.unique_counts(np.concatenate([changes, offsets, limits]))
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid_indices = np.flatnonzero(bounds[:-1] < limits[rows])
    rows = rows[valid_indices]
    counts = np.diff(bounds)[valid_indices]
    starts = bounds[valid_indices] - offsets[rows]
    buckets = hashes[np.searchsorted(changes, bounds[valid_indices], "right") - 1].view(
        np.int64
    )
    run_starts = arrays.run_starts(rows, buckets, starts // _RUN_WINDOWS)
    merged_counts = np.diff(
        arrays.lengths_to_offsets(counts)[np.append(run_starts, len(rows))]
    )
    return Runs(
        rows[run_starts],
        starts[run_starts],
        merged_counts,
        buckets[run_starts],
        arrays.run_lengths(run_starts, len(rows)),
    )


def group_equal_prefixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort suffixes by their first `depth` bytes. The input must be grouped by bucket.

    Each pass takes the next most significant digit, sorts the groups in which it varies, and
    drops singleton groups.

    Returns:
        The suffixes with duplicate windows, in group order, and a mask marking each group's start.
    """
    digit_bytes = min(depth, _DIGIT_BYTES)
    uint64_windows = arrays.sliding_uint64(data)
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[arrays.run_starts(buckets)] = True
    suffixes = suffixes.copy()
    for offset in range(0, depth, digit_bytes):
        digits = uint64_windows[min(offset, depth - digit_bytes) :][suffixes]
        if digit_bytes < _DIGIT_BYTES:
            digits &= np.uint64(256**digit_bytes - 1)
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if len(mismatches):
            bounds = np.append(np.flatnonzero(is_group_start), len(suffixes))
            groups = np.searchsorted(bounds, mismatches, "right") - 1
            groups = groups[arrays.run_starts(groups)]
            sizes = bounds[groups + 1] - bounds[groups]
            indices = arrays.ranges(bounds[groups], sizes)
            order = indices[
                np.lexsort((digits[indices].byteswap(), np.repeat(groups, sizes)))
            ]
            suffixes[indices] = suffixes[order]
            is_group_start[indices[arrays.run_starts(digits[order])]] = True
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        if not has_match.all():
            suffixes = suffixes[has_match]
            is_group_start = is_group_start[has_match]
    return suffixes, is_group_start


def _anchor_changes(
    data: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash."""
    hashes = _substring_hashes(data, anchor_bytes)
    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    position_mask = np.uint64((1 << (_CHUNK_WINDOWS + width).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span, n_candidates = 1, width - anchor_bytes + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    changes = arrays.run_starts(minima)
    return changes, hashes[minima[changes] & position_mask]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    span = _DIGIT_BYTES if length >= _DIGIT_BYTES else 1
    blocks = arrays.sliding_uint64(data)[: len(data) - span + 1] if span > 1 else data
    hashes = arrays.mix64(blocks.astype(np.uint64))
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * arrays.GOLDEN_RATIO_64 + hashes[step:]
        span = span + step
        hashes ^= hashes >> np.uint64(32)
    return hashes
