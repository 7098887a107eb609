"""Pivot-based Voronoi partitioning of sets by Jaccard distance, within a single task.

Jaccard distance (one minus the similarity) satisfies the triangle inequality. If two similar sets
have different nearest pivots, each is therefore at most twice the distance threshold farther from
the other's pivot than from its own. Replicating the sets in that boundary window to the later
region co-locates every similar pair. Most texts are nearly equidistant from all pivots and would
fall in every window, so they form an outer region, from which nothing is replicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from lakeferry.llm import arrays

# Number of sets sampled from a region as pivot candidates.
PIVOT_CANDIDATES = 8

# Split only if the resulting regions contain at most this fraction of the pairs.
MAX_SPLIT_COST_RATIO = 0.75

# Tolerance added to boundary windows so that rounding errors cannot drop a match.
EPSILON = 1e-9

# Sets farther than this from every pivot belong to the outer region.
_PIVOT_RADIUS = 0.5

_SPARE_SHARE = Fraction(1, 50)
_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class Threshold:
    """The minimum similarity for a match, stored as a fraction for exact integer comparisons."""

    similarity: Fraction

    @property
    def radius(self) -> float:
        return float(1 - self.similarity)

    def links(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        return (
            intersections * self.similarity.denominator
            >= unions * self.similarity.numerator
        )

    def spare(self, size: int) -> int:
        """Return the slack: how many prefix shingles a set may skip, far below a match's overlap."""
        return math.floor(size * self.similarity * _SPARE_SHARE)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length for a set of the given size.

        Under any global ordering, similar sets' prefixes overlap by more than their combined slack.
        """
        max_unshared = size - math.ceil(size * self.similarity)
        max_match_size = math.floor(size / self.similarity)
        return min(
            size, max_unshared + self.spare(size) + self.spare(max_match_size) + 1
        )


@dataclass(frozen=True)
class Split:
    """A partitioning of sets by pivot. Each matrix has one row per pivot and one column per set.

    Attributes:
        linked: Whether the set matches the pivot itself.
        regions: Whether the set is in the pivot's region or boundary window. An extra final row
            represents the outer region.
    """

    distances: np.ndarray
    linked: np.ndarray
    regions: np.ndarray

    @property
    def is_worthwhile(self) -> bool:
        n_sets = self.regions.shape[1]
        return (self.regions.sum(axis=1) ** 2).sum() <= MAX_SPLIT_COST_RATIO * n_sets**2


def choose_pivots(candidates: list[np.ndarray]) -> list[int]:
    """Select the medoid, then each candidate beyond `_PIVOT_RADIUS` from all earlier pivots."""
    intersections, unions = _overlaps(candidates, candidates)
    distances = 1 - intersections / unions
    pivots: list[int] = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable").tolist():
        if (distances[candidate, pivots] > _PIVOT_RADIUS).all():
            pivots.append(candidate)
    return pivots


def split_by_pivots(
    pivots: list[np.ndarray], sets: list[np.ndarray], threshold: Threshold
) -> Split:
    intersections, unions = _overlaps(pivots, sets)
    distances = 1 - intersections / unions
    min_distances = distances.min(axis=0)
    primary_region = np.where(
        min_distances <= _PIVOT_RADIUS, distances.argmin(axis=0), len(pivots)
    )
    is_primary_or_later = np.arange(len(pivots))[:, None] >= primary_region
    inner = is_primary_or_later & (
        distances - min_distances <= 2 * threshold.radius + EPSILON
    )
    outer = min_distances + threshold.radius + EPSILON >= _PIVOT_RADIUS
    return Split(
        distances, threshold.links(intersections, unions), np.vstack([inner, outer])
    )


def cluster_sets(sets: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """Label each set with the smallest index in its connected component. Sets must be non-empty."""
    roots = np.arange(len(sets))
    regions = [np.arange(len(sets))]
    while regions:
        members = regions.pop()
        if _is_connected(roots[members]):
            continue
        region_sets = [sets[member] for member in members]
        if len(members) > PIVOT_CANDIDATES:
            pivots, split = _sample_pivots_and_split(region_sets, threshold)
            _merge_components(roots, members[pivots], members, split.linked)
            if _is_connected(roots[members]):
                continue
            if split.is_worthwhile:
                regions += [members[mask] for mask in split.regions]
                continue
        _merge_components(
            roots,
            members,
            members,
            np.triu(threshold.links(*_pairwise_overlaps(region_sets)), 1),
        )
    return roots


def iter_links(
    sets: list[np.ndarray], threshold: Threshold
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield all similar pairs as arrays of lower index, higher index and similarity.

    Pairs in a boundary window may be yielded more than once.
    """
    regions = [np.arange(len(sets))]
    while regions:
        members = regions.pop()
        region_sets = [sets[member] for member in members]
        if len(members) > PIVOT_CANDIDATES:
            _, split = _sample_pivots_and_split(region_sets, threshold)
            if split.is_worthwhile:
                regions += [members[mask] for mask in split.regions if mask.any()]
                continue
        intersections, unions = _pairwise_overlaps(region_sets)
        left, right = np.nonzero(np.triu(threshold.links(intersections, unions), 1))
        yield members[left], members[right], intersections[left, right] / unions[
            left, right
        ]


def _sample_pivots_and_split(
    sets: list[np.ndarray], threshold: Threshold
) -> tuple[np.ndarray, Split]:
    candidates = np.arange(PIVOT_CANDIDATES) * (len(sets) // PIVOT_CANDIDATES)
    pivots = candidates[choose_pivots([sets[candidate] for candidate in candidates])]
    return pivots, split_by_pivots([sets[pivot] for pivot in pivots], sets, threshold)


def _overlaps(
    pivots: list[np.ndarray], sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for each (pivot, set) pair."""
    sizes = np.array([len(shingles) for shingles in sets])
    flat = np.concatenate(sets)
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    intersections = np.empty((len(pivots), len(sets)), np.int64)
    for row, pivot in enumerate(pivots):
        is_shared = pivot.take(np.searchsorted(pivot, flat), mode="clip") == flat
        intersections[row] = np.add.reduceat(is_shared, starts, dtype=np.int64)
    return (
        intersections,
        np.array([[len(pivot)] for pivot in pivots]) + sizes - intersections,
    )


def _pairwise_overlaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compute all-pairs `_overlaps` by incidence matrix product, for sets pivots cannot split."""
    sizes = np.array([len(shingles) for shingles in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = arrays.run_starts(flat[order])
    counts = arrays.run_lengths(starts, len(flat))
    intersections = np.full(
        (len(sets), len(sets)), np.count_nonzero(counts == len(sets))
    )
    partially_shared = np.flatnonzero((counts > 1) & (counts < len(sets)))
    block_size = max(1, _MATRIX_CELLS // len(sets))
    for block_start in range(0, len(partially_shared), block_size):
        block = partially_shared[block_start : block_start + block_size]
        incidence = np.zeros((len(block), len(sets)), np.float32)
        block_set_ids = set_ids[arrays.ranges(starts[block], counts[block])]
        incidence[np.repeat(np.arange(len(block)), counts[block]), block_set_ids] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections, sizes[:, None] + sizes - intersections


def _is_connected(roots: np.ndarray) -> bool:
    return bool((roots == roots[:1]).all())


def _merge_components(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> None:
    """Merge the components connected by the `adjacency` matrix, updating `roots` in place."""
    row_idx, col_idx = np.nonzero(adjacency)
    left = roots[rows[row_idx]]
    right = roots[columns[col_idx]]
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
        left, right = roots[left], roots[right]
