"""Compute partition offsets and overlaps for hot groups from per-range row counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from lakeferry.operators.skew import Range


class PartitionSpan(NamedTuple):
    """A partition's bounds within its group. The bounds exclude overlap; `n_rows` includes it."""

    start: int
    end: int | None
    group_size: int | None
    n_rows: int | None


# Partition 0 represents every unsplit group.
_WHOLE_GROUP = PartitionSpan(0, None, None, None)


@dataclass(frozen=True)
class PartitionLayout:
    """The assignment of hot groups' rows to partitions.

    Attributes:
        spans: Partition spans, indexed by partition number.
        homes: For each range, a (partition, wrap count) pair per partition that receives its rows.
    """

    ranges: Sequence[Range]
    spans: list[PartitionSpan]
    homes: list[list[tuple[int, int]]]


def build_partition_layout(
    ranges: Sequence[Range], range_sizes: Sequence[int], overlap: int, wrap_around: bool
) -> PartitionLayout:
    """Assign each partition its own ranges, plus enough subsequent ranges to cover `overlap`."""
    layout = PartitionLayout(ranges, [_WHOLE_GROUP], [[] for _ in ranges])
    for _, group_indexes in groupby(
        range(len(ranges)), lambda index: ranges[index].group
    ):
        indexes = list(group_indexes)
        start = 0
        group_size = sum(range_sizes[index] for index in indexes)
        for partition_id, partition_indexes in groupby(
            indexes, lambda index: ranges[index].part
        ):
            first, *rest = partition_indexes
            end = start + sum(range_sizes[index] for index in [first, *rest])
            overlap_end = (
                end + overlap if wrap_around else min(end + overlap, group_size)
            )
            cursor, n_rows = first - indexes[0], 0
            while start < end and start + n_rows < overlap_end:
                wrap_count, offset = divmod(cursor, len(indexes))
                layout.homes[indexes[offset]].append((partition_id, wrap_count))
                cursor = cursor + 1
                n_rows = n_rows + range_sizes[indexes[offset]]
            layout.spans.append(PartitionSpan(start, end, group_size, n_rows))
            start = end
    for hot_range, targets in zip(ranges, layout.homes):
        # Assign empty ranges too, so the row count check catches rows added after counting.
        if not targets:
            targets.append((hot_range.part, 0))
    return layout
