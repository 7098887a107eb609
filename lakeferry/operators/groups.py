"""Skew-tolerant window operations over ordered groups of any size.

A window partitioned by tenant sorts each tenant in a single task. To avoid that, the few hot groups
are range-partitioned by sort order, and the window runs over these logical partitions. Every other
group is a single partition. Each partition's offset within its group comes from a separate pass
over only the key and sort columns. The full rows are read once and shuffled once.

Because of these extra passes, `rows` must be deterministic and should be cheap to compute.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    raise_error,
    row_number,
    when,
)

from lakeferry.functions.columns import Order, column, nested_literal, sort_orders
from lakeferry.operators.layout import PartitionLayout, build_partition_layout
from lakeferry.operators.skew import RANGE, Skew, find_split_points

POSITION = "_position"
GROUP_SIZE = "_group_size"
PART = "_part"
PART_START = "_part_start"
PART_END = "_part_end"

_WRAP_COUNT = "_ring_lap"

_SOURCE_CHANGED_MESSAGE = (
    "The rows changed while they were being read. Read one fixed version of the table."
)


@dataclass(frozen=True)
class GroupPartitions:
    """Rows in logical partitions that each fit one task, keyed by `keys` and sorted by `order`.

    When constructed directly, each group is one partition. `cut_into_parts` also splits hot groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Order

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*map(column, self.keys)).orderBy(
            *sort_orders(self.order)
        )

    @property
    def is_hot(self) -> Column:
        """A predicate matching any row, in any DataFrame, whose keys belong to a split group."""
        return lit(False)

    def numbered(self, limit: Column | None = None) -> DataFrame:
        """Add each row's 0-based `POSITION` within its group and the `GROUP_SIZE`.

        `PART_START` and `PART_END` are the partition's bounds, excluding overlap. `PART_END` is
        null for an unsplit group. `limit` caps the number of rows per group and must be constant
        within a group.
        """
        rows = self.rows.withColumns(self._figures())
        return rows if limit is None else rows.where(col(POSITION) < limit)

    def for_each_part(self, summary: DataFrame) -> DataFrame:
        """Replicate each group's summary rows to all its partitions so they can join on `keys`."""
        return summary

    def with_rows(self, rows: DataFrame, *extra_keys: str) -> GroupPartitions:
        """Return a copy with new `rows`, which may add columns or omit whole partitions.

        `extra_keys` distinguish replicas of the same partition.
        """
        return replace(self, rows=rows, keys=[*self.keys, *extra_keys])

    def _figures(self) -> dict[str, Column]:
        unbounded_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            POSITION: row_number().over(self.window) - expr("1L"),
            GROUP_SIZE: count(lit(1)).over(unbounded_window),
            PART_START: expr("0L"),
            PART_END: expr("bigint(NULL)"),
        }


@dataclass(frozen=True)
class _RangePartitions(GroupPartitions):
    skew: Skew
    layout: PartitionLayout

    @property
    def is_hot(self) -> Column:
        return self.skew.is_hot

    def numbered(self, limit: Column | None = None) -> DataFrame:
        if limit is None:
            return super().numbered()
        # Prune partitions that start beyond the limit before the shuffle.
        pruned = self.with_rows(self.rows.where(self._span("start") < limit))
        return pruned.numbered().where(col(POSITION) < limit)

    def for_each_part(self, summary: DataFrame) -> DataFrame:
        # Include partition 0 in case an unsplit group's fingerprint collides with a hot group's.
        partition_ids = defaultdict(lambda: {0})
        for hot_range in self.layout.ranges:
            partition_ids[self.skew.groups[hot_range.group].fingerprint].add(
                hot_range.part
            )
        partition_map = nested_literal(
            {key: list(ids) for key, ids in partition_ids.items()},
            "map<string, array<int>>",
        )
        group_partitions = when(
            self.skew.is_hot, partition_map[self.skew.fingerprint.cast("string")]
        )
        return summary.withColumn(PART, explode(group_partitions.otherwise(lit([0]))))

    def _figures(self) -> dict[str, Column]:
        local_stats = super()._figures()
        has_changed = local_stats[GROUP_SIZE] != self._span("n_rows")
        position = self._span("start") + local_stats[POSITION]
        return {
            POSITION: when(has_changed, raise_error(_SOURCE_CHANGED_MESSAGE)).otherwise(
                position
            ),
            GROUP_SIZE: coalesce(self._span("group_size"), local_stats[GROUP_SIZE]),
            PART_START: self._span("start"),
            PART_END: self._span("end"),
        }

    def _span(self, field: str) -> Column:
        values = [getattr(span, field) for span in self.layout.spans]
        return get(nested_literal(values, "array<long>"), PART)


def cut_into_parts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    overlap: int = 0,
    ring: bool = False,
) -> GroupPartitions:
    """Partition `rows` by group, splitting hot groups into range partitions.

    Each partition of a hot group also includes at least the next `overlap` rows, where available.
    If `ring` is true, the overlap wraps around from the end of the group to its start.
    """
    rows, skew = find_split_points(rows, keys, order)
    if not skew.groups:
        return GroupPartitions(rows, keys, order)
    ranges = skew.ranges(head_rows=overlap)
    rows_with_range = skew.locate(rows, ranges)
    range_sizes = dict(
        rows_with_range.where(skew.is_hot).groupBy(RANGE).count().collect()
    )
    layout = build_partition_layout(
        ranges,
        [range_sizes.get(index, 0) for index in range(len(ranges))],
        overlap,
        ring,
    )

    assignments = [
        [{PART: part, _WRAP_COUNT: wraps} for part, wraps in targets]
        for targets in [*layout.homes, [(0, 0)]]
    ]
    targets_by_range = nested_literal(
        assignments, f"array<array<struct<{PART}: int, {_WRAP_COUNT}: int>>>"
    )
    assigned_rows = rows_with_range.select(
        "*", inline(get(targets_by_range, coalesce(RANGE, lit(len(ranges)))))
    )
    order = [_WRAP_COUNT, *skew.order] if ring else skew.order
    return _RangePartitions(assigned_rows, [*keys, PART], order, skew, layout)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: Column | None = None
) -> DataFrame:
    """Add `POSITION` and `GROUP_SIZE` to each row, as in `GroupPartitions.numbered`."""
    numbered = cut_into_parts(rows, keys, order).numbered(limit)
    return numbered.select(*map(column, rows.columns), POSITION, GROUP_SIZE)
