"""Compute running aggregates over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, get, least, lit

from lakeferry.functions.columns import Order, nested_literal
from lakeferry.operators.groups import PART, GroupPartitions
from lakeferry.operators.skew import RANGE, Skew, find_split_points

RUNNING = "_running"
TOTAL = "_total"

_PRECEDING = "_before"


@dataclass(frozen=True)
class PartitionedWindow:
    """Runs a window over each range partition of a group and merges in the others' aggregates.

    Unlike `cut_into_parts`, this does not count rows. `PART` increases in sort order within a hot
    group, and the column exists only if there is a hot group.
    """

    parts: GroupPartitions
    skew: Skew

    @classmethod
    def along(
        cls, rows: DataFrame, keys: Sequence[str], order: Order
    ) -> PartitionedWindow:
        rows, skew = find_split_points(rows, keys, order)
        if not skew.groups:
            return cls(GroupPartitions(rows, keys, order), skew)
        part_id = expr(f"coalesce({RANGE} + 1, 0)")
        labeled = skew.locate(rows, skew.ranges()).withColumn(PART, part_id).drop(RANGE)
        return cls(GroupPartitions(labeled, [*keys, PART], skew.order), skew)

    def running_sum(self, value: Column) -> DataFrame:
        """Add the cumulative sum (`RUNNING`) and group total (`TOTAL`) of a non-null `value`."""
        window = self.parts.window
        return self._with_other_parts(value, F.sum).withColumns(
            {
                RUNNING: coalesce(_PRECEDING, lit(0))
                + F.sum(value).over(_cumulative_window(window)),
                TOTAL: coalesce(TOTAL, F.sum(value).over(_whole(window))),
            }
        )

    def running_min(self, value: Column) -> DataFrame:
        """Add the cumulative minimum of `value` as `RUNNING`, ignoring nulls."""
        cumulative_min = least(
            col(_PRECEDING), F.min(value).over(_cumulative_window(self.parts.window))
        )
        return self._with_other_parts(value, F.min).withColumn(RUNNING, cumulative_min)

    def _with_other_parts(
        self, value: Column, agg_func: Callable[[Column], Column]
    ) -> DataFrame:
        """Add aggregates of a hot group's earlier partitions (`_PRECEDING`) and of all (`TOTAL`)."""
        rows = self.parts.rows
        group_ids = [hot_range.group for hot_range in self.skew.ranges()]
        if not group_ids:
            return rows.withColumns({_PRECEDING: lit(None), TOTAL: lit(None)})
        # Null values can be skipped, but their partitions still need the others' aggregates.
        values = rows.where(value.isNotNull()).select(PART, value.alias("_value"))
        all_parts = rows.sparkSession.range(len(group_ids), numPartitions=1)
        all_parts = all_parts.selectExpr(f"int(id + 1) AS {PART}")
        group_id = get(nested_literal(group_ids, "array<int>"), col(PART) - 1)
        group_window = Window.partitionBy(group_id).orderBy(PART)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        part_aggregates = (
            values.where(f"{PART} > 0")
            .unionByName(all_parts, allowMissingColumns=True)
            .groupBy(PART)
            .agg(agg_func(col("_value")).alias("_value"))
            .select(
                PART,
                agg_func(col("_value")).over(preceding_window).alias(_PRECEDING),
                agg_func(col("_value")).over(_whole(group_window)).alias(TOTAL),
            )
        )
        # Safe to broadcast: one row per partition, and the sample size bounds the partition count.
        return rows.join(broadcast(part_aggregates), PART, "left")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
