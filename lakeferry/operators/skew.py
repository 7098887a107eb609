"""Detect hot groups, which are too large for one task, and choose their split points.

Both use one bounded sample of the key and sort columns. `repartitionByRange` would resample in
every plan. Here the split points become literals, so a row's range is a deterministic function of
the row, stable across plans and task retries.

The sample affects only task balance, never the results.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, StructType

from lakeferry import tuning
from lakeferry.functions.columns import (
    Order,
    column,
    evaluate_once,
    comparison_case_branches,
    quoted,
    sort_columns,
    sort_orders,
)
from lakeferry.functions.json_forms import JSON_OPTIONS, to_named_json
from lakeferry.storage import materialize

RANGE = "_range"
_TIEBREAKER = "_serial"

_SAMPLES_PER_PARTITION = 64
_MIN_SAMPLES = 4_096
_MAX_SAMPLES = 320_000

# Safety factor for estimated row counts.
_MARGIN = 4

# With fewer samples between split points, sampling noise would dominate the partition sizes.
_MIN_SAMPLES_PER_PART = 16

# Partitions are hashed to tasks, so load balances only if they are much smaller than a hot group.
_PARTS_PER_HOT_GROUP = 8


@dataclass(frozen=True)
class HotGroup:
    """A hash of the group's keys, and the key and sort values of its sampled rows as JSON."""

    fingerprint: int
    samples: list[str]


@dataclass(frozen=True)
class Range:
    """A contiguous range of a hot group, bounded by a sampled row or the end of the group.

    Attributes:
        group: The index of the group.
        part: The partition that contains the range, numbered from 1 across all groups.
    """

    group: int
    part: int
    last_sample: str
    ends_group: bool

    def bound_json(self) -> str:
        return f'{{"at":{self.last_sample},"ends_group":{json.dumps(self.ends_group)}}}'


@dataclass(frozen=True)
class Skew:
    """The hot groups of a DataFrame: those with more than `hot_samples` sampled rows each."""

    keys: Sequence[str]
    order: Order
    sample_type: StructType
    groups: Sequence[HotGroup] = ()
    rows_per_sample: float = 1
    hot_samples: int = 0

    @property
    def fingerprint(self) -> Column:
        return _hash_keys(self.keys)

    @property
    def is_hot(self) -> Column:
        """True for rows in a hot group, and for any other row with the same key hash."""
        return self.selects(self.groups)

    def selects(self, groups: Sequence[HotGroup]) -> Column:
        return self.fingerprint.isin([group.fingerprint for group in groups])

    def estimated_rows(self, group: HotGroup) -> int:
        return round(len(group.samples) * self.rows_per_sample)

    def groups_with_long_ties(self) -> list[HotGroup]:
        """Return the groups with too many identical sort values to be split evenly."""
        return [
            group
            for group in self.groups
            if max(Counter(group.samples).values()) > self.hot_samples
        ]

    def ranges(self, head_rows: int = 0) -> list[Range]:
        """Return the hot groups' ranges in order: one per partition, or a head and a remainder.

        A head range is sized to contain at least `head_rows` rows with high probability.
        """
        head_samples = math.ceil(_MARGIN * head_rows / self.rows_per_sample)
        samples_per_part = max(
            _MIN_SAMPLES_PER_PART, self.hot_samples // _PARTS_PER_HOT_GROUP
        )
        ranges, part = [], 0
        for group_index, group in enumerate(self.groups):
            batches = list(batched(group.samples, samples_per_part))
            for batch_number, samples in enumerate(batches, start=1):
                part += 1
                if 0 < head_samples < len(samples):
                    ranges.append(
                        Range(
                            group_index,
                            part,
                            samples[head_samples - 1],
                            ends_group=False,
                        )
                    )
                ranges.append(
                    Range(
                        group_index,
                        part,
                        samples[-1],
                        ends_group=batch_number == len(batches),
                    )
                )
        return ranges

    def locate(self, rows: DataFrame, ranges: Sequence[Range]) -> DataFrame:
        """Add `RANGE`: the index into `ranges` for rows in a hot group, and null otherwise.

        This is an unrolled binary search that resolves one bit of the index per step. A
        higher-order function could loop over the steps, but Spark would not generate code for it.
        """
        key_cases, order_cases = (
            comparison_case_branches(columns, "_bound.at")
            for columns in (self.keys, self.order)
        )
        is_after_bound = (
            f"CASE WHEN _bound IS NULL THEN false {key_cases} "
            f"WHEN _bound.ends_group THEN false {order_cases} ELSE false END"
        )
        rows = rows.withColumn(RANGE, when(self.is_hot, 0))
        for step in (1 << bit for bit in reversed(range(len(ranges).bit_length()))):
            midpoints = ranges[step - 1 :: 2 * step]
            rows = self._refine(rows, midpoints, f"2 * {RANGE} + int({is_after_bound})")
        # Compare the actual keys, since another group's hash may collide with a hot group's.
        same_group = " AND ".join(
            f"{key} <=> _bound.at.{key}" for key in map(quoted, self.keys)
        )
        return self._refine(rows, ranges, f"if({same_group}, {RANGE}, NULL)").drop(
            "_bound"
        )

    def _refine(
        self, rows: DataFrame, ranges: Sequence[Range], index_expr: str
    ) -> DataFrame:
        """Set `RANGE` to `index_expr`, in which `_bound` is the upper bound of `ranges[RANGE]`."""
        bound_type = (
            StructType().add("at", self.sample_type).add("ends_group", BooleanType())
        )
        bounds_json = ",".join(hot_range.bound_json() for hot_range in ranges)
        bounds = from_json(lit(f"[{bounds_json}]"), ArrayType(bound_type), JSON_OPTIONS)
        # The generator also puts each step into a method that is short enough for the JIT compiler.
        bound = evaluate_once(get(bounds, RANGE))
        return rows.withColumn("_bound", bound).withColumn(RANGE, expr(index_expr))


def detect_skew(rows: DataFrame, keys: Sequence[str], order: Order = ()) -> Skew:
    """Detect hot groups by sampling the key and sort columns. Small inputs are skipped."""
    sample_type = StructType(
        [rows.schema[name] for name in sort_columns([*keys, *order])]
    )
    if tuning.is_small(rows):
        return Skew(keys, order, sample_type)

    sample = _sorted_sample(rows, keys, order)
    min_hot_rows = tuning.HOT_GROUP_MIN_ROWS.get(rows.sparkSession)
    rows_per_sample = 1 / max((row.draw for row in sample), default=1)
    hot_samples = max(
        2 * _MIN_SAMPLES_PER_PART, math.ceil(min_hot_rows / rows_per_sample)
    )
    groups = (
        HotGroup(fingerprint, [row.values for row in group_rows])
        for (fingerprint, _), group_rows in groupby(
            sample, attrgetter("fingerprint", "keys")
        )
    )
    hot_groups = [group for group in groups if len(group.samples) > hot_samples]
    return Skew(keys, order, sample_type, hot_groups, rows_per_sample, hot_samples)


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, Skew]:
    """Return the rows and their skew, adding a tiebreaker if long runs of ties must be split."""
    skew = detect_skew(rows, keys, order)
    if tied_groups := skew.groups_with_long_ties():
        # Materialize the generated IDs so that duplicates keep the same tiebreaker in every plan.
        is_tied = skew.selects(tied_groups)
        row_id = monotonically_increasing_id()
        tied_rows = materialize(
            rows.where(is_tied).withColumn(_TIEBREAKER, row_id), "ties"
        )
        rows = rows.where(~is_tied).unionByName(tied_rows, allowMissingColumns=True)
        skew = detect_skew(rows, keys, [*order, _TIEBREAKER])
    return rows, skew


def _sorted_sample(rows: DataFrame, keys: Sequence[str], order: Order) -> list[Row]:
    """Collect a sorted bottom-k sample by random `draw`, whose maximum is the sampling fraction."""
    size = tuning.shuffle_partitions(rows.sparkSession) * _SAMPLES_PER_PARTITION
    size = min(max(size, _MIN_SAMPLES), _MAX_SAMPLES)
    names = sort_columns([*keys, *order])
    return (
        rows.select(*map(column, names), rand(seed=0).alias("_draw"))
        .where(col("_draw") < _MARGIN * size / max(1, tuning.source_rows(rows)))
        .orderBy("_draw")
        .limit(size)
        .orderBy(*sort_orders([*keys, *order]))
        .select(
            _hash_keys(keys).alias("fingerprint"),
            to_named_json(keys).alias("keys"),
            to_named_json(names).alias("values"),
            col("_draw").alias("draw"),
        )
        .collect()
    )


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash any number of key columns of any type, including nulls, into one value."""
    return xxhash64(*map(column, keys))
