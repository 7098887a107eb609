"""Share one ordered result among all requests that differ only in their select items and limit.

The shared result is called a *view*. It is computed once, up to the largest limit, and each request
then takes its top rows. `requests` has one row per request, with `VIEW` and `LIMIT`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, least, lit

from lakeferry import tuning
from lakeferry.functions.columns import column
from lakeferry.operators.groups import POSITION, GroupPartitions
from lakeferry.operators.lanes import fan_out_join

VIEW = "_view"
LIMIT = "_limit"
TIERS = "_tiers"
ROW_NO = "_row_no"

_UNLIMITED = 1 << 62


def effective_limit(row_limit: Column) -> Column:
    return least(row_limit.cast("long"), lit(_UNLIMITED))


def aggregate_views(requests: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per view, with its defining `attributes`, maximum `LIMIT` and `TIERS`."""
    return requests.groupBy(VIEW, *attributes).agg(
        F.max(LIMIT).alias(LIMIT), collect_set(_limit_tier()).alias(TIERS)
    )


@dataclass(frozen=True)
class NumberedViews:
    """Rows with `VIEW`, `TIERS` and `POSITION`, and a predicate on `VIEW` for very large views."""

    rows: DataFrame
    is_long: Column

    @classmethod
    def of(cls, partitions: GroupPartitions, columns: Sequence[str]) -> NumberedViews:
        """Number each view's rows up to its `LIMIT`, and select `columns`."""
        numbered = cls.of_short(partitions.numbered(col(LIMIT)), columns)
        return cls(numbered.rows, partitions.is_hot)

    @classmethod
    def of_short(cls, numbered: DataFrame, columns: Sequence[str]) -> NumberedViews:
        """Like `of`, for rows that already have a `POSITION`. Assumes no view is very large."""
        within_limit = numbered.where(f"{POSITION} < {LIMIT}")
        return cls(
            within_limit.select(*map(column, columns), VIEW, TIERS, POSITION),
            lit(False),
        )

    def where(self, view_predicate: Column) -> NumberedViews:
        return NumberedViews(self.rows.where(view_predicate), self.is_long)

    def union(self, other: NumberedViews) -> NumberedViews:
        return NumberedViews(
            self.rows.unionByName(other.rows), self.is_long | other.is_long
        )

    def hand_out(self, requests: DataFrame) -> DataFrame:
        """Join each request to its view's rows up to its limit, with a 1-based `ROW_NO`.

        Joining on the view alone would compare even a one-row request with every row that any other
        request needs. With the limit tier in the join key, a request matches only the rows of its
        tier and keeps at least a quarter of them.
        """
        tiered_rows = self.rows.withColumn("_tier", explode(TIERS)).where(
            f"{POSITION} < _tier"
        )
        requests = requests.withColumn("_tier", _limit_tier())
        is_hot = self.is_long & (
            col("_tier") > tuning.HOT_GROUP_MIN_ROWS.get(requests.sparkSession)
        )
        return (
            fan_out_join(
                tiered_rows.drop(TIERS), requests, [VIEW, "_tier"], POSITION, is_hot
            )
            .where(f"{POSITION} < {LIMIT}")
            .withColumn(ROW_NO, col(POSITION) + 1)
        )


def _limit_tier() -> Column:
    """Round the limit up to a power of four."""
    bit_length = f"length(bin(greatest({LIMIT} - 1, 1)))"
    return expr(f"shiftleft(1L, {bit_length} + {bit_length} % 2)")
