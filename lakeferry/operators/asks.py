"""Convert valid requests to query mode specs and summarize how they use the table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit

from lakeferry.operators import intake
from lakeferry.operators.top_rows import SHORT_LIMIT
from lakeferry.operators.views import LIMIT, effective_limit

# Request specs are joined to tables with arbitrary schemas, so reserved names avoid collisions.
REQUEST = "_request"
KIND = "_kind"
DAYS = "_days"
ITEMS = "_items"
KEYS = "_keys"


def to_request_specs(validated: DataFrame) -> DataFrame:
    """Return specs, including `tenant_id` and `LIMIT`, for valid requests that can return rows."""
    return (
        validated.withColumn(LIMIT, effective_limit(col("row_limit")))
        .where(f"kind IS NOT NULL AND {LIMIT} > 0")
        .selectExpr(
            f"request_id AS {REQUEST}",
            f"kind AS {KIND}",
            "tenant_id",
            f"days AS {DAYS}",
            f"select_items AS {ITEMS}",
            f"array_distinct(sort_keys) AS {KEYS}",
            LIMIT,
        )
    )


@dataclass(frozen=True)
class RequestUsage:
    """Summary of the clauses in a set of request specs, used to prune columns and sort keys.

    Its size is bounded by the table's schema and the four-digit limit on intervals, and does not
    grow with the number of requests.

    Attributes:
        items: The select items across all request kinds.
        placed_keys: The distinct (0-based position, sort key) pairs across all requests.
        intervals: The lookback intervals of recent-row requests, in days, ascending.
        has_row_lookups: Whether any lookup is a row request.
        longest_short_limit: The largest row request limit not exceeding `SHORT_LIMIT`, or 0.
    """

    items: frozenset[str]
    placed_keys: list[tuple[int, str]]
    intervals: list[int]
    has_row_lookups: bool
    longest_short_limit: int

    @classmethod
    def of(cls, specs: DataFrame) -> RequestUsage:
        has_short_limit = f"{KIND} = '{intake.ROW}' AND {LIMIT} <= {SHORT_LIMIT}"
        summary = (
            specs.selectExpr(
                "*", f"posexplode(concat({KEYS}, {ITEMS})) AS (place, word)"
            )
            .selectExpr(
                f"collect_set(if(place >= size({KEYS}), word, NULL)) AS items",
                f"collect_set(if(place < size({KEYS}), struct(place, word), NULL)) AS keys",
                f"collect_set({DAYS}) AS intervals",
                f"count_if({KIND} = '{intake.ROW}' AND {DAYS} IS NULL) > 0 AS has_row_lookups",
                f"coalesce(max(if({has_short_limit}, {LIMIT}, 0)), 0) AS short_limit",
            )
            .first()
        )
        return cls(
            frozenset(summary["items"]),
            sorted(map(tuple, summary["keys"])),
            sorted(summary["intervals"]),
            summary["has_row_lookups"],
            summary["short_limit"],
        )

    def among(self, definitions: Mapping) -> dict:
        """Filter a vocabulary's `definitions` to the items selected by at least one request."""
        return {
            item: definition
            for item, definition in definitions.items()
            if item in self.items
        }


def choose_by_name(selector: Column, choices: Mapping[str, Column]) -> Column:
    """Return the expression named by `selector`, or null. Only the matching branch is evaluated."""
    if not choices:
        return lit(None).cast("string")
    decode_args = (arg for name, value in choices.items() for arg in (lit(name), value))
    return call_function("decode", selector, *decode_args)
