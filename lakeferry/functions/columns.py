"""Column reference and sorting helpers for tables whose schema is only known at runtime."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.expr(quoted(name))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so the optimizer does not inline it into downstream filters and projections.

    Use it as the only generator in a `select` or `withColumn`.
    """
    return explode(array(expr))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, regardless of their size."""
    return from_json(lit(json.dumps(value)), data_type)


def collect_ordered_list(item: Column | str, order_by: str) -> Column:
    """Aggregate a group's items into an array sorted by `order_by`. Group size must be bounded."""
    item = column(item) if isinstance(item, str) else item
    entry = struct(column(order_by).alias("position"), item.alias("item"))
    return sort_array(collect_list(entry))["item"]


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort lowest, and strings sort by code point."""

    name: str
    descending: bool = False

    def sort_order(self) -> Column:
        return column(self.name).desc() if self.descending else column(self.name)


Order = Sequence[SortKey | str]


def sort_keys(order: Order) -> list[SortKey]:
    """Normalize `order` to sort keys, treating bare column names as ascending."""
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def sort_columns(order: Order) -> list[str]:
    """Return the distinct column names in `order`."""
    return list(dict.fromkeys(key.name for key in sort_keys(order)))


def sort_orders(order: Order) -> list[Column]:
    return [key.sort_order() for key in sort_keys(order)]


def comparison_case_branches(order: Order, other: str) -> str:
    """Build CASE branches that test whether the row sorts lexicographically after `other`.

    `other` is a struct with the same columns. No branch matches if all sort keys are equal.
    """
    branches = []
    for key in sort_keys(order):
        row_col = quoted(key.name)
        other_col = f"{other}.{quoted(key.name)}"
        lhs, rhs = (other_col, row_col) if key.descending else (row_col, other_col)
        branches.append(
            f"WHEN NOT {lhs} <=> {rhs} THEN coalesce({lhs} > {rhs}, {rhs} IS NULL)"
        )
    return " ".join(branches)
