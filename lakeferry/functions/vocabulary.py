"""Allowlist of query terms for untrusted requests, derived from a table's schema.

Query mode resolves request terms against this allowlist and never passes raw request text to
Spark, so a request cannot access anything that is not listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from lakeferry.functions.arithmetic import int_div
from lakeferry.functions.columns import SortKey, column


@dataclass(frozen=True)
class Aggregate:
    """A column aggregate (`count`, `min`, `max`, `sum` or `avg`) or a row count."""

    function: str
    field: StructField | None = None

    def expression(self) -> Column:
        """Build the aggregate. Integer sums are exact and integer averages truncate toward zero."""
        if self.field is None:
            return count(lit(1))
        value = column(self.field.name)
        if isinstance(self.field.dataType, IntegralType) and self.function in (
            "sum",
            "avg",
        ):
            total = exact_sum(value)
            return total if self.function == "sum" else int_div(total, count(value))
        return call_function(self.function, value)

    def or_empty(self, value: Column) -> Column:
        """Coalesce a null count to 0 after an outer join. Other aggregates stay null."""
        return coalesce(value, lit(0)) if self.function == "count" else value


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables of the allowed query terms, keyed by lowercase term.

    Attributes:
        columns: Maps terms such as `status` to the original column name.
        sort_keys: Maps terms such as `status asc` and `status desc` to sort keys.
        distincts: Maps terms such as `distinct(status)` to the original column name.
        aggregates: Maps terms such as `count(*)` and `max(status)` to aggregates. `sum` and `avg`
            are available for numeric columns, except ID columns (names ending in `_id`).
    """

    columns: dict[str, str]
    sort_keys: dict[str, SortKey]
    distincts: dict[str, str]
    aggregates: dict[str, Aggregate]

    @classmethod
    def of(cls, schema: StructType) -> Vocabulary:
        vocab = cls({}, {}, {}, {"count(*)": Aggregate("count")})
        for field in schema:
            term = field.name.lower()
            vocab.columns[term] = field.name
            functions = ["count"]
            if _is_orderable(field.dataType):
                vocab.sort_keys[f"{term} asc"] = SortKey(field.name)
                vocab.sort_keys[f"{term} desc"] = SortKey(field.name, descending=True)
                vocab.distincts[f"distinct({term})"] = field.name
                functions += ["min", "max"]
            if isinstance(field.dataType, NumericType) and not term.endswith("_id"):
                functions += ["sum", "avg"]
            for function in functions:
                vocab.aggregates[f"{function}({term})"] = Aggregate(function, field)
        return vocab


def exact_sum(int_col: Column) -> Column:
    """Sum an integer column as a decimal to avoid overflow."""
    return F.sum(int_col.cast("decimal(38,0)"))


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
