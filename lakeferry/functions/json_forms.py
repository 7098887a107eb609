"""JSON serialization formats for exported rows, implemented as native Spark expressions.

All formats are compact, preserve column order and escape only what JSON requires. Timestamps keep
microsecond precision, binary is base64-encoded, and non-finite doubles become the strings `NaN`,
`Infinity` and `-Infinity`.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.columns import column

# Shared JSON read and write options, so that values round-trip unchanged.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_named_json(names: Iterable[str]) -> Column:
    """Serialize columns to a JSON object keyed by column name, keeping nulls at every depth."""
    return struct_to_json(struct(*map(column, names)))


def struct_to_json(row: Column) -> Column:
    """Serialize a struct's fields in the same format as `to_named_json`."""
    return _to_json(row)


def to_sparse_json(names: Iterable[str]) -> Column:
    """Serialize columns to a JSON object keyed by column name, omitting null fields."""
    return _to_json(struct(*map(column, names)), keep_nulls=False)


def to_positional_json(names: Iterable[str]) -> Column:
    """Serialize columns to a JSON object keyed `col0`, `col1`, ..., omitting null fields."""
    values = (column(name).alias(f"col{index}") for index, name in enumerate(names))
    return _to_json(struct(*values), keep_nulls=False)


def to_stringified_json(schema: StructType) -> Column:
    """Serialize with keys `field0`, `field1`, ..., quoting non-numbers. Null becomes `"null"`."""
    values = []
    for index, field in enumerate(schema):
        if isinstance(field.dataType, NumericType):
            value = coalesce(
                column(field.name).cast("variant"), lit("null").cast("variant")
            )
        else:
            value = coalesce(
                value_text(column(field.name), field.dataType), lit("null")
            )
        values.append(value.alias(f"field{index}"))
    return _to_json(struct(*values))


def json_member(name: str, value: Column) -> Column:
    """Build a single-member JSON object for use with `merge_json_members`."""
    return _to_json(struct(value.alias(name)))


def merge_json_members(members: Column) -> Column:
    """Merge an array of `json_member` objects into one object. Members may vary by row."""
    # Compact JSON never contains a raw newline, so it is a safe delimiter.
    return replace(concat_ws("\n", members), lit("}\n{"), lit(","))


def to_json_array(objects: Column) -> Column:
    """Combine an array of serialized JSON values into a JSON array string."""
    return concat(lit("["), concat_ws(",", objects), lit("]"))


def json_array_bytes(
    object_bytes: Column, n_objects: Column, n_arrays: Column | int = 1
) -> Column:
    """Return the total byte size of non-empty JSON arrays, including brackets and commas."""
    return object_bytes + n_objects + n_arrays


def value_text(value: Column, data_type: DataType) -> Column:
    """Format `value` as in JSON, without outer quoting or escaping. Nulls are preserved."""
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return _to_json(value)
    if isinstance(data_type, (TimestampNTZType, TimestampType, BinaryType)):
        return when(value.isNotNull(), btrim(_to_json(array(value)), lit('["]')))
    return value.cast("string")


def _to_json(value: Column, keep_nulls: bool = True) -> Column:
    return to_json(
        value, {**JSON_OPTIONS, "ignoreNullFields": json.dumps(not keep_nulls)}
    )
