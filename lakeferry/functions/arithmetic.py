"""Exact integer and timestamp arithmetic.

Several built-in time functions convert TIMESTAMP_NTZ values through the session time zone, which
shifts them during daylight saving transitions. These helpers always treat TIMESTAMP_NTZ as UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr, lit
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from lakeferry.functions.columns import column

MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, rounded up. `dividend` must be non-negative."""
    return int_div(dividend + divisor - 1, divisor)


def micros_between(start: Column, end: Column) -> Column:
    return int_div(end - start, expr(_MICROSECOND))


def add_micros(ts: Column, micros: Column | int) -> Column:
    return ts + expr(_MICROSECOND) * micros


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime, data_type: DataType = TimestampNTZType()) -> Column:
    """Return `dt` as a timestamp literal comparable to a column of `data_type`."""
    iso_string = to_naive_utc(dt).isoformat()
    if isinstance(data_type, TimestampType):
        return lit(f"{iso_string}Z").cast("timestamp_ltz")
    return lit(iso_string).cast("timestamp_ntz")


def epoch(data_type: DataType = TimestampNTZType()) -> Column:
    return time_literal(datetime(1970, 1, 1), data_type)


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Convert a timestamp column to epoch microseconds so LTZ and NTZ values are comparable."""
    return micros_between(epoch(df.schema[name].dataType), column(name))
