"""Equi-join helpers that minimize shuffling of a large table, even with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from lakeferry import tuning
from lakeferry.functions.columns import column

_MAX_PUSHED_KEYS = 1_000


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop large-side rows that cannot match before joining with a small `keys_df`.

    If `keys_df` is not small, return `rows` unchanged and leave the filtering to the join.
    """
    filtered = push_down_key_filter(rows, keys_df, key)
    if filtered is not rows or tuning.is_small(rows) or not tuning.is_small(keys_df):
        return filtered
    distinct_keys = keys_df.select(column(key).alias("_wanted")).distinct()
    return rows.join(
        broadcast(distinct_keys), column(key) == column("_wanted"), "left_semi"
    )


def push_down_key_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply an IN filter to `rows` if `keys_df` has few keys, as in a micro-batch.

    Literal keys enable predicate pushdown, so the scan can skip unrelated files and row groups.
    """
    if tuning.is_small(rows) or not tuning.is_tiny(keys_df):
        return rows
    values = collect_pushdown_keys(keys_df, key)
    return rows if values is None else rows.where(column(key).isin(values))


def collect_pushdown_keys(keys_df: DataFrame, key: str) -> list | None:
    """Collect the distinct non-null keys, or return None if there are too many for an IN filter."""
    distinct_keys = keys_df.select(column(key).alias("_wanted")).dropna().distinct()
    values = [value for (value,) in distinct_keys.take(_MAX_PUSHED_KEYS + 1)]
    return values if len(values) <= _MAX_PUSHED_KEYS else None


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with an aggregate that has one row per key.

    AQE broadcasts the summary if it is small at runtime, and otherwise splits skewed partitions of
    `rows`. Skew join optimization requires both sides to come directly from a shuffle, which an
    aggregate on the join keys does not, so the summary (the small side) gets an extra shuffle.
    """
    if not (tuning.is_small(rows) and tuning.is_small(summary)):
        summary = summary.repartition(xxhash64(*map(column, keys)))
    return rows.join(summary, list(keys), how)


def broadcast_if_small(narrow_rows: DataFrame) -> DataFrame:
    """Broadcast if `tuning.fits_broadcast` allows it, to avoid shuffling the other join side."""
    return broadcast(narrow_rows) if tuning.fits_broadcast(narrow_rows) else narrow_rows
