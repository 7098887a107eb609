"""Deduplicate versioned records, keeping the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from lakeferry.functions.columns import column


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version_cols` for each key, with nulls sorting lowest.

    Unlike a window, this uses partial aggregation before the shuffle, so a key with many versions
    does not cause skew.
    """
    values = struct(*(column(name) for name in rows.columns if name not in keys))
    latest = max_by(values, struct(*map(column, version_cols))).alias("_latest")
    deduplicated = rows.groupBy(*map(column, keys)).agg(latest)
    return deduplicated.select(*map(column, keys), "_latest.*").select(
        *map(column, rows.columns)
    )
