"""Select the top N rows per group without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number, struct

from lakeferry.functions.columns import (
    Order,
    column,
    comparison_case_branches,
    sort_columns,
    sort_orders,
)
from lakeferry.operators.groups import POSITION

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
SHORT_LIMIT = 1_000

# Safe to cap: a group without a cutoff is simply not pruned before the sort.
_MAX_CUTOFFS = 50_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return each group's top rows with their `POSITION`, for a `limit` of at most `SHORT_LIMIT`.

    Spark applies a limit this small to every input partition before the shuffle, so hot groups need
    no skew handling. It still sorts each partition; `prune_by_sample_cutoff` can avoid most of that
    work.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(*sort_orders(order))
    ranked = df.withColumn(POSITION, row_number().over(window))
    return ranked.where(f"{POSITION} <= {limit}").withColumn(
        POSITION, expr(f"{POSITION} - 1L")
    )


def prune_by_sample_cutoff(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, sample: DataFrame
) -> DataFrame:
    """Drop rows that sort after their group's `limit`-th row in `sample`, a subset of `df`."""
    sort_values = struct(*map(column, sort_columns(order))).alias("_cutoff")
    cutoff_rows = top_n_per_group(sample, keys, order, limit).where(
        f"{POSITION} = {limit - 1}"
    )
    cutoffs = cutoff_rows.select(*map(column, keys), sort_values).limit(_MAX_CUTOFFS)
    is_after_cutoff = (
        f"CASE {comparison_case_branches(order, '_cutoff')} ELSE false END"
    )
    joined = df.join(broadcast(cutoffs), list(keys), "left")
    return joined.where(f"_cutoff IS NULL OR NOT {is_after_cutoff}").drop("_cutoff")
