"""Iterative proportional fitting (raking) over a table with one cell per category combination.

Each iteration rescales the factors one margin at a time. This takes a Spark job per margin and can
run for hundreds of iterations, so small tables use the same algorithm in memory on the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from lakeferry import tuning
from lakeferry.storage import scratch_folder, write_table

_MAX_ROUNDS = 500
_TOLERANCE = 1e-6
_MAX_FACTOR = 1e12

_log = logging.getLogger(__name__)


def rake(cells: DataFrame, targets: list[DataFrame]) -> list[DataFrame]:
    """Fit a sampling `factor` for each category `name`, returning one DataFrame per margin.

    Sampling with the product of the factors, capped at 1, meets the targets in expectation. If
    margins conflict, later ones are matched more closely.

    Args:
        cells: A materialized table of `categories` (one name per margin) and their `n_tokens`.
        targets: One DataFrame per margin, with each category's `name` and `target` token count.
    """
    fits_in_memory = cells.count() <= tuning.LOCAL_RAKING_CELLS.get(cells.sparkSession)
    return (_rake_arrays if fits_in_memory else _rake_tables)(cells, targets)


def with_probability(df: DataFrame, factors: list[DataFrame]) -> DataFrame:
    """Add `probability`: the product of the factors for each row's `categories`, capped at 1."""
    joined, product = df, lit(1.0)
    for i, table in enumerate(factors):
        margin_factors = table.select("name", "factor").toDF(f"name_{i}", f"factor_{i}")
        joined = joined.join(margin_factors, col("categories")[i] == col(f"name_{i}"))
        product *= col(f"factor_{i}")
    return joined.select(*df.columns, least(product, lit(1.0)).alias("probability"))


def _rake_tables(cells: DataFrame, targets: list[DataFrame]) -> list[DataFrame]:
    scratch_dir = scratch_folder(cells.sparkSession, "factors")
    factors = [table.withColumn("factor", lit(1.0)) for table in targets]
    active_slots = [0] * len(targets)
    sampled_tokens = col("drawn")
    target = col("target")
    expected = F.sum(col("n_tokens") * col("probability")).alias("drawn")
    scale = when(sampled_tokens > 0, target / sampled_tokens).otherwise(0.0)
    factor = least(col("factor") * scale, lit(_MAX_FACTOR)).alias("factor")
    relative_error = (
        F.abs(sampled_tokens - target) / greatest(target, lit(1.0))
    ).alias("miss")

    def fit_margin(i: int) -> float:
        name = col("categories")[i].alias("name")
        totals = with_probability(cells, factors).groupBy(name).agg(expected)
        scaled = (
            factors[i]
            .join(totals, "name")
            .select("name", "target", factor, relative_error)
        )
        # Alternate between two output paths to bound disk usage across iterations.
        active_slots[i] = 1 - active_slots[i]
        factors[i] = write_table(
            scaled, f"{scratch_dir}/{i}-{active_slots[i]}", replace=True
        )
        return factors[i].agg(F.max("miss")).first()[0]

    _fit_until_converged(fit_margin, len(targets))
    return factors


def _rake_arrays(cells: DataFrame, targets: list[DataFrame]) -> list[DataFrame]:
    cell_table = cells.orderBy("categories").toArrow()
    margins = [df.toArrow() for df in targets]
    token_counts = cell_table["n_tokens"].to_numpy()
    category_ids = [
        pc.index_in(
            pc.list_element(cell_table["categories"], i), margin["name"]
        ).to_numpy()
        for i, margin in enumerate(margins)
    ]
    factors = [np.ones(len(margin)) for margin in margins]

    def fit_margin(i: int) -> float:
        target = margins[i]["target"].to_numpy()
        expected = token_counts * np.minimum(
            math.prod(map(np.take, factors, category_ids)), 1.0
        )
        sampled_tokens = np.bincount(category_ids[i], expected, len(target))
        scale = np.divide(
            target, sampled_tokens, out=np.zeros(len(target)), where=sampled_tokens > 0
        )
        factors[i] = np.minimum(factors[i] * scale, _MAX_FACTOR)
        return np.max(
            abs(sampled_tokens - target) / np.maximum(target, 1.0), initial=0.0
        )

    _fit_until_converged(fit_margin, len(targets))
    tables = (
        pa.table({"name": margin["name"], "factor": f})
        for margin, f in zip(margins, factors)
    )
    return list(map(cells.sparkSession.createDataFrame, tables))


def _fit_until_converged(fit_margin: Callable[[int], float], n_margins: int) -> None:
    """Iterate to convergence. `fit_margin` rescales a margin and returns its max relative error."""
    for _ in range(_MAX_ROUNDS):
        max_error = max(map(fit_margin, range(n_margins)), default=0.0)
        if max_error <= _TOLERANCE:
            return
    _log.warning(
        "The margins are not all met: one category is off by %.2g of its target.",
        max_error,
    )
