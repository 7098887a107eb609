"""Pack ordered groups into bounded, overlapping arrays.

Each block also includes the first rows of the next block, so any batch that starts in a block can
be sliced from that block alone, without data from another task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from lakeferry.functions.columns import column, collect_ordered_list
from lakeferry.operators.groups import (
    GROUP_SIZE,
    PART_END,
    PART_START,
    POSITION,
    GroupPartitions,
)

BLOCK_START = "_block_start"
BLOCK_SIZE = "_block_size"
BLOCK_ITEMS = "_block_items"


def overlapping_blocks(
    partitions: GroupPartitions, item: Column, rows_per_block: int, overlap: int
) -> DataFrame:
    """Return one row per block of `rows_per_block` consecutive rows.

    `partitions` must overlap by at least `overlap` rows. A partition's last block includes the
    remainder, so it has fewer than twice `rows_per_block` rows. The output has the partition keys,
    `GROUP_SIZE`, and the block's start position, size and items. Unless a block covers its whole
    group, its items include the next `overlap` rows. For circular partitions (`ring=True`), the
    overlap wraps around from the end of the group to its start.
    """
    if overlap > rows_per_block:
        raise ValueError(
            f"An overlap of {overlap} does not fit blocks of {rows_per_block} rows."
        )
    partition_end = f"coalesce({PART_END}, {GROUP_SIZE})"
    n_blocks = f"greatest(({partition_end} - {PART_START}) div {rows_per_block}, 1)"
    last_block_start = f"({PART_START} + ({n_blocks} - 1) * {rows_per_block})"
    block_start = f"least({POSITION} - ({POSITION} - {PART_START}) % {rows_per_block}, {last_block_start})"
    # The first rows of an unsplit group wrap around to its last block. In a split group, the
    # previous partition already has its own copies of the overlap rows.
    target_block_starts = f"""CASE
        WHEN {POSITION} - _own >= {overlap} THEN array(_own)
        WHEN _own > {PART_START} THEN array(_own, _own - {rows_per_block})
        WHEN {PART_END} IS NULL AND _last > 0 THEN array(_own, _last)
        ELSE array(_own)
    END"""
    block_size = f"if({BLOCK_START} = _last, {partition_end} - _last, {rows_per_block})"
    offset = (
        f"{POSITION} - {BLOCK_START} + if({POSITION} < {BLOCK_START}, {GROUP_SIZE}, 0)"
    )
    return (
        partitions.numbered()
        .where(f"{POSITION} < {partition_end} + {overlap}")
        .withColumns(
            {"_item": item, "_last": expr(last_block_start), "_own": expr(block_start)}
        )
        .withColumn(BLOCK_START, explode(expr(target_block_starts)))
        .withColumns({BLOCK_SIZE: expr(block_size), "_offset": expr(offset)})
        .groupBy(*map(column, partitions.keys), GROUP_SIZE, BLOCK_START, BLOCK_SIZE)
        .agg(collect_ordered_list("_item", "_offset").alias(BLOCK_ITEMS))
    )
