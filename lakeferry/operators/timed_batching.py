"""Batch rows by size or timeout, using recorded arrival times so that backfills are deterministic.

Each batch boundary depends on the previous one, so the rule is sequential. To parallelize it with
exact results, each tenant's rows are split into blocks. The batch left open by the previous block
can take at most size - 1 of a block's rows, so a block has only `size` possible entry offsets:

1. For every entry offset, each block computes its batch count and the next block's entry offset.
2. These small transition tables are chained per tenant to resolve each block's actual entry offset.
3. Each block is split into batches, starting at that offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, least, struct, transform, when

from lakeferry.functions.arithmetic import (
    MICROS_PER_MILLISECOND,
    epoch,
    epoch_micros,
    add_micros,
)
from lakeferry.functions.columns import column
from lakeferry.operators.batching import BATCH_SIZE, check_batch_size
from lakeferry.operators.blocks import (
    BLOCK_ITEMS,
    BLOCK_SIZE,
    BLOCK_START,
    overlapping_blocks,
)
from lakeferry.operators.flush_rule import FlushRule, chain_blocks
from lakeferry.operators.groups import GROUP_SIZE, cut_into_parts
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize_if_needed

FLUSH_INTERVAL_MS = 1_000


def timed_batches(
    table: LakeTable,
    size: int = BATCH_SIZE,
    flush_interval_ms: int = FLUSH_INTERVAL_MS,
    batches_per_block: int = 500,
) -> DataFrame:
    """Batch each tenant's rows, ordered by arrival time and then record id.

    A batch is flushed when it reaches `size` rows, or `flush_interval_ms` after its first row
    arrived. Returns `tenant_id`, `batch_no` (0-based), `n_rows`, `record_ids`, `opened_at`, the
    flush `reason` (`size` or `timer`) and `flushed_at`.
    """
    check_batch_size(size)
    rule = FlushRule(size, flush_interval_ms * MICROS_PER_MILLISECOND)
    blocks = materialize_if_needed(
        _arrival_blocks(table, size * batches_per_block, size - 1), "arrivals"
    )
    blocks = blocks.join(
        _block_entry_offsets(blocks, rule), ["tenant_id", "start"], "left"
    )
    blocks = blocks.fillna({"entry": 0, "batches_before": 0})
    boundaries_udf = arrow_udf(rule.cuts, "array<int>")

    def build_batch(start: Column, index: Column) -> Column:
        end = col("cuts")[index + 1]
        return struct(
            (col("batches_before") + index).alias("batch_no"),
            (end - start).alias("n_rows"),
            F.slice("ids", start + 1, end - start).alias("record_ids"),
            col("times")[start].alias("first_time"),
            col("times")[end - 1].alias("last_time"),
        )

    batches = blocks.withColumn(
        "cuts", boundaries_udf("times", "size", "entry")
    ).select(
        "tenant_id",
        inline(transform(F.slice("cuts", 1, F.size("cuts") - 1), build_batch)),
    )
    epoch_start = epoch(table.type_of(table.loaded_at))
    is_full = col("n_rows") == size
    flush_time = when(is_full, col("last_time")).otherwise(
        col("first_time") + rule.wait_micros
    )
    return batches.select(
        "tenant_id",
        "batch_no",
        "n_rows",
        "record_ids",
        add_micros(epoch_start, col("first_time")).alias("opened_at"),
        when(is_full, "size").otherwise("timer").alias("reason"),
        add_micros(epoch_start, flush_time).alias("flushed_at"),
    )


def _arrival_blocks(table: LakeTable, rows_per_block: int, overlap: int) -> DataFrame:
    arrivals = table.owned_rows().select(
        table.tenant_text(),
        epoch_micros(table.rows, table.loaded_at).alias("time"),
        column(table.record_id).alias("id"),
    )
    partitions = cut_into_parts(arrivals, ["tenant_id"], ["time", "id"], overlap)
    blocks = overlapping_blocks(
        partitions, struct("time", "id"), rows_per_block, overlap
    )

    # Trim the last block's overlap, which wraps around to the tenant's first rows.
    remaining_rows = col(GROUP_SIZE) - col(BLOCK_START)
    items = F.slice(
        BLOCK_ITEMS, 1, least(F.size(BLOCK_ITEMS), remaining_rows).cast("int")
    )
    return blocks.select(
        "tenant_id",
        col(BLOCK_START).alias("start"),
        col(BLOCK_SIZE).alias("size"),
        (remaining_rows > col(BLOCK_SIZE)).alias("has_next"),
        items["time"].alias("times"),
        items["id"].alias("ids"),
    )


def _block_entry_offsets(blocks: DataFrame, rule: FlushRule) -> DataFrame:
    """Compute `entry` and `batches_before` for every block except each tenant's first."""
    transitions_udf = arrow_udf(rule.handovers, "array<array<int>>")
    return (
        blocks.where("has_next")
        .select(
            "tenant_id",
            (col("start") + col("size")).alias("next_start"),
            transitions_udf("times", "size").alias("handovers"),
        )
        .repartition("tenant_id")
        .sortWithinPartitions("tenant_id", "next_start")
        .mapInArrow(
            chain_blocks,
            "tenant_id string, start long, entry long, batches_before long",
        )
    )
