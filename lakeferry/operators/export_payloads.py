"""Build payloads for export mode, where each lookup receives all of its tenant's rows.

For a tenant with n rows and k lookups, the row list is repeated k times and split into batches.
Joining lookups to rows would sort, shuffle and serialize all k * n rows. Instead, lookups are only
counted and the rows are read as a circular buffer, once per lookup: batch b is the slice starting
at b * size modulo n. The k-fold expansion therefore happens after the only shuffle.

A tenant with many lookups is replicated across buckets, each handling a share of the repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, struct

from lakeferry import tuning
from lakeferry.functions.columns import column
from lakeferry.functions.json_forms import to_json_array
from lakeferry.operators import lanes
from lakeferry.operators.batching import BATCH_SIZE, check_batch_size
from lakeferry.operators.blocks import (
    BLOCK_ITEMS,
    BLOCK_SIZE,
    BLOCK_START,
    overlapping_blocks,
)
from lakeferry.operators.filters import prefilter_by_tenants
from lakeferry.operators.groups import GROUP_SIZE, GroupPartitions, cut_into_parts
from lakeferry.operators.joins import push_down_key_filter
from lakeferry.operators.lanes import BUCKET, N_BUCKETS
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize_if_needed

_BATCHES_PER_BLOCK = 5


def partition_for_export(table: LakeTable, size: int = BATCH_SIZE) -> GroupPartitions:
    """Partition each tenant's rows for `export_payloads`, independently of any lookups."""
    check_batch_size(size)
    rows = table.owned_rows()
    return cut_into_parts(
        rows, [table.tenant], [table.record_id], overlap=size - 1, ring=True
    )


def export_payloads(
    lookups: DataFrame,
    table: LakeTable,
    size: int = BATCH_SIZE,
    partitions: GroupPartitions | None = None,
) -> DataFrame:
    """Return `tenant_id`, a 0-based `batch_no`, `n_rows`, `record_ids` and `payload` per batch.

    Each lookup's rows are sorted by record id. A batch may span lookups but never tenants, and
    only a tenant's last batch may have fewer than `size` rows.

    A service can pass the result of `partition_for_export` to partition its snapshot only once.
    """
    tenant_keys = table.keyed(lookups.select("tenant_id"))
    if partitions is None:
        partitions = partition_for_export(prefilter_by_tenants(table, lookups), size)
    else:
        partitions = partitions.with_rows(
            push_down_key_filter(partitions.rows, tenant_keys, table.tenant)
        )
    requested_partitions = _with_repeat_counts(partitions, tenant_keys, table.tenant)
    item = struct(column(table.record_id).alias("id"), table.row_json().alias("json"))
    blocks = overlapping_blocks(
        requested_partitions, item, size * _BATCHES_PER_BLOCK, size - 1
    )
    return _slice_batches(blocks, size).select(
        table.tenant_text(), "batch_no", "n_rows", "record_ids", "payload"
    )


def _with_repeat_counts(
    partitions: GroupPartitions, lookups: DataFrame, tenant_col: str
) -> GroupPartitions:
    """Replicate requested tenants' partitions across buckets and add the repeat count, `_laps`."""
    counts = materialize_if_needed(lanes.count_requests(lookups, [tenant_col]), "laps")
    hot_keys = lanes.find_hot_keys(
        counts, [tenant_col], tuning.LOOKUPS_PER_BUCKET.get(lookups.sparkSession)
    )
    repeat_counts = counts.withColumnRenamed(lanes.N_REQUESTS, "_laps")
    bucket_keys = [*partitions.keys, BUCKET]
    rows = lanes.replicate_across_buckets(partitions.rows, hot_keys, [tenant_col])
    if tuning.fits_broadcast(repeat_counts):
        rows = rows.join(broadcast(repeat_counts), tenant_col)
    else:
        # Joining on the bucket keys leaves the rows partitioned for the next step's sort. The
        # counts are one narrow row per bucket, so a shuffle hash join avoids an extra sort.
        repeat_counts = lanes.replicate_across_buckets(
            partitions.for_each_part(repeat_counts), hot_keys, [tenant_col]
        )
        rows = rows.join(
            repeat_counts.drop(N_BUCKETS).hint("shuffle_hash"), bucket_keys
        )
    # AQE would coalesce these partitions by input size, which is a poor proxy for output size.
    rows = rows.repartition(tuning.task_count(rows), *map(column, bucket_keys))
    return partitions.with_rows(rows, BUCKET, N_BUCKETS, "_laps")


def _slice_batches(blocks: DataFrame, size: int) -> DataFrame:
    """Slice out every batch that starts in a block, for each repeat assigned to its bucket."""
    # A block covering a whole tenant has no overlap yet, so repeat its items to provide one.
    copies_needed = f"1 + ceil({size - 1} / {GROUP_SIZE})"
    n_copies = f"int(if({BLOCK_SIZE} = {GROUP_SIZE}, least({copies_needed}, _laps), 1))"
    buffer_columns = {
        "_ids": expr(f"flatten(array_repeat({BLOCK_ITEMS}.id, {n_copies}))"),
        "_objects": expr(f"flatten(array_repeat({BLOCK_ITEMS}.json, {n_copies}))"),
    }
    bucket_repeats = f"sequence(_laps * {BUCKET} div {N_BUCKETS}, _laps * ({BUCKET} + 1) div {N_BUCKETS} - 1)"
    start = f"(_lap * {GROUP_SIZE} + {BLOCK_START})"
    first_batch = f"({start} + {size - 1}) div {size}"
    last_batch = f"({start} + {BLOCK_SIZE} - 1) div {size}"
    batch_numbers = f"if({first_batch} <= {last_batch}, sequence({first_batch}, {last_batch}), NULL)"
    n_rows = f"int(least({GROUP_SIZE} * _laps - batch_no * {size}, {size}))"
    offset = f"int(batch_no * {size} - {start} + 1)"
    return (
        blocks.withColumns(buffer_columns)
        .withColumn("_lap", explode(expr(bucket_repeats)))
        .withColumn("batch_no", explode(expr(batch_numbers)))
        .withColumns({"n_rows": expr(n_rows), "_offset": expr(offset)})
        .withColumn("record_ids", F.slice("_ids", "_offset", "n_rows"))
        .withColumn("payload", to_json_array(F.slice("_objects", "_offset", "n_rows")))
    )
