"""Sort each tenant's rows and split them into single-tenant batches.

Rows without a tenant are excluded. Rows are serialized after the shuffle, so the shuffle carries
typed columns rather than the much larger JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    when,
)

from lakeferry import tuning
from lakeferry.functions.arithmetic import int_div
from lakeferry.functions.columns import Order, column, collect_ordered_list
from lakeferry.functions.json_forms import json_array_bytes, to_json_array
from lakeferry.operators.groups import (
    GROUP_SIZE,
    PART,
    PART_END,
    PART_START,
    POSITION,
    GroupPartitions,
    cut_into_parts,
    number_rows,
)
from lakeferry.operators.skew import detect_skew
from lakeferry.operators.sweeps import PartitionedWindow
from lakeferry.sources.lake import LakeTable

BATCH_SIZE = 100

# Each salt yields at most one partial batch, so ten batches per salt give a 90% fill rate. The
# rest is a margin for error in the tenant's estimated row count.
_MIN_BATCHES_PER_SALT = 20


def check_batch_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"A batch must hold at least one row, not {size}.")


def number_rows_per_tenant(table: LakeTable, order: Order) -> DataFrame:
    """Add a 1-based `row_no` within each tenant, breaking ties by record id."""
    numbered = number_rows(
        table.owned_rows(), [table.tenant], [*order, table.record_id]
    )
    return numbered.select(
        *map(column, table.columns), (col(POSITION) + 1).alias("row_no")
    )


def partition_for_batches(
    rows: DataFrame, keys: Sequence[str], order: Order, size: int
) -> GroupPartitions:
    """Partition rows with enough overlap that each batch fits in the partition where it starts."""
    check_batch_size(size)
    return cut_into_parts(rows, keys, order, overlap=size - 1)


def build_batches(
    partitions: GroupPartitions, size: int, *aggregates: Column
) -> DataFrame:
    """Split each group into consecutive batches of `size` rows. Only the last may be smaller.

    `partitions` must be whole groups or come from `partition_for_batches`. Returns the group keys,
    a 0-based `batch_no`, `n_rows` and the `aggregates` for each batch.
    """
    check_batch_size(size)
    batch_no = f"{POSITION} div {size}"
    batch_start = f"{batch_no} * {size}"
    return (
        partitions.numbered()
        .where(
            f"{PART_END} IS NULL OR {batch_start} >= {PART_START} AND {batch_start} < {PART_END}"
        )
        .groupBy(*map(column, partitions.keys), expr(batch_no).alias("batch_no"))
        .agg(expr("int(count(*)) AS n_rows"), *aggregates)
        .drop(PART)
    )


def collect_batch_items(item: Column) -> Column:
    """Return an aggregate for `build_batches` that collects an ordered `items` array."""
    return collect_ordered_list(item, POSITION).alias("items")


def tenant_batches(
    table: LakeTable, item: Column, size: int = BATCH_SIZE, order: Order = ()
) -> DataFrame:
    """Return batches of `size` rows with `tenant_id`, a 0-based `batch_no`, `n_rows` and `items`.

    Rows are sorted by `order`, then by record id. Only a tenant's last batch may be smaller.
    """
    partitions = partition_for_batches(
        table.owned_rows(), [table.tenant], [*order, table.record_id], size
    )
    batches = build_batches(partitions, size, collect_batch_items(item))
    return batches.select(table.tenant_text(), "batch_no", "n_rows", "items")


def tenant_payloads(
    table: LakeTable, size: int = BATCH_SIZE, order: Order = ()
) -> DataFrame:
    """Return `tenant_batches` with each batch's full rows as a JSON array in `payload`."""
    return to_payloads(tenant_batches(table, table.row_json(), size, order))


def to_payloads(batches: DataFrame) -> DataFrame:
    """Replace the JSON objects in `items` with a single JSON array in `payload`."""
    return batches.withColumn("payload", to_json_array(col("items"))).drop("items")


def payload_sizes(table: LakeTable, size: int = BATCH_SIZE) -> DataFrame:
    """Compute `n_rows` and `n_bytes` per `tenant_payloads` batch, shuffling only row lengths."""
    row_sizes = table.owned_rows().select(
        table.tenant_text(),
        column(table.record_id).alias("record_id"),
        octet_length(table.row_json()).alias("n_bytes"),
    )
    n_bytes = json_array_bytes(F.sum("n_bytes"), count(lit(1))).alias("n_bytes")
    return build_batches(
        partition_for_batches(row_sizes, ["tenant_id"], ["record_id"], size),
        size,
        n_bytes,
    )


def tenant_record_lists(table: LakeTable) -> DataFrame:
    """Return one row per `tenant_id` with `n_rows` and all its `record_ids` in ascending order.

    Sorting and collection are distributed, but each tenant's final array is a single value and
    must fit in memory. For larger tenants, use `tenant_batches` to paginate the same list.
    """
    window = PartitionedWindow.along(
        table.owned_rows(), [table.tenant], [table.record_id]
    )
    ids = sort_array(collect_list(column(table.record_id))).alias("record_ids")
    id_lists = window.parts.rows.groupBy(*map(column, window.parts.keys)).agg(ids)
    if window.skew.groups:
        merged_ids = flatten(collect_ordered_list("record_ids", PART)).alias(
            "record_ids"
        )
        id_lists = id_lists.groupBy(column(table.tenant)).agg(merged_ids)
    n_rows = F.size("record_ids").cast("long").alias("n_rows")
    return id_lists.select(table.tenant_text(), n_rows, "record_ids")


def assign_unordered_batches(table: LakeTable, size: int = BATCH_SIZE) -> DataFrame:
    """Add a `batch_id` and the batch's `n_rows` to each row, without a per-tenant counting pass.

    Hot tenants are salted, and each salt is batched independently. This gives up ordering across
    batches. A tenant needs no more batches than it would at a 90% fill rate.
    """
    check_batch_size(size)
    rows = table.owned_rows()
    salt = lit(0)
    skew = detect_skew(rows, [table.tenant])
    if skew.groups:
        max_salts = min(map(skew.estimated_rows, skew.groups)) // (
            size * _MIN_BATCHES_PER_SALT
        )
        n_salts = max(
            1, min(max_salts, 4 * tuning.shuffle_partitions(rows.sparkSession))
        )
        # Hashing the input partition id spreads duplicate records and is stable across task retries.
        hashed_salt = pmod(
            F.hash(column(table.record_id), spark_partition_id()), n_salts
        )
        salt = when(skew.is_hot, hashed_salt).otherwise(0)
    partitions = GroupPartitions(
        rows.withColumn("_lane", salt), [table.tenant, "_lane"], [table.record_id]
    )
    batch_no = int_div(col(POSITION), size)
    return partitions.numbered().select(
        *map(column, table.columns),
        concat_ws("/", table.tenant_text(), "_lane", batch_no).alias("batch_id"),
        least(col(GROUP_SIZE) - batch_no * size, lit(size)).cast("int").alias("n_rows"),
    )
