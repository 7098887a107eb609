"""Match lookups against the load times of their tenants' rows.

A range join on tenant and time would compare each lookup with every row of its tenant. Instead,
both are unioned into one timeline per tenant and processed in a single window pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, pmod, struct, when

from lakeferry.functions.arithmetic import (
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
)
from lakeferry.functions.columns import SortKey, column
from lakeferry.operators.batching import (
    BATCH_SIZE,
    to_payloads,
    collect_batch_items,
    build_batches,
    partition_for_batches,
)
from lakeferry.operators.groups import GroupPartitions
from lakeferry.operators.lookup import tenant_sizes, with_row_counts
from lakeferry.operators.sweeps import RUNNING, TOTAL, PartitionedWindow
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize, materialize_if_needed


def coverage_at_arrival(lookups: DataFrame, table: LakeTable) -> DataFrame:
    """Count the tenant's rows loaded by the time of each lookup (`n_seen`) and after (`n_missed`).

    `coverage` classifies the result as `complete`, `partial`, `empty` or `unmatched`.
    """
    load_events = table.owned_rows().select(
        table.tenant_text(), epoch_micros(table.rows, table.loaded_at).alias("_time")
    )
    timeline = load_events.unionByName(_arrivals(lookups), allowMissingColumns=True)
    is_load_event = col("_request").isNull()
    # Nulls sort first, so a row is visible to lookups received in the same microsecond.
    window = PartitionedWindow.along(timeline, ["tenant_id"], ["_time", "_request"])
    lookup_counts = window.running_sum(is_load_event.cast("int")).where(~is_load_event)

    n_seen = col(RUNNING)
    n_missed = col(TOTAL) - col(RUNNING)
    coverage = (
        when(col(TOTAL) == 0, "unmatched")
        .when(n_seen == 0, "empty")
        .when(n_missed == 0, "complete")
        .otherwise("partial")
    )
    return lookup_counts.select(
        col("_request").alias("request_id"),
        "tenant_id",
        n_seen.alias("n_seen"),
        n_missed.alias("n_missed"),
        coverage.alias("coverage"),
    )


def delta_payloads(
    lookups: DataFrame, table: LakeTable, size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each row once, for its tenant's first lookup received at or after the row's load time.

    Returns `request_id`, `batch_no` (0-based per request), `tenant_id`, `n_rows` and `payload`.
    """
    load_events = table.owned_rows().withColumn(
        "_time", epoch_micros(table.rows, table.loaded_at)
    )
    timeline = load_events.unionByName(
        table.keyed(_arrivals(lookups)), allowMissingColumns=True
    )
    is_load_event = col("_request").isNull()
    descending_order = [
        SortKey("_time", descending=True),
        SortKey("_request", descending=True),
    ]
    window = PartitionedWindow.along(timeline, [table.tenant], descending_order)
    assigned_rows = (
        window.running_min(when(~is_load_event, struct("_time", "_request")))
        .where(is_load_event & col(RUNNING).isNotNull())
        .withColumn("_request", col(RUNNING)["_request"])
    )

    def build_payloads(partitions: GroupPartitions) -> DataFrame:
        batches = to_payloads(
            build_batches(partitions, size, collect_batch_items(table.row_json()))
        )
        request_id = col("_request").alias("request_id")
        return batches.select(
            request_id, "batch_no", table.tenant_text(), "n_rows", "payload"
        )

    # A regular tenant's rows are batched in the task that computed the window. A hot tenant's rows
    # are partitioned by time rather than record id, so they must be repartitioned.
    is_hot = window.skew.is_hot
    order = [table.record_id]
    regular_partitions = GroupPartitions(
        assigned_rows.where(~is_hot), [*window.parts.keys, "_request"], order
    )
    if not window.skew.groups:
        return build_payloads(regular_partitions)
    hot_rows = assigned_rows.where(is_hot).select(
        *map(column, table.columns), "_request"
    )
    hot_partitions = partition_for_batches(
        materialize(hot_rows, "deltas"), [table.tenant, "_request"], order, size
    )
    return build_payloads(regular_partitions).unionByName(
        build_payloads(hot_partitions)
    )


def coalesce_bursts(
    lookups: DataFrame, table: LakeTable, gap_seconds: int = 60
) -> DataFrame:
    """Sessionize each tenant's lookups by `gap_seconds` into bursts that need one export each.

    Returns one row per burst: `first_request_id`, `tenant_id`, `first_at`, `last_at`,
    `n_requests`, the tenant's `n_rows`, and `rows_saved` by sending those rows only once.
    """
    if gap_seconds < 1:
        raise ValueError(f"The gap must be at least one second, not {gap_seconds}.")
    gap_micros = gap_seconds * MICROS_PER_SECOND
    time = epoch_micros(lookups, "received_at")
    # Lookups in the same gap-sized time bucket always share a burst. Pre-aggregating to one row per
    # bucket bounds the window's input by the time range, however many lookups a tenant sends.
    buckets = lookups.groupBy(
        "tenant_id", (time - pmod(time, gap_micros)).alias("slot")
    ).agg(
        F.min(struct("received_at", "request_id")).alias("first"),
        F.max("received_at").alias("last_at"),
        count(lit(1)).alias("n_requests"),
    )
    window = Window.partitionBy("tenant_id").orderBy("slot")
    idle_micros = micros_between(lag("last_at").over(window), col("first.received_at"))
    bursts = (
        buckets.withColumn("opens", idle_micros > gap_micros)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy("tenant_id", "burst")
        .agg(
            F.min("first").alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("n_requests").alias("n_requests"),
        )
    )
    return with_row_counts(bursts, tenant_sizes(table)).select(
        col("first.request_id").alias("first_request_id"),
        "tenant_id",
        col("first.received_at").alias("first_at"),
        "last_at",
        "n_requests",
        "n_rows",
        (col("n_rows") * (col("n_requests") - 1)).alias("rows_saved"),
    )


def _arrivals(lookups: DataFrame) -> DataFrame:
    time = epoch_micros(lookups, "received_at").alias("_time")
    arrivals = lookups.select("tenant_id", time, col("request_id").alias("_request"))
    return materialize_if_needed(arrivals, "lookups")
