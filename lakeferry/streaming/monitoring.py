"""Services that maintain export metrics.

Neither uses a watermark, so late requests and log entries always count in their event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.statuses import STATUS_CLASSES, status_class
from lakeferry.operators.lookup import (
    ANSWERED,
    UNMATCHED,
    export_outcomes,
    tenant_sizes,
)
from lakeferry.sinks.batch_tables import MergedTable
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize_if_needed
from lakeferry.streaming.dedup import deduplicate_stream
from lakeferry.streaming.service import ServiceStorage

_POST_COUNTS = ["n_posts", *(f"n_{name}" for name in STATUS_CLASSES)]


def hourly_outcomes_table(storage: ServiceStorage) -> MergedTable:
    """Return the table of `n_requests` and `rows_out` by hour sent (`hour_start`) and `outcome`."""

    def aggregate_metrics(metrics: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_requests", "rows_out"))
        return metrics.groupBy("hour_start", "outcome").agg(*totals)

    return storage.merged("hourly_outcomes", aggregate_metrics)


def serve_hourly_outcomes(
    requests: DataFrame, table: LakeTable, storage: ServiceStorage
) -> StreamingQuery:
    """Count `answered`, `unmatched` and `rejected` requests in `hourly_outcomes_table`."""
    outcomes_table = hourly_outcomes_table(storage)
    sizes = materialize_if_needed(tenant_sizes(table), "tenant-sizes")
    is_lookup = col("outcome").isin(ANSWERED, UNMATCHED)

    def count_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        metrics = export_outcomes(batch_df, table, sizes).select(
            F.window("sent_at", "1 hour")["start"].alias("hour_start"),
            when(is_lookup, col("outcome")).otherwise("rejected").alias("outcome"),
            lit(1).cast("long").alias("n_requests"),
            col("n_rows").alias("rows_out"),
        )
        outcomes_table.merge(metrics, batch_id)

    return storage.start(requests, count_outcomes)


def endpoint_health_table(storage: ServiceStorage) -> MergedTable:
    """Return the table of `n_posts`, status class counts and `max_latency_ms` by `window_start`."""

    def aggregate_metrics(metrics: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in _POST_COUNTS)
        max_latency = F.max("max_latency_ms").alias("max_latency_ms")
        return metrics.groupBy("window_start").agg(*totals, max_latency)

    return storage.merged("endpoint_health", aggregate_metrics)


def serve_endpoint_health(
    delivery_log: DataFrame,
    storage: ServiceStorage,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Aggregate deduplicated POST attempts over sliding windows into `endpoint_health_table`."""
    response_class = status_class(col("status"))
    aggregates = (
        F.max(name).alias(name) for name in ("posted_at", "status", "latency_ms")
    )
    metrics = deduplicate_stream(
        delivery_log, ["payload_id", "attempt"], *aggregates
    ).select(
        F.window("posted_at", window, slide)["start"].alias("window_start"),
        lit(1).cast("long").alias("n_posts"),
        *(
            (response_class == name).cast("long").alias(f"n_{name}")
            for name in STATUS_CLASSES
        ),
        col("latency_ms").alias("max_latency_ms"),
    )
    health_table = endpoint_health_table(storage)
    return storage.start_stateful(
        metrics, health_table.merge, health_table.has, "update"
    )
