"""Estimate capacity metrics with mergeable sketches whose size is independent of data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from lakeferry.functions.arithmetic import int_div
from lakeferry.functions.statuses import is_accepted
from lakeferry.operators.batching import BATCH_SIZE, payload_sizes
from lakeferry.sources.lake import LakeTable

_PERCENTILES = (50, 95, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

_SPLITS_PER_SKETCH = 64


def find_heavy_tenants(table: LakeTable, min_share: float = 0.001) -> DataFrame:
    """Return `tenant_id`, `approx_rows` and `total_rows` for heavy-hitter tenants.

    Every tenant with at least `min_share` of the rows is reported, and none with less than half of
    that. The error in each count is less than `min_share / 4` of the total row count.
    """
    tenants = table.owned_rows().select(table.tenant_text())
    max_items_tracked = int(20 / min_share)
    # Each sketch covers a fixed number of input splits, so no single task merges them all. A
    # sketch's error is proportional to its row count, so the total matches that of a single sketch.
    sketches = tenants.groupBy(int_div(spark_partition_id(), _SPLITS_PER_SKETCH)).agg(
        expr(
            f"approx_top_k(tenant_id, {max_items_tracked}, {max_items_tracked}) AS top"
        ),
        expr("struct(string(NULL) AS item, count(*) AS count) AS all_rows"),
    )
    # Carry the exact total as a null-tenant entry to avoid a second scan. The limit is safe because
    # at most 2 / min_share tenants can each hold half of `min_share`.
    top_tenants = (
        sketches.select(inline(array_append("top", col("all_rows"))))
        .groupBy(col("item").alias("tenant_id"))
        .agg(F.sum("count").alias("approx_rows"))
        .orderBy(isnotnull("tenant_id"), desc("approx_rows"))
        .limit(int(2 / min_share) + 1)
    )
    return (
        top_tenants.selectExpr(
            "collect_list(struct(tenant_id, approx_rows)) AS tenants",
            "max(if(tenant_id IS NULL, approx_rows, NULL)) AS total_rows",
        )
        .select(inline("tenants"), "total_rows")
        .where(
            f"tenant_id IS NOT NULL AND approx_rows >= {0.75 * min_share} * total_rows"
        )
    )


def estimate_requested_tenants(lookups: DataFrame) -> DataFrame:
    """Count lookups and estimate daily and trailing-week distinct tenants per `request_date`."""
    daily_sketches = lookups.groupBy(col("received_at").cast("date").alias("day")).agg(
        count(lit(1)).alias("n_lookups"),
        hll_sketch_agg("tenant_id", _REGISTER_BITS).alias("tenants"),
    )
    is_same_day = col("day") == col("request_date")
    return (
        daily_sketches.withColumn("later", explode(sequence(lit(0), lit(6))))
        .withColumn("request_date", date_add("day", "later"))
        .groupBy("request_date")
        .agg(
            F.max(when(is_same_day, col("n_lookups"))).alias("n_lookups"),
            F.max(when(is_same_day, hll_sketch_estimate("tenants"))).alias(
                "tenants_day"
            ),
            hll_sketch_estimate(hll_union_agg("tenants")).alias("tenants_week"),
        )
        .where(col("n_lookups").isNotNull())
    )


def payload_size_quantiles(table: LakeTable, size: int = BATCH_SIZE) -> DataFrame:
    """Compute payload size quantiles in bytes, separately for full and partial batches."""
    return (
        payload_sizes(table, size)
        .groupBy((col("n_rows") == size).alias("is_full"))
        .agg(
            count(lit(1)).alias("n_payloads"),
            F.max("n_bytes").alias("max_bytes"),
            *_quantiles("n_bytes", "bytes"),
        )
    )


def post_latency_quantiles(post_log: DataFrame) -> DataFrame:
    """Compute daily latency quantiles for accepted and failed posts, deduplicating log entries."""
    posts = post_log.where(col("latency_ms").isNotNull()).select(
        "payload_id",
        "attempt",
        col("posted_at").cast("date").alias("post_date"),
        is_accepted(col("status")).alias("accepted"),
        "latency_ms",
    )
    return (
        posts.distinct()
        .groupBy("post_date", "accepted")
        .agg(count(lit(1)).alias("n_posts"), *_quantiles("latency_ms", "ms"))
    )


def _quantiles(column_name: str, unit: str) -> list[Column]:
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    values = percentile_approx(column_name, fractions, _QUANTILE_ACCURACY)
    return [values[index].alias(f"p{p}_{unit}") for index, p in enumerate(_PERCENTILES)]
