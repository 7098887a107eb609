"""Queries that sort and batch rows per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.columns import Order, SortKey
from lakeferry.operators import batching, timed_batching
from lakeferry.operators.batching import BATCH_SIZE
from lakeferry.sources.dataset import Dataset

BY_COUNTRY_AND_AMOUNT = (
    "country",
    SortKey("amount_cents", descending=True),
    "business_name",
)


def tenant_order_by(
    spark: SparkSession, folder: str, order: Order = BY_COUNTRY_AND_AMOUNT
) -> DataFrame:
    """Number the rows within each tenant using multiple ascending or descending sort keys."""
    ordered = batching.number_rows_per_tenant(Dataset(spark, folder).table(), order)
    return ordered.select(
        "tenant_id", "row_no", "record_id", "country", "amount_cents", "business_name"
    )


TENANT_ORDER_BY_SQL = """
SELECT tenant_id,
    row_number() OVER (
        PARTITION BY tenant_id
        ORDER BY country NULLS FIRST, amount_cents DESC NULLS LAST, business_name NULLS FIRST,
            record_id
    ) AS row_no,
    record_id, country, amount_cents, business_name
FROM businesses WHERE tenant_id IS NOT NULL"""


def tenant_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tenant index, with one row per tenant listing all of its record IDs."""
    return batching.tenant_record_lists(Dataset(spark, folder).table())


TENANT_ROWS_SQL = """
SELECT tenant_id, count(*) AS n_rows, list(record_id ORDER BY record_id) AS record_ids
FROM businesses WHERE tenant_id IS NOT NULL GROUP BY tenant_id"""


def tenant_batches(
    spark: SparkSession, folder: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Split each tenant's record IDs into consecutive batches."""
    batches = batching.tenant_batches(
        Dataset(spark, folder).table(), col("record_id"), size
    )
    return batches.withColumnRenamed("items", "record_ids")


TENANT_BATCHES_SQL = """
SELECT tenant_id, place // 100 AS batch_no, count(*)::INTEGER AS n_rows,
    list(record_id ORDER BY place) AS record_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY record_id) - 1 AS place
    FROM businesses WHERE tenant_id IS NOT NULL
)
GROUP BY tenant_id, batch_no"""


def unordered_batches(
    spark: SparkSession, folder: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Assign rows to nearly full single-tenant batches, for exports where order doesn't matter."""
    assigned = batching.assign_unordered_batches(Dataset(spark, folder).table(), size)
    return assigned.select("record_id", "tenant_id", "batch_id", "n_rows")


def timed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch each tenant's rows by arrival time, flushing after 100 rows or one second."""
    return timed_batching.timed_batches(Dataset(spark, folder).table())


TIMED_BATCHES_SQL = """
WITH RECURSIVE arrivals AS (
    SELECT tenant_id, record_id, loaded_at,
        row_number() OVER (PARTITION BY tenant_id ORDER BY loaded_at, record_id) - 1 AS place,
        count(*) OVER (
            PARTITION BY tenant_id ORDER BY loaded_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 999999 MICROSECONDS FOLLOWING
        ) AS first_too_late
    FROM businesses WHERE tenant_id IS NOT NULL
),
openings AS (
    SELECT tenant_id, 0::BIGINT AS batch_no, place AS start,
        least(place + 100, first_too_late) AS stop
    FROM arrivals WHERE place = 0
    UNION ALL
    SELECT a.tenant_id, batch_no + 1, place, least(place + 100, first_too_late)
    FROM openings o JOIN arrivals a ON a.tenant_id = o.tenant_id AND a.place = o.stop
)
SELECT tenant_id, batch_no, count(*)::INTEGER AS n_rows,
    list(record_id ORDER BY place) AS record_ids, min(loaded_at) AS opened_at,
    if(n_rows = 100, 'size', 'timer') AS reason,
    if(n_rows = 100, max(loaded_at), opened_at + INTERVAL 1 SECOND) AS flushed_at
FROM (SELECT tenant_id, batch_no, unnest(range(start, stop)) AS place FROM openings)
JOIN arrivals USING (tenant_id, place)
GROUP BY tenant_id, batch_no"""
