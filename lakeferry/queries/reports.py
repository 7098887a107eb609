"""Audit reports and capacity metrics for operating the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import audits, estimates, intake
from lakeferry.queries.dry_run import stored_lookups
from lakeferry.queries.shared_sql import (
    BUSINESS_COLUMNS,
    LOOKUPS,
    SIZES,
    VALIDATED,
    batches_sql,
)
from lakeferry.sources.dataset import Dataset


def export_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, payloads and bytes that an export would send for each requested tenant."""
    data = Dataset(spark, folder)
    return audits.export_volume(stored_lookups(data), data.table())


EXPORT_VOLUME_SQL = f"""
WITH {LOOKUPS}, {SIZES},
{batches_sql("lookups JOIN businesses b USING (tenant_id)", "request_id, record_id")},
sent AS (
    SELECT tenant_id, sum(n_rows) AS rows_out, count(*) AS n_payloads,
        sum(strlen(payload)) AS bytes_out
    FROM batches GROUP BY tenant_id
)
SELECT tenant_id, n_requests, coalesce(n_rows, 0) AS n_rows,
    coalesce(rows_out, 0)::BIGINT AS rows_out, coalesce(n_payloads, 0) AS n_payloads,
    coalesce(bytes_out, 0)::BIGINT AS bytes_out
FROM (SELECT tenant_id, count(*) AS n_requests FROM lookups GROUP BY tenant_id)
LEFT JOIN sizes USING (tenant_id) LEFT JOIN sent USING (tenant_id)"""


def export_overshare(spark: SparkSession, folder: str) -> DataFrame:
    """Find lookups for which export mode sends more rows or columns than requested."""
    data = Dataset(spark, folder)
    table = data.table()
    return audits.overshared_exports(intake.validate(data.requests(), table), table)


EXPORT_OVERSHARE_SQL = f"""
WITH {VALIDATED}, {SIZES}
SELECT * FROM (
    SELECT request_id, tenant_id, n_rows AS rows_sent, least(n_rows, row_limit) AS rows_asked,
        [c FOR c IN {BUSINESS_COLUMNS} IF NOT list_has_any(select_items, [c, '*'])] AS extra_columns
    FROM validated JOIN sizes USING (tenant_id)
    WHERE kind = 'row' AND request_type = 'tenant_lookup'
)
WHERE rows_sent > rows_asked OR extra_columns <> []"""


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find redelivered messages, including poison messages and valid ones exported again."""
    data = Dataset(spark, folder)
    return audits.redelivered_messages(data.requests(), data.table())


REDELIVERED_MESSAGES_SQL = f"""
WITH {LOOKUPS}, {SIZES},
deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, request_id) AS nth
    FROM named LEFT JOIN sizes USING (tenant_id)
)
SELECT message_id, arg_min(request_id, nth) AS first_request_id, count(*) AS n_deliveries,
    min(received_at) AS first_at, max(received_at) AS last_at,
    bool_or(nth = 1 AND query_text IS NULL) AS poison,
    coalesce(sum(n_rows) FILTER (nth > 1), 0)::BIGINT AS surplus_rows
FROM deliveries GROUP BY message_id HAVING count(*) > 1"""


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile deliveries per tenant to find missing or incorrectly delivered records."""
    data = Dataset(spark, folder)
    return audits.delivery_gaps(
        stored_lookups(data), data.table(), data.delivery_log(), data.payload_rows()
    )


DELIVERY_GAPS_SQL = f"""
WITH {LOOKUPS},
owed AS (
    SELECT tenant_id, record_id FROM businesses b
    SEMI JOIN lookups l ON l.tenant_id = b.tenant_id AND received_at >= loaded_at
),
posts AS (SELECT * FROM delivery_log JOIN payload_rows USING (payload_id)),
posted AS (SELECT tenant_id, record_id FROM posts),
accepted AS (SELECT tenant_id, record_id FROM posts WHERE status BETWEEN 200 AND 299),
not_owned AS (FROM accepted EXCEPT SELECT tenant_id, record_id FROM businesses)
SELECT *, 'never_posted' AS finding FROM (FROM owed EXCEPT FROM posted)
UNION ALL
SELECT *, 'failed' FROM ((FROM owed INTERSECT FROM posted) EXCEPT FROM accepted)
UNION ALL
SELECT *, if(record_id IN (SELECT record_id FROM businesses), 'wrong_tenant', 'unknown_record')
FROM not_owned"""


def hot_tenants_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot tenants with at least 0.1% of all rows, enough skew to slow an export."""
    return estimates.find_heavy_tenants(Dataset(spark, folder).table())


def requested_tenants_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the service's working set: distinct tenants requested per day and trailing week."""
    return estimates.estimate_requested_tenants(stored_lookups(Dataset(spark, folder)))


def payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payload size quantiles to check the batch size against an endpoint's body limit."""
    return estimates.payload_size_quantiles(Dataset(spark, folder).table())


def post_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily latency quantiles of accepted and failed POSTs to tune timeouts and backoff."""
    return estimates.post_latency_quantiles(Dataset(spark, folder).delivery_log())
