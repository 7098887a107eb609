"""Export mode and the other jobs that send rows to the endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.operators import intake
from lakeferry.operators.export_payloads import export_payloads
from lakeferry.operators.timeline import coalesce_bursts, delta_payloads
from lakeferry.plans.export import run_export
from lakeferry.plans.resume import ResumableExport
from lakeferry.plans.scheduled import (
    prepare_resend,
    push_recent_changes,
    push_rows,
    push_stored,
    push_table,
)
from lakeferry.queries.dry_run import (
    NOW,
    log_errors_and_get_receipts,
    scripted_destination,
    stored_lookups,
)
from lakeferry.queries.shared_sql import (
    LOOKUPS,
    NOW_SQL,
    ROW_JSON,
    SIZES,
    batches_sql,
    json_array,
    posting_outcomes_sql,
)
from lakeferry.sinks.endpoints import ScriptedEndpoint
from lakeferry.sources.dataset import Dataset
from lakeferry.storage import scratch_folder

_EXPORTED = batches_sql(
    "lookups JOIN businesses b USING (tenant_id)", "request_id, record_id"
)


def tenant_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: post each lookup's rows in JSON batches and return per-batch receipts."""
    data = Dataset(spark, folder)
    output = scratch_folder(spark, "export")
    delivery = run_export(
        data.requests(), data.table(), scripted_destination(data), output
    )
    return log_errors_and_get_receipts(delivery).select(
        "tenant_id", "batch_no", "n_rows", "payload", "attempts", "delivered"
    )


TENANT_EXPORT_SQL = f"""
WITH {LOOKUPS}, {_EXPORTED}, {posting_outcomes_sql(3)}
SELECT batches.*, attempts, delivered FROM batches JOIN outcomes USING (tenant_id)"""


def tenant_export_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run an export up to four times, retrying only undelivered batches, and return receipts."""
    data = Dataset(spark, folder)
    export = ResumableExport(
        spark, scripted_destination(data), scratch_folder(spark, "resume")
    )
    export.prepare(data.requests(), data.table())
    return log_errors_and_get_receipts(export.deliver()).select(
        "tenant_id",
        "batch_no",
        "n_rows",
        "runs",
        "attempts",
        "last_status",
        "delivered",
    )


TENANT_EXPORT_RESUME_SQL = f"""
WITH {LOOKUPS}, {_EXPORTED}, {posting_outcomes_sql(12)}
SELECT tenant_id, batch_no, n_rows, (attempts + 2) // 3 AS runs, attempts, last_status, delivered
FROM batches JOIN outcomes USING (tenant_id)"""


def any_schema_export(
    spark: SparkSession,
    folder: str,
    table_name: str = "legacy_businesses",
    **roles: str,
) -> DataFrame:
    """Build export payloads for any table; the default has numeric tenant IDs and nested columns.

    In `roles`, `tenant` names the tenant column and `record_id` names the sort column.
    """
    data = Dataset(spark, folder)
    table = data.table(table_name, **roles)
    return export_payloads(intake.lookups(data.requests(), table.forms), table)


def http_batch_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Post the whole table in batches, with retries and backoff, and return the receipts."""
    data = Dataset(spark, folder)
    destination = scripted_destination(data, archive=False)
    delivery = push_table(data.table(), destination, scratch_folder(spark, "push"))
    return log_errors_and_get_receipts(delivery).select(
        "tenant_id",
        "batch_no",
        "n_rows",
        "attempts",
        "last_status",
        "delivered",
        "wait_ms",
    )


HTTP_BATCH_SINK_SQL = f"""
WITH {batches_sql("businesses b", "record_id")}, {posting_outcomes_sql(3)}
SELECT tenant_id, batch_no, n_rows, attempts, last_status, delivered, wait_ms
FROM batches JOIN outcomes USING (tenant_id)"""


def http_row_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Post each row individually, without retries, and return its HTTP response status."""
    data = Dataset(spark, folder)
    posts = push_rows(
        data.table(), ScriptedEndpoint(data.replies()), scratch_folder(spark, "push")
    )
    io_error = col("http_status").isNull().alias("io_error")
    return posts.select("record_id", "tenant_id", "http_status", io_error)


HTTP_ROW_SINK_SQL = """
SELECT record_id, b.tenant_id, if(r.attempt IS NULL, 200, r.status) AS http_status,
    http_status IS NULL AS io_error
FROM businesses b LEFT JOIN endpoint_replies r ON r.tenant_id = b.tenant_id AND r.attempt = 1"""


def recent_changes_export(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Run the scheduled push of active tenants' recent changes and return each batch's status."""
    data = Dataset(spark, folder)
    destination = scripted_destination(data)
    output = scratch_folder(spark, "push")
    delivery = push_recent_changes(
        data.table(), data.activations(), destination, output, days, NOW
    )
    return log_errors_and_get_receipts(delivery).select(
        "tenant_id", "batch_no", "n_rows", "payload", "delivered"
    )


RECENT_CHANGES_EXPORT_SQL = f"""
WITH due AS (
    SELECT * FROM businesses
    WHERE updated_at >= {NOW_SQL} - INTERVAL 7 DAY
        AND tenant_id IN (SELECT tenant_id FROM tenant_activations WHERE activated_at <= {NOW_SQL})
),
{batches_sql("due b", "updated_at, record_id")}, {posting_outcomes_sql(3)}
SELECT batches.*, delivered FROM batches JOIN outcomes USING (tenant_id)"""


def delta_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build incremental payloads per lookup from rows loaded since the tenant's previous lookup."""
    data = Dataset(spark, folder)
    return delta_payloads(stored_lookups(data), data.table())


DELTA_EXPORT_SQL = f"""
WITH {LOOKUPS},
moments AS (SELECT tenant_id, received_at, min(request_id) AS request_id FROM lookups GROUP BY ALL),
claimed AS (
    SELECT request_id, b.*
    FROM businesses b ASOF JOIN moments m ON b.tenant_id = m.tenant_id AND loaded_at <= received_at
),
{batches_sql("claimed b", "record_id", "request_id, tenant_id")}
SELECT request_id, batch_no, tenant_id, n_rows, payload FROM batches"""


def coalesced_export(
    spark: SparkSession, folder: str, gap_seconds: int = 60
) -> DataFrame:
    """Group each tenant's lookups into bursts and count the rows saved by one export per burst."""
    data = Dataset(spark, folder)
    return coalesce_bursts(stored_lookups(data), data.table(), gap_seconds)


COALESCED_EXPORT_SQL = f"""
WITH {LOOKUPS}, {SIZES},
pauses AS (
    SELECT *, received_at - lag(received_at) OVER arrival > INTERVAL 60 SECONDS AS opens
    FROM lookups WINDOW arrival AS (PARTITION BY tenant_id ORDER BY received_at, request_id)
),
bursts AS (
    SELECT *, count(*) FILTER (opens) OVER arrival AS burst
    FROM pauses WINDOW arrival AS (PARTITION BY tenant_id ORDER BY received_at, request_id)
)
SELECT first(request_id ORDER BY received_at, request_id) AS first_request_id, tenant_id,
    min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_requests,
    coalesce(max(sizes.n_rows), 0) AS n_rows,
    coalesce(max(sizes.n_rows), 0) * (n_requests - 1) AS rows_saved
FROM bursts LEFT JOIN sizes USING (tenant_id) GROUP BY tenant_id, burst"""


def redrive_failed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the delivery log's undelivered payloads from the lake table for a redrive."""
    data = Dataset(spark, folder)
    output = scratch_folder(spark, "redrive")
    return prepare_resend(
        data.delivery_log(), data.payload_rows(), data.table(), output
    )


REDRIVE_FAILED_PAYLOADS_SQL = f"""
WITH failed AS (
    SELECT payload_id, arg_max(tenant_id, attempt) AS tenant_id FROM delivery_log
    GROUP BY payload_id HAVING count(*) FILTER (status BETWEEN 200 AND 299) = 0
),
records AS (SELECT DISTINCT tenant_id, record_id, {ROW_JSON} AS json FROM businesses b)
SELECT payload_id, tenant_id, count(json)::INTEGER AS n_rows,
    (count(row_no) - count(json))::INTEGER AS n_dropped, {json_array("json", "row_no")} AS payload
FROM failed
LEFT JOIN (SELECT DISTINCT * FROM payload_rows) USING (payload_id)
LEFT JOIN records USING (tenant_id, record_id)
GROUP BY payload_id, tenant_id"""


def redrive_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and post payloads that earlier runs failed to deliver, and return the receipts."""
    destination = scripted_destination(Dataset(spark, folder), archive=False)
    rebuilt_payloads = redrive_failed_payloads(spark, folder)
    delivery = push_stored(rebuilt_payloads, destination, scratch_folder(spark, "push"))
    return log_errors_and_get_receipts(delivery).select(
        "payload_id", "tenant_id", "n_rows", "attempts", "last_status", "delivered"
    )


REDRIVE_DELIVERY_SQL = f"""
WITH {posting_outcomes_sql(3)}
SELECT payload_id, tenant_id, n_rows, attempts, last_status, delivered
FROM ({REDRIVE_FAILED_PAYLOADS_SQL}) JOIN outcomes USING (tenant_id) WHERE payload IS NOT NULL"""
