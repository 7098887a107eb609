"""Streaming queries that replay stored tables, restarting each service between periods."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    count,
    explode,
    from_json,
    inline,
    lit,
    regexp_extract_all,
)

from lakeferry.queries.dry_run import (
    NOW,
    log_errors_and_get_receipts,
    scripted_destination,
)
from lakeferry.queries.shared_sql import (
    ANSWER_ROWS,
    LOOKUPS,
    SIZES,
    STRINGIFIED_JSON,
    posting_outcomes_sql,
)
from lakeferry.sinks.endpoints import ScriptedEndpoint
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import LakeTable
from lakeferry.sources.queue import FILES_PER_TRIGGER
from lakeferry.streaming import (
    activation,
    buffering,
    index,
    ingest,
    monitoring,
    serving,
    upserts,
)
from lakeferry.streaming.replay import Replay


def _build_table_replay(data: Dataset) -> tuple[Replay, LakeTable]:
    table = data.table()
    replay = Replay(table.rows, table.loaded_at)
    return replay, replay.table(table)


def _build_request_replay(
    data: Dataset, portion: int = FILES_PER_TRIGGER
) -> tuple[Replay, DataFrame]:
    replay = Replay(data.requests(), "received_at", portion=portion)
    return replay, replay.requests(data.requests())


def _build_log_replay(data: Dataset) -> tuple[Replay, DataFrame]:
    replay = Replay(data.delivery_log(), "posted_at")
    return replay, replay.stream(data.delivery_log(), "posted_at")


def incremental_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally read the lake table and return rows with a non-null tenant."""
    replay, table = _build_table_replay(Dataset(spark, folder))
    workdir = replay.run(lambda workdir: ingest.serve_owned_rows(table, workdir))
    return spark.read.parquet(workdir.folder(ingest.OWNED_ROWS).path)


INCREMENTAL_SCAN_SQL = "SELECT * FROM businesses WHERE tenant_id IS NOT NULL"


def request_stream(
    spark: SparkSession, folder: str, files_per_portion: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Ingest the queue in bounded micro-batches and return the raw request table."""
    replay, requests = _build_request_replay(Dataset(spark, folder), files_per_portion)
    workdir = replay.run(lambda workdir: ingest.serve_raw_requests(requests, workdir))
    return spark.read.parquet(workdir.folder(ingest.RAW_REQUESTS).path)


REQUEST_STREAM_SQL = "SELECT * FROM export_requests"


def stream_request_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate requests by message ID, keeping the first delivery of each message."""
    replay, requests = _build_request_replay(Dataset(spark, folder))
    workdir = replay.run(
        lambda workdir: ingest.serve_first_deliveries(requests, workdir)
    )
    return workdir.appended(ingest.FIRST_DELIVERIES).read()


STREAM_REQUEST_DEDUP_SQL = """
SELECT message_id, request_id, received_at, body FROM export_requests
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, request_id) = 1"""


def stream_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamed row with its batch, flushing tenant buffers on size or timeout."""
    replay, table = _build_table_replay(Dataset(spark, folder))
    start_query = partial(buffering.serve_batches, table)
    workdir = replay.run(start_query)
    buffering.drain(start_query, workdir)
    records = from_json("payload", "array<struct<record_id: long, tenant_id: string>>")
    return buffering.emitted_batches(workdir).select(
        inline(records), "batch_id", "n_rows"
    )


def stream_active_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed rows that arrived once the control stream had activated their tenant."""
    data = Dataset(spark, folder)
    replay, table = _build_table_replay(data)
    activations = replay.stream(data.activations(), "activated_at")
    workdir = replay.run(
        lambda workdir: activation.serve_active_rows(table, activations, workdir)
    )
    return workdir.appended(activation.ACTIVE_ROWS).read()


STREAM_ACTIVE_FILTER_SQL = """
SELECT * FROM businesses b
SEMI JOIN tenant_activations a ON a.tenant_id = b.tenant_id AND activated_at <= loaded_at"""


def active_tenant_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return one post per row that arrived after a lookup subscribed its tenant to the feed."""
    data = Dataset(spark, folder)
    replay, requests = _build_request_replay(data)
    table = replay.table(data.table())
    endpoint = ScriptedEndpoint(data.replies())
    workdir = replay.run(
        lambda workdir: activation.serve_tenant_feed(table, requests, endpoint, workdir)
    )
    posts = workdir.appended(activation.POSTS).read()
    return posts.select("record_id", "tenant_id", "http_status", "payload")


ACTIVE_TENANT_FEED_SQL = f"""
WITH {LOOKUPS}
SELECT record_id, b.tenant_id, if(r.attempt IS NULL, 200, r.status) AS http_status,
    {STRINGIFIED_JSON} AS payload
FROM businesses b
SEMI JOIN lookups l ON l.tenant_id = b.tenant_id AND received_at <= loaded_at
LEFT JOIN endpoint_replies r ON r.tenant_id = b.tenant_id AND r.attempt = 1"""


def stream_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each streamed lookup to its tenant's rows as of the time it was received."""
    data = Dataset(spark, folder)
    replay, requests = _build_request_replay(data)
    table = replay.table(data.table())
    workdir = replay.run(lambda workdir: index.serve_lookups(table, requests, workdir))
    answers = workdir.appended(index.LOOKUP_ANSWERS).read()
    return answers.select("request_id", "tenant_id", "record_id", "loaded_at")


STREAM_LOOKUP_JOIN_SQL = f"""
WITH {LOOKUPS}
SELECT request_id, tenant_id, record_id, loaded_at FROM lookups JOIN businesses USING (tenant_id)
WHERE loaded_at <= received_at"""


def tenant_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the export service and return each record's send count and delivery status."""
    data = Dataset(spark, folder)
    replay, requests = _build_request_replay(data)
    table = data.table()
    destination = scripted_destination(data)
    workdir = replay.run(
        lambda workdir: serving.serve_exports(requests, table, destination, workdir)
    )
    # Quotes inside JSON values are escaped, so the pattern can only match an object key.
    record_ids = regexp_extract_all("payload", lit(r'"record_id":(-?\d+)')).cast(
        "array<long>"
    )
    return (
        log_errors_and_get_receipts(serving.read_delivery(workdir))
        .select("tenant_id", "delivered", explode(record_ids).alias("record_id"))
        .groupBy("tenant_id", "record_id")
        .agg(count(lit(1)).alias("n_sent"), bool_and("delivered").alias("delivered"))
    )


TENANT_EXPORT_STREAM_SQL = f"""
WITH {LOOKUPS}, {posting_outcomes_sql(3)}
SELECT tenant_id, record_id, count(*) AS n_sent, delivered
FROM lookups JOIN businesses USING (tenant_id) JOIN outcomes USING (tenant_id) GROUP BY ALL"""


def answer_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the query-mode service and return each request's outcome and result row count."""
    data = Dataset(spark, folder)
    replay, requests = _build_request_replay(data)
    table = data.table()
    workdir = replay.run(
        lambda workdir: serving.serve_answers(requests, table, workdir, NOW)
    )
    return workdir.appended(serving.OUTCOMES).read()


ANSWER_REQUESTS_STREAM_SQL = f"""
WITH {ANSWER_ROWS}
SELECT request_id, coalesce(query_reason, 'answered') AS outcome,
    CASE WHEN query_reason IS NULL THEN count(row_no) END AS n_rows
FROM validated LEFT JOIN answers USING (request_id) GROUP BY request_id, query_reason"""


def answer_expression_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the service for trusted senders and return each request's outcome and result size."""
    data = Dataset(spark, folder)
    replay, requests = _build_request_replay(data)
    table = data.table()
    workdir = replay.run(
        lambda workdir: serving.serve_trusted_answers(requests, table, workdir, NOW)
    )
    outcomes = serving.read_trusted_answers(workdir).outcomes
    return outcomes.select("request_id", "outcome", "n_rows", "n_bytes")


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count answered, unmatched and rejected requests and their exported rows per hour."""
    data = Dataset(spark, folder)
    replay, requests = _build_request_replay(data)
    table = data.table()
    workdir = replay.run(
        lambda workdir: monitoring.serve_hourly_outcomes(requests, table, workdir)
    )
    return monitoring.hourly_outcomes_table(workdir).read()


STREAM_REQUEST_OUTCOMES_SQL = f"""
WITH {LOOKUPS}, {SIZES}
SELECT date_trunc('hour', sent_at) AS hour_start,
    CASE WHEN tenant_id IS NULL THEN 'rejected' WHEN n_rows IS NULL THEN 'unmatched'
        ELSE 'answered'
    END AS outcome,
    count(*) AS n_requests, coalesce(sum(n_rows), 0)::BIGINT AS rows_out
FROM named LEFT JOIN sizes USING (tenant_id) GROUP BY ALL"""


def stream_endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate endpoint responses in one-hour sliding windows to show throttling and outages."""
    replay, delivery_log = _build_log_replay(Dataset(spark, folder))
    workdir = replay.run(
        lambda workdir: monitoring.serve_endpoint_health(delivery_log, workdir)
    )
    return monitoring.endpoint_health_table(workdir).read()


STREAM_ENDPOINT_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTES, posted_at) - to_minutes(earlier) AS window_start,
    count(*) AS n_posts,
    count(*) FILTER (status BETWEEN 200 AND 299) AS n_ok,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status >= 500) AS n_server_error,
    count(*) FILTER (status IS NULL) AS n_io_error,
    n_posts - n_ok - n_throttled - n_server_error - n_io_error AS n_other,
    max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT *, unnest([0, 15, 30, 45]) AS earlier FROM delivery_log)
GROUP BY window_start"""


def tenant_index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored tenant index and return each tenant's summary."""
    replay, table = _build_table_replay(Dataset(spark, folder))
    workdir = replay.run(lambda workdir: index.serve_tenant_index(table, workdir))
    return index.TenantIndex(table, workdir).summary()


TENANT_INDEX_UPSERT_SQL = """
SELECT tenant_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM businesses WHERE tenant_id IS NOT NULL GROUP BY tenant_id"""


def active_tenants_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the activation stream into the active tenants table and return the table."""
    activations_df = Dataset(spark, folder).activations()
    replay = Replay(activations_df, "activated_at")
    activation_stream = replay.stream(activations_df, "activated_at")
    workdir = replay.run(
        lambda workdir: activation.serve_active_tenants(activation_stream, workdir)
    )
    return activation.active_tenants_table(workdir).read()


ACTIVE_TENANTS_UPSERT_SQL = """
SELECT tenant_id, min(activated_at) AS active_since FROM tenant_activations
WHERE tenant_id IS NOT NULL GROUP BY tenant_id"""


def current_businesses_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed change records and return the latest version of each business."""
    replay, table = _build_table_replay(Dataset(spark, folder))
    workdir = replay.run(
        lambda workdir: upserts.serve_current_rows(table, "business_id", workdir)
    )
    return upserts.current_rows_table(table, "business_id", workdir).read()


CURRENT_BUSINESSES_UPSERT_SQL = """
SELECT * FROM businesses WHERE tenant_id IS NOT NULL AND business_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, business_id ORDER BY updated_at DESC NULLS LAST, record_id DESC
) = 1"""


def delivery_receipts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stream of logged delivery attempts into one current receipt per payload."""
    replay, delivery_log = _build_log_replay(Dataset(spark, folder))
    workdir = replay.run(
        lambda workdir: upserts.serve_logged_receipts(delivery_log, workdir)
    )
    return upserts.logged_receipts_table(workdir).read()


DELIVERY_RECEIPTS_UPSERT_SQL = """
SELECT payload_id, tenant_id, attempt AS attempts, status AS last_status,
    posted_at AS last_posted_at,
    CASE WHEN bool_or(status BETWEEN 200 AND 299) OVER (PARTITION BY payload_id) THEN 'delivered'
        WHEN attempt >= 3 THEN 'failed' ELSE 'pending'
    END AS outcome
FROM delivery_log QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY attempt DESC) = 1"""
