"""Streaming commands. Each runs until stopped or, with `--catch-up`, until no input remains."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from lakeferry.cli import options
from lakeferry.cli.settings import Settings
from lakeferry.sinks.posting import Delivery
from lakeferry.sinks.transport import RetryPolicy
from lakeferry.sources.dataset import ACTIVATION_SCHEMA, DELIVERY_LOG_SCHEMA
from lakeferry.streaming import (
    activation,
    buffering,
    index,
    ingest,
    monitoring,
    serving,
    upserts,
)
from lakeferry.streaming.service import ServiceStorage


def serve_export(given: Settings) -> Delivery | None:
    """Run the export command on a stream of requests."""
    requests = given.request_stream()
    table = given.table_snapshots()
    storage = given.service()
    serving.serve_exports(
        requests, table, given.destination(), storage
    ).awaitTermination()
    return _load_delivery(storage)


def serve_answers(given: Settings) -> None:
    """Run the answer command on a stream of requests."""
    requests = given.request_stream()
    table = given.table_snapshots()
    serve = (
        serving.serve_trusted_answers
        if given.options.trusted
        else serving.serve_answers
    )
    serve(requests, table, given.service(), given.options.now).awaitTermination()


def serve_feed(given: Settings) -> None:
    """Subscribe a tenant on lookup, then post its subsequent rows individually."""
    table = given.table_stream()
    requests = given.request_stream()
    storage = given.service()
    activation.serve_tenant_feed(
        table, requests, given.endpoint(), storage
    ).awaitTermination()


def serve_lookups(given: Settings) -> None:
    """Answer each streamed lookup with the tenant's rows ingested so far."""
    table = given.table_stream()
    requests = given.request_stream()
    index.serve_lookups(table, requests, given.service()).awaitTermination()


def serve_batches(given: Settings) -> None:
    """Buffer new rows per tenant and write a JSON array when the buffer fills or times out."""
    serve = partial(
        buffering.serve_batches, given.table_stream(), size=given.options.batch_size
    )
    _run_buffered(serve, given)


def serve_push(given: Settings) -> Delivery | None:
    """Like serve-batches, but also post each array, with retries."""
    _run_buffered(
        partial(buffering.serve_pushes, given.table_stream(), given.destination()),
        given,
    )
    return _load_delivery(given.service())


def follow_table(given: Settings) -> None:
    """Ingest new rows that have a tenant id."""
    ingest.serve_owned_rows(given.table_stream(), given.service()).awaitTermination()


def follow_active(given: Settings) -> None:
    """Ingest new rows for tenants that have already been activated."""
    events = given.follow(given.options.activations, ACTIVATION_SCHEMA)
    activation.serve_active_rows(
        given.table_stream(), events, given.service()
    ).awaitTermination()


def follow_queue(given: Settings) -> None:
    """Ingest all raw requests without validation."""
    ingest.serve_raw_requests(
        given.request_stream(), given.service()
    ).awaitTermination()


def follow_messages(given: Settings) -> None:
    """Ingest and deduplicate messages, keeping the first delivery of each."""
    ingest.serve_first_deliveries(
        given.request_stream(), given.service()
    ).awaitTermination()


def keep_index(given: Settings) -> None:
    """Maintain an index for fast row lookups by tenant."""
    index.serve_tenant_index(given.table_stream(), given.service()).awaitTermination()


def keep_current(given: Settings) -> None:
    """Upsert the latest version of each entity into a table."""
    table = given.table_stream()
    entity_column = given.options.entity_column
    upserts.serve_current_rows(table, entity_column, given.service()).awaitTermination()


def keep_tenants(given: Settings) -> None:
    """Maintain the table of active tenants."""
    events = given.follow(given.options.activations, ACTIVATION_SCHEMA)
    activation.serve_active_tenants(events, given.service()).awaitTermination()


def keep_receipts(given: Settings) -> None:
    """Upsert one receipt per payload from the delivery log."""
    delivery_log = given.follow(given.options.log, DELIVERY_LOG_SCHEMA)
    retry_policy = RetryPolicy(given.options.max_attempts)
    upserts.serve_logged_receipts(
        delivery_log, given.service(), retry_policy
    ).awaitTermination()


def watch_requests(given: Settings) -> None:
    """Maintain hourly counts of answered, unmatched and rejected requests."""
    requests = given.request_stream()
    table = given.table()
    monitoring.serve_hourly_outcomes(
        requests, table, given.service()
    ).awaitTermination()


def watch_endpoint(given: Settings) -> None:
    """Maintain endpoint response metrics over sliding one-hour windows."""
    delivery_log = given.follow(given.options.log, DELIVERY_LOG_SCHEMA)
    monitoring.serve_endpoint_health(delivery_log, given.service()).awaitTermination()


def _run_buffered(serve: Callable[..., StreamingQuery], given: Settings) -> None:
    start_query = partial(serve, flush_interval_ms=given.options.flush_ms)
    start_query(given.service()).awaitTermination()
    buffering.drain(start_query, given.service(), given.options.flush_ms)


def _load_delivery(storage: ServiceStorage) -> Delivery | None:
    return (
        serving.read_delivery(storage)
        if storage.appended(serving.RECEIPTS).batch_ids()
        else None
    )


_TABLE_OPTIONS = (options.service, options.table)
_QUEUE_OPTIONS = (options.service, options.request_stream)
_QUEUE_AND_TABLE_OPTIONS = (*_QUEUE_OPTIONS, options.table)

COMMANDS = {
    serve_export: (*_QUEUE_AND_TABLE_OPTIONS, options.refresh, options.destination),
    serve_answers: (
        *_QUEUE_AND_TABLE_OPTIONS,
        options.refresh,
        options.clock,
        options.trust,
    ),
    serve_feed: (*_QUEUE_AND_TABLE_OPTIONS, options.endpoint),
    serve_lookups: _QUEUE_AND_TABLE_OPTIONS,
    serve_batches: (*_TABLE_OPTIONS, options.batch_size, options.flush),
    serve_push: (*_TABLE_OPTIONS, options.destination, options.flush),
    follow_table: _TABLE_OPTIONS,
    follow_active: (*_TABLE_OPTIONS, options.activations),
    follow_queue: _QUEUE_OPTIONS,
    follow_messages: _QUEUE_OPTIONS,
    keep_index: _TABLE_OPTIONS,
    keep_current: (*_TABLE_OPTIONS, options.entity),
    keep_tenants: (options.service, options.activations),
    keep_receipts: (options.service, options.log, options.attempts),
    watch_requests: _QUEUE_AND_TABLE_OPTIONS,
    watch_endpoint: (options.service, options.log),
}
