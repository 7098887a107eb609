"""Batch job commands. Commands that post batched payloads return a `Delivery`."""

from __future__ import annotations

from lakeferry.cli import options
from lakeferry.cli.settings import Settings
from lakeferry.plans import scheduled
from lakeferry.plans.answers import run_answer_export, run_answers
from lakeferry.plans.export import run_delta_export, run_export
from lakeferry.plans.resume import ResumableExport
from lakeferry.plans.trusted import run_trusted_answers
from lakeferry.queries.catalog import all_queries
from lakeferry.sinks.posting import Delivery
from lakeferry.sources.dataset import (
    ACTIVATION_SCHEMA,
    DELIVERY_LOG_SCHEMA,
    PAYLOAD_ROW_SCHEMA,
)
from lakeferry.storage import write_table


def export(given: Settings) -> Delivery:
    """Post all rows for each requested tenant in JSON batches."""
    return run_export(
        given.requests(), given.table(), given.destination(), given.options.output
    )


def export_delta(given: Settings) -> Delivery:
    """Incrementally export the rows loaded since each tenant's previous lookup."""
    output = given.options.output
    return run_delta_export(
        given.requests(), given.table(), given.destination(), output
    )


def resume(given: Settings) -> Delivery:
    """Run a resumable export: persist the payloads, then post those still undelivered."""
    job = ResumableExport(given.spark, given.destination(), given.options.output)
    if not job.is_prepared():
        job.prepare(given.requests(), given.table())
    return job.deliver(given.options.max_runs)


def answer(given: Settings) -> None:
    """Run each request with its projection, ordering and limit, and write results to a table."""
    args = given.requests(), given.table(), given.options.output, given.options.now
    if given.options.trusted:
        run_trusted_answers(*args)
    else:
        write_table(run_answers(*args).rows, f"{given.options.output}/answers")


def answer_export(given: Settings) -> Delivery:
    """Post only the rows and columns selected by each request."""
    output = given.options.output
    now = given.options.now
    return run_answer_export(
        given.requests(), given.table(), given.destination(), output, now
    )


def push_recent(given: Settings) -> Delivery:
    """Post each active tenant's changes within the lookback window."""
    opts = given.options
    activations = given.read(opts.activations, ACTIVATION_SCHEMA)
    return scheduled.push_recent_changes(
        given.table(),
        activations,
        given.destination(),
        opts.output,
        opts.days,
        opts.now,
    )


def push_table(given: Settings) -> Delivery:
    """Post the whole table in single-tenant batches."""
    return scheduled.push_table(
        given.table(), given.destination(), given.options.output
    )


def push_rows(given: Settings) -> None:
    """Post each row of the table individually, without retries."""
    scheduled.push_rows(given.table(), given.endpoint(), given.options.output)


def push_stored(given: Settings) -> Delivery:
    """Post stored payloads from a dump, a redrive, or the receipts of failed deliveries."""
    payloads = given.spark.read.parquet(given.options.payloads)
    return scheduled.push_stored(payloads, given.destination(), given.options.output)


def dump(given: Settings) -> None:
    """Write the whole table as single-tenant JSON arrays without posting them."""
    scheduled.dump_payloads(
        given.table(), given.options.output, given.options.batch_size
    )


def quarantine(given: Settings) -> None:
    """Write the requests rejected in export or query mode, with their rejection reasons."""
    scheduled.quarantine_requests(given.requests(), given.table(), given.options.output)


def redrive(given: Settings) -> None:
    """Rebuild the logged payloads that were never accepted."""
    delivery_log = given.read(given.options.log, DELIVERY_LOG_SCHEMA)
    payload_rows = given.read(given.options.contents, PAYLOAD_ROW_SCHEMA)
    scheduled.prepare_resend(
        delivery_log, payload_rows, given.table(), given.options.output
    )


def query(given: Settings) -> None:
    """Dry-run a predefined query against a directory of the service's tables."""
    result = all_queries()[given.options.name].run(given.spark, given.options.folder)
    if given.options.output:
        write_table(result, given.options.output)
    else:
        result.show(truncate=60)


_TABLE_OPTIONS = (options.table, options.output)
_REQUEST_OPTIONS = (*_TABLE_OPTIONS, options.requests)

COMMANDS = {
    export: (*_REQUEST_OPTIONS, options.destination),
    export_delta: (*_REQUEST_OPTIONS, options.destination),
    resume: (*_REQUEST_OPTIONS, options.destination, options.runs),
    answer: (*_REQUEST_OPTIONS, options.clock, options.trust),
    answer_export: (*_REQUEST_OPTIONS, options.destination, options.clock),
    push_recent: (
        *_TABLE_OPTIONS,
        options.activations,
        options.destination,
        options.days,
        options.clock,
    ),
    push_table: (*_TABLE_OPTIONS, options.destination),
    push_rows: (*_TABLE_OPTIONS, options.endpoint),
    push_stored: (options.payloads, options.output, options.destination),
    dump: (*_TABLE_OPTIONS, options.batch_size),
    quarantine: _REQUEST_OPTIONS,
    redrive: (*_TABLE_OPTIONS, options.log, options.contents),
    query: (options.ready_made,),
}
