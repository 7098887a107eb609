"""Reusable option groups for CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from datetime import datetime

from lakeferry.operators.batching import BATCH_SIZE
from lakeferry.operators.timed_batching import FLUSH_INTERVAL_MS
from lakeferry.plans.resume import MAX_RUNS
from lakeferry.queries.catalog import all_queries
from lakeferry.sinks.endpoints import HttpEndpoint
from lakeferry.sinks.transport import RetryPolicy
from lakeferry.sources.lake import LakeTable
from lakeferry.streaming.service import ServiceStorage


def output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the folder of the job's own tables"
    )


def table(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("lake table")
    group.add_argument(
        "--table", required=True, help="database.table, as requests spell it"
    )
    group.add_argument("--catalog", help="the Spark catalog that knows the table")
    group.add_argument(
        "--table-path", help="read the table's files here, and ask no catalog"
    )
    group.add_argument(
        "--table-format", default="parquet", help="the format of those files"
    )
    group.add_argument(
        "--table-option", **_key_value_kwargs(), help="for Spark's reader; repeatable"
    )
    group.add_argument(
        "--tenant-column", default=LakeTable.tenant, help="a row's owner"
    )
    group.add_argument(
        "--order-column", default=LakeTable.record_id, help="a row's identity"
    )
    group.add_argument(
        "--updated-column", default=LakeTable.updated_at, help="time of change"
    )
    group.add_argument(
        "--loaded-column", default=LakeTable.loaded_at, help="time of arrival"
    )


def requests(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="where the requests are landed"
    )
    _add_requests_format(parser)


def request_stream(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--requests", help="where the requests are landed")
    source.add_argument(
        "--kafka",
        **_key_value_kwargs(),
        help="an option of Spark's Kafka source; repeatable",
    )
    _add_requests_format(parser)
    parser.add_argument(
        "--portion", type=int, help="the most files or messages per micro-batch"
    )


def activations(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--activations", required=True, help="Parquet table of activations"
    )


def log(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help="Parquet table of logged post attempts"
    )


def contents(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--contents", required=True, help="Parquet table of payloads' records"
    )


def payloads(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--payloads", required=True, help="Parquet table of payloads or receipts"
    )


def endpoint(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("endpoint")
    target = group.add_mutually_exclusive_group(required=True)
    target.add_argument("--endpoint", help="the URL to post to")
    target.add_argument(
        "--replies", help="dry run: a Parquet table of scripted replies"
    )
    group.add_argument(
        "--header", **_key_value_kwargs(), help="sent with every post; repeatable"
    )
    group.add_argument(
        "--connections", type=int, default=HttpEndpoint.connections, help="per task"
    )
    group.add_argument(
        "--connect-timeout", type=float, default=HttpEndpoint.connect_timeout
    )
    group.add_argument("--read-timeout", type=float, default=HttpEndpoint.read_timeout)


def batch_size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per payload"
    )


def attempts(parser: ArgumentParser) -> None:
    parser.add_argument("--max-attempts", type=int, default=RetryPolicy.max_attempts)


def destination(parser: ArgumentParser) -> None:
    endpoint(parser)
    batch_size(parser)
    attempts(parser)
    parser.add_argument("--base-wait-ms", type=int, default=RetryPolicy.base_wait_ms)
    parser.add_argument(
        "--max-wait-ms", type=int, help="give up rather than wait longer"
    )
    parser.add_argument(
        "--fail-fast", action="store_true", help="don't retry after a 400 or such"
    )
    parser.add_argument(
        "--no-archive", action="store_true", help="keep only undelivered payloads"
    )


def runs(parser: ArgumentParser) -> None:
    parser.add_argument("--max-runs", type=int, default=MAX_RUNS)


def clock(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the current time, in UTC"
    )


def days(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days", type=int, default=7, help="how far back a change counts"
    )


def trust(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trusted", action="store_true", help="also execute the senders' own SQL"
    )


def service(parser: ArgumentParser) -> None:
    output(parser)
    group = parser.add_argument_group("service")
    group.add_argument(
        "--progress", help="the place for saved progress, if not under --output"
    )
    group.add_argument("--trigger-ms", type=int, default=ServiceStorage.trigger_ms)
    group.add_argument(
        "--catch-up", action="store_true", help="stop when no input is left"
    )


def refresh(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--refresh", action="store_true", help="a new snapshot per micro-batch"
    )


def flush(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--flush-ms", type=int, default=FLUSH_INTERVAL_MS, help="a row's wait"
    )


def entity(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--entity-column", required=True, help="what the rows are versions of"
    )


def ready_made(parser: ArgumentParser) -> None:
    queries = all_queries()
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {query.summary}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    parser.add_argument("folder", help="holds the tables, each as <name>.parquet")
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )


def _add_requests_format(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests-format", default="parquet", help="parquet, json, ..."
    )


def _key_value_kwargs() -> dict:
    return {"type": _parse_key_value, "action": "append", "metavar": "NAME=VALUE"}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, sep, value = text.partition("=")
    if not name or not sep:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value
