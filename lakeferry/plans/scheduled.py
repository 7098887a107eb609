"""Scheduled jobs that need no lookups.

Jobs that post fail if `output` already contains receipts. Jobs that only write a table overwrite
it, so reruns create no duplicates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeferry.functions.arithmetic import time_literal
from lakeferry.functions.columns import Order
from lakeferry.operators import intake
from lakeferry.operators.activation import active_tenants, filter_active_tenants
from lakeferry.operators.batching import BATCH_SIZE, tenant_payloads
from lakeferry.operators.filters import filter_recently_changed
from lakeferry.operators.redrive import rebuild_failed_payloads
from lakeferry.sinks.endpoints import Endpoint
from lakeferry.sinks.posting import Delivery, Destination, post_rows
from lakeferry.sinks.transport import RECEIPT_TYPE
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize, materialize_if_needed, write_table


def push_table(
    table: LakeTable, destination: Destination, output: str, order: Order = ()
) -> Delivery:
    """Post every tenant's rows in batches, and write `receipts` under `output`."""
    payloads = tenant_payloads(table, destination.batch_size, order)
    return destination.deliver(payloads, f"{output}/receipts")


def push_rows(table: LakeTable, endpoint: Endpoint, output: str) -> DataFrame:
    """Post each row individually, once, and write the responses to `posts` under `output`."""
    return write_table(post_rows(table, endpoint).drop("payload"), f"{output}/posts")


def push_recent_changes(
    table: LakeTable,
    activations: DataFrame,
    destination: Destination,
    output: str,
    days: int = 7,
    now: datetime | None = None,
) -> Delivery:
    """Post changes from the last `days` days, oldest first, to every tenant active as of `now`.

    Writes `receipts` under `output`.
    """
    now = now or datetime.now(timezone.utc)
    is_activated = col("activated_at") <= time_literal(
        now, activations.schema["activated_at"].dataType
    )
    recent = table.with_rows(filter_recently_changed(table, days, now))
    changes = materialize_if_needed(
        filter_active_tenants(recent, active_tenants(activations.where(is_activated))),
        "changes",
    )
    return push_table(table.with_rows(changes), destination, output, [table.updated_at])


def push_stored(payloads: DataFrame, destination: Destination, output: str) -> Delivery:
    """Post a table of payloads, such as a dump or a resend, and write `receipts` under `output`.

    Given a table of earlier receipts, posts only the undelivered payloads, reusing their keys.
    """
    if "delivered" in payloads.columns:
        payloads = (
            Delivery(payloads)
            .undelivered()
            .drop(*(field.name for field in RECEIPT_TYPE))
        )
    return destination.deliver(
        payloads.where(col("payload").isNotNull()), f"{output}/receipts"
    )


def dump_payloads(
    table: LakeTable, output: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write the whole table as single-tenant JSON arrays to `payloads` under `output`."""
    return write_table(
        tenant_payloads(table, batch_size), f"{output}/payloads", replace=True
    )


def quarantine_requests(
    requests: DataFrame, table: LakeTable, output: str
) -> DataFrame:
    """Write the requests that either mode rejects to `dead_letters` under `output`."""
    return write_table(
        intake.dead_letters(requests, table), f"{output}/dead_letters", replace=True
    )


def prepare_resend(
    log: DataFrame, contents: DataFrame, table: LakeTable, output: str
) -> DataFrame:
    """Rebuild the payloads that were never accepted, and write them to `resend` under `output`.

    Returns every failed payload, including those with no rows left to send.
    """
    rebuilt = materialize(rebuild_failed_payloads(log, contents, table), "rebuilt")
    write_table(
        rebuilt.where(col("payload").isNotNull()), f"{output}/resend", replace=True
    )
    return rebuilt
