"""Export mode: each lookup receives all of its tenant's rows and columns in JSON batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lakeferry.operators import intake
from lakeferry.operators.export_payloads import export_payloads
from lakeferry.operators.groups import GroupPartitions
from lakeferry.operators.lookup import ANSWERED, export_outcomes, tenant_sizes
from lakeferry.operators.timeline import delta_payloads
from lakeferry.sinks.posting import Delivery, Destination
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import write_table


def run_export(
    requests: DataFrame, table: LakeTable, destination: Destination, output: str
) -> Delivery:
    """Validate the requests and post the rows of the requested tenants.

    Writes two tables under `output`: `outcomes`, with one row per request, and `receipts`, with one
    row per payload. An undelivered payload is reported in the result and does not block the others.
    """
    outcomes = write_table(request_outcomes(requests, table), f"{output}/outcomes")
    payloads = build_answered_payloads(outcomes, table, destination.batch_size)
    return destination.deliver(payloads, f"{output}/receipts")


def run_delta_export(
    requests: DataFrame, table: LakeTable, destination: Destination, output: str
) -> Delivery:
    """Post each row once, for its tenant's first lookup in `requests` at or after its load time.

    Writes `receipts` under `output`.
    """
    payloads = delta_payloads(
        intake.lookups(requests, table.forms), table, destination.batch_size
    )
    return destination.deliver(payloads, f"{output}/receipts")


def request_outcomes(
    requests: DataFrame, table: LakeTable, sizes: DataFrame | None = None
) -> DataFrame:
    """Return one outcome row per request, keeping the body only for unanswered requests."""
    outcomes = export_outcomes(
        requests, table, tenant_sizes(table) if sizes is None else sizes
    )
    body = when(col("outcome") != ANSWERED, col("body")).alias("body")
    return outcomes.select("request_id", "tenant_id", "outcome", "n_rows", body)


def build_answered_payloads(
    outcomes: DataFrame,
    table: LakeTable,
    batch_size: int,
    partitions: GroupPartitions | None = None,
) -> DataFrame:
    """Build the export payloads for the answered requests."""
    answered = outcomes.where(col("outcome") == ANSWERED)
    return export_payloads(answered, table, batch_size, partitions).drop("record_ids")
