"""Batch jobs for query mode, in which each request gets the rows and columns it selects."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from lakeferry.operators import intake
from lakeferry.operators.answers import QueryMode
from lakeferry.sinks.posting import Delivery, Destination
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import write_table

NOT_ROWS = "not_rows"


@dataclass(frozen=True)
class Answers:
    """The result of a query-mode job.

    Attributes:
        rows: `request_id`, `row_no` (1-based) and `row_json`. Writing them is up to the caller.
        rejects: `request_id`, `reason` and the raw `body` of every rejected request.
    """

    rows: DataFrame
    rejects: DataFrame


def run_answers(
    requests: DataFrame, table: LakeTable, output: str, now: datetime | None = None
) -> Answers:
    """Answer the row, aggregate and distinct requests. Request text is never executed.

    Writes `requests` under `output`, with each request's clauses or rejection reason.
    """
    stored_requests = store_requests(intake.validate(requests, table), output)
    return Answers(
        QueryMode(stored_requests, table, now).answers(),
        get_rejected_requests(stored_requests),
    )


def run_answer_export(
    requests: DataFrame,
    table: LakeTable,
    destination: Destination,
    output: str,
    now: datetime | None = None,
) -> Delivery:
    """Post the answers to row requests, batched by the tenant that owns each row.

    Writes `requests` as `run_answers` does, and `receipts`. Aggregate and distinct requests are
    recorded with the reason `not_rows`.
    """
    is_row_request = col("kind") == intake.ROW
    overrides = {
        "kind": when(is_row_request, intake.ROW),
        "query_reason": coalesce("query_reason", when(~is_row_request, NOT_ROWS)),
    }
    stored_requests = store_requests(
        intake.validate(requests, table).withColumns(overrides), output
    )
    payloads = QueryMode(stored_requests, table, now).payloads(destination.batch_size)
    return destination.deliver(payloads, f"{output}/receipts")


def store_requests(validated: DataFrame, output: str) -> DataFrame:
    """Write validated requests to `requests` under `output`. Only rejected ones keep their text."""

    def keep_if_rejected(name: str) -> Column:
        return expr(f"if(query_reason IS NULL, NULL, {name}) AS {name}")

    text_columns = map(keep_if_rejected, ("body", "query_text"))
    projected = validated.select(
        "request_id", "request_type", *intake.CLAUSES, "query_reason", *text_columns
    )
    return write_table(projected, f"{output}/requests")


def get_rejected_requests(stored_requests: DataFrame) -> DataFrame:
    rejected = stored_requests.where(col("query_reason").isNotNull())
    return rejected.select("request_id", col("query_reason").alias("reason"), "body")
