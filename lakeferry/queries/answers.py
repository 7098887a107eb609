"""Query mode: run each request with its own select list, filter, sort order and limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import intake
from lakeferry.operators.answers import QueryMode
from lakeferry.plans.answers import run_answer_export, run_answers, store_requests
from lakeferry.plans.trusted import run_trusted_answers
from lakeferry.queries.dry_run import (
    NOW,
    log_errors_and_get_receipts,
    scripted_destination,
)
from lakeferry.queries.shared_sql import ANSWER_ROWS, batches_sql, posting_outcomes_sql
from lakeferry.sources.dataset import Dataset
from lakeferry.storage import scratch_folder

_LIMITED_LOOKUP = "kind = 'row' AND days IS NULL AND row_limit IS NOT NULL"


def _query_mode(spark: SparkSession, folder: str, condition: str) -> QueryMode:
    """Build a `QueryMode` for the validated requests that match `condition`."""
    data = Dataset(spark, folder)
    table = data.table()
    requests = intake.validate(data.requests(), table).where(condition)
    return QueryMode(
        store_requests(requests, scratch_folder(spark, "answers")), table, NOW
    )


def tenant_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows with the lowest record IDs for lookups with a LIMIT but no ORDER BY."""
    query_mode = _query_mode(
        spark, folder, f"{_LIMITED_LOOKUP} AND size(sort_keys) = 0"
    )
    return query_mode.rows("tenant_id", "record_id")


TENANT_LIMIT_SQL = f"""
WITH {ANSWER_ROWS}
SELECT request_id, row_no, tenant_id, record_id FROM selected
WHERE request_type = 'tenant_lookup' AND row_limit IS NOT NULL AND sort_keys = []"""


def request_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-k rows for each lookup with ORDER BY and LIMIT, using its own sort keys."""
    query_mode = _query_mode(
        spark, folder, f"{_LIMITED_LOOKUP} AND size(sort_keys) > 0"
    )
    return query_mode.rows("tenant_id", "record_id")


REQUEST_TOP_K_SQL = f"""
WITH {ANSWER_ROWS}
SELECT request_id, row_no, tenant_id, record_id FROM selected
WHERE request_type = 'tenant_lookup' AND row_limit IS NOT NULL AND sort_keys <> []"""


def recent_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows for each recent-changes request, using its interval, tenant, order and limit."""
    query_mode = _query_mode(spark, folder, "kind = 'row' AND days IS NOT NULL")
    return query_mode.rows("record_id", "tenant_id", "updated_at")


RECENT_REQUEST_ROWS_SQL = f"""
WITH {ANSWER_ROWS}
SELECT request_id, row_no, record_id, tenant_id, updated_at FROM selected
WHERE request_type = 'recent_changes'"""


def tenant_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct values of one column within a tenant for each DISTINCT request."""
    return _query_mode(spark, folder, "kind = 'distinct'").distinct_values()


TENANT_DISTINCT_SQL = f"""
WITH {ANSWER_ROWS} SELECT request_id, row_no, column_name, value_text FROM distinct_values"""


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of all row, aggregate and distinct requests as JSON objects."""
    data = Dataset(spark, folder)
    return run_answers(
        data.requests(), data.table(), scratch_folder(spark, "answers"), NOW
    ).rows


ANSWER_REQUESTS_SQL = f"WITH {ANSWER_ROWS} SELECT * FROM answers"


def answer_expression_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Extend `answer_requests` with expressions, subqueries and other SQL for trusted senders.

    Every request has an `outcome` and either an `answer_id` or a `reason`. Each result set appears
    once, under the request identified by its `answer_id`. Every other request has a single row
    with a null `row_no`.
    """
    data = Dataset(spark, folder)
    output = scratch_folder(spark, "answers")
    return run_trusted_answers(
        data.requests(), data.table(), output, NOW
    ).as_one_table()


def answer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Post row request results in single-tenant batches and return each batch's delivery status."""
    data = Dataset(spark, folder)
    output = scratch_folder(spark, "answer-export")
    destination = scripted_destination(data)
    delivery = run_answer_export(
        data.requests(), data.table(), destination, output, NOW
    )
    return log_errors_and_get_receipts(delivery).select(
        "request_id", "tenant_id", "batch_no", "n_rows", "payload", "delivered"
    )


ANSWER_EXPORT_SQL = f"""
WITH {ANSWER_ROWS}, {batches_sql("row_answers", "row_no", "request_id, tenant_id", "row_json")},
{posting_outcomes_sql(3)}
SELECT batches.*, delivered FROM batches JOIN outcomes USING (tenant_id)"""
