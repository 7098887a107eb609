"""Queries that decode, validate and profile requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.operators import audits, intake
from lakeferry.plans.scheduled import quarantine_requests
from lakeferry.queries.shared_sql import CLASSIFIED, DECODED, LOOKUPS, VALIDATED
from lakeferry.sources.dataset import Dataset
from lakeferry.storage import scratch_folder


def request_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's query text, or the reason it could not be extracted from the body."""
    decoded = intake.decode(Dataset(spark, folder).requests())
    return decoded.select("request_id", "query_text", "problem")


REQUEST_DECODE_SQL = (
    f"WITH {DECODED} SELECT request_id, query_text, problem FROM decoded"
)


def request_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's tenant ID, or null if the request is not a well-formed lookup."""
    data = Dataset(spark, folder)
    return intake.extract_tenant_ids(data.requests(), data.forms()).select(
        "request_id", "tenant_id"
    )


REQUEST_TENANT_SQL = f"WITH {LOOKUPS} SELECT request_id, tenant_id FROM named"


def request_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request as a tenant lookup, a recent-changes request or unsupported."""
    data = Dataset(spark, folder)
    return intake.classify(data.requests(), data.forms()).select(
        "request_id", "request_type"
    )


REQUEST_CLASSIFY_SQL = (
    f"WITH {CLASSIFIED} SELECT request_id, request_type FROM classified"
)


def request_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that query mode supports, with clauses parsed into typed columns."""
    data = Dataset(spark, folder)
    valid = intake.validate(data.requests(), data.table()).where(
        col("kind").isNotNull()
    )
    return valid.select("request_id", *intake.CLAUSES)


REQUEST_CLAUSES_SQL = f"""
WITH {VALIDATED}
SELECT request_id, kind, tenant_id, days, select_items, sort_keys, row_limit
FROM validated WHERE kind IS NOT NULL"""


def request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dead-letter table of requests rejected by export or query mode, with reasons."""
    data = Dataset(spark, folder)
    return quarantine_requests(
        data.requests(), data.table(), scratch_folder(spark, "rejects")
    )


REQUEST_REJECTS_SQL = f"""
WITH {VALIDATED}
SELECT request_id, body,
    coalesce(problem, CASE WHEN request_type <> 'tenant_lookup' THEN 'unsupported' END)
        AS export_reason,
    query_reason
FROM validated WHERE coalesce(export_reason, query_reason) IS NOT NULL"""


def request_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize load by query shape to show which columns and sort orders the table must serve."""
    data = Dataset(spark, folder)
    return audits.request_shapes(intake.validate(data.requests(), data.table()))


REQUEST_SHAPES_SQL = f"""
WITH {VALIDATED}
SELECT request_type, array_to_string(select_items, ',') AS select_list,
    coalesce(array_to_string(sort_keys, ','), '') AS order_list,
    count(*) AS n_requests, count(DISTINCT tenant_id) AS n_tenants, max(row_limit) AS max_limit
FROM validated WHERE kind IS NOT NULL GROUP BY ALL"""
