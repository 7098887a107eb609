"""Queries that join lookup requests to their tenants' rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import lookup, timeline
from lakeferry.queries.dry_run import stored_lookups
from lakeferry.queries.shared_sql import LOOKUPS, SIZES
from lakeferry.sources.dataset import Dataset


def tenant_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each lookup to all of its tenant's rows."""
    data = Dataset(spark, folder)
    return lookup.lookup_join(
        stored_lookups(data).select("request_id", "tenant_id"), data.table()
    )


TENANT_LOOKUP_JOIN_SQL = f"""
WITH {LOOKUPS}
SELECT request_id, b.* FROM lookups l JOIN businesses b ON b.tenant_id = l.tenant_id"""


def unmatched_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-formed lookups whose tenant has no rows."""
    data = Dataset(spark, folder)
    unmatched = lookup.unmatched_lookups(stored_lookups(data), data.table())
    return unmatched.select("request_id", "tenant_id", "received_at")


UNMATCHED_REQUESTS_SQL = f"""
WITH {LOOKUPS}
SELECT request_id, tenant_id, received_at FROM lookups ANTI JOIN businesses USING (tenant_id)"""


def request_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows exported for each lookup with at least one match."""
    data = Dataset(spark, folder)
    matched = lookup.matched_lookups(stored_lookups(data), data.table())
    return matched.select("request_id", "tenant_id", "n_rows")


REQUEST_ROW_COUNTS_SQL = f"""
WITH {LOOKUPS}, {SIZES}
SELECT request_id, tenant_id, n_rows FROM lookups JOIN sizes USING (tenant_id)"""


def tenant_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the counts, sum, min, max and mean of the tenant's amounts for each lookup."""
    data = Dataset(spark, folder)
    lookups = stored_lookups(data).select("request_id", "tenant_id")
    return lookup.with_amount_summary(lookups, data.table(), "amount_cents")


TENANT_AGGREGATE_SQL = f"""
WITH {LOOKUPS}
SELECT request_id, tenant_id, count(record_id) AS n_rows, count(amount_cents) AS n_amounts,
    sum(amount_cents)::DECIMAL(38, 0) AS sum_cents, min(amount_cents) AS min_cents,
    max(amount_cents) AS max_cents, sum(amount_cents)::DOUBLE / n_amounts AS avg_cents,
    max(updated_at) AS last_updated_at
FROM lookups LEFT JOIN businesses USING (tenant_id) GROUP BY request_id, tenant_id"""


def partial_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag lookups received before their tenant was fully loaded and count the rows each missed."""
    data = Dataset(spark, folder)
    return timeline.coverage_at_arrival(stored_lookups(data), data.table())


PARTIAL_ANSWERS_SQL = f"""
WITH {LOOKUPS}
SELECT request_id, tenant_id,
    count(*) FILTER (loaded_at <= received_at) AS n_seen,
    count(*) FILTER (loaded_at > received_at) AS n_missed,
    CASE WHEN n_seen + n_missed = 0 THEN 'unmatched' WHEN n_seen = 0 THEN 'empty'
        WHEN n_missed = 0 THEN 'complete' ELSE 'partial'
    END AS coverage
FROM lookups LEFT JOIN businesses USING (tenant_id) GROUP BY request_id, tenant_id"""
