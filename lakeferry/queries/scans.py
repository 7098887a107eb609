"""Queries that scan, filter and project the lake table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import activation, filters
from lakeferry.queries.dry_run import NOW
from lakeferry.queries.shared_sql import NOW_SQL
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import open_table

LARGEST_TENANT = "7c1e5a90-3b42-4d6f-9a58-e20f4b7d1c36"

SUMMARY_ITEMS = (
    "record_id",
    "tenant_id",
    "business_name",
    "CAST(amount_cents * 0.01 AS DECIMAL(21, 2)) AS amount",
    "CAST(updated_at AS DATE) AS updated_on",
    "length(notes) AS notes_length",
)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read a full snapshot of the lake table by name, without an explicit schema."""
    view_name = f"businesses_{uuid.uuid4().hex}"
    Dataset(spark, folder).table().rows.createTempView(view_name)
    try:
        return open_table(spark, view_name).rows
    finally:
        spark.catalog.dropTempView(view_name)


TABLE_SCAN_SQL = "SELECT * FROM businesses"


def drop_null_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows with a null tenant ID, since they cannot be exported."""
    return Dataset(spark, folder).table().owned_rows()


DROP_NULL_TENANTS_SQL = "SELECT * FROM businesses WHERE tenant_id IS NOT NULL"


def tenant_filter(
    spark: SparkSession, folder: str, tenant_id: str = LARGEST_TENANT
) -> DataFrame:
    """Return all rows for the given tenant."""
    return filters.filter_by_tenant(Dataset(spark, folder).table(), tenant_id)


TENANT_FILTER_SQL = f"SELECT * FROM businesses WHERE tenant_id = '{LARGEST_TENANT}'"


def recent_changes(
    spark: SparkSession, folder: str, days: int = 7, now: datetime = NOW
) -> DataFrame:
    """Return rows updated in the last `days` days, across all tenants."""
    return filters.filter_recently_changed(Dataset(spark, folder).table(), days, now)


RECENT_CHANGES_SQL = (
    f"SELECT * FROM businesses WHERE updated_at >= {NOW_SQL} - INTERVAL 7 DAY"
)


def select_columns(
    spark: SparkSession, folder: str, items: Sequence[str] = SUMMARY_ITEMS
) -> DataFrame:
    """Select the given columns and expressions from every row."""
    return filters.project(Dataset(spark, folder).table(), items)


SELECT_COLUMNS_SQL = """
SELECT record_id, tenant_id, business_name, (amount_cents * 0.01)::DECIMAL(21, 2) AS amount,
    updated_at::DATE AS updated_on, length(notes)::INTEGER AS notes_length
FROM businesses"""


def active_tenant_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows for tenants that have been activated at least once."""
    data = Dataset(spark, folder)
    return activation.filter_active_tenants(
        data.table(), activation.active_tenants(data.activations())
    )


ACTIVE_TENANT_FILTER_SQL = """
SELECT * FROM businesses WHERE tenant_id IN (SELECT tenant_id FROM tenant_activations)"""


def active_since_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows loaded at or after their tenant's first activation, with the activation time."""
    data = Dataset(spark, folder)
    active_tenants = activation.active_tenants(data.activations())
    return activation.filter_since_activation(data.table(), active_tenants)


ACTIVE_SINCE_FILTER_SQL = """
SELECT b.*, active_since
FROM businesses b
JOIN (SELECT tenant_id, min(activated_at) AS active_since FROM tenant_activations GROUP BY ALL) a
    ON a.tenant_id = b.tenant_id AND loaded_at >= active_since"""
