"""Filters and projections on a lake table, all of which are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from lakeferry.functions.arithmetic import time_literal
from lakeferry.functions.columns import column
from lakeferry.operators.joins import push_down_key_filter
from lakeferry.sources.lake import LakeTable, TableError


def filter_by_tenant(table: LakeTable, tenant_id: str) -> DataFrame:
    """Return the rows whose tenant, as a string, exactly matches `tenant_id`."""
    return table.rows.where(column(table.tenant) == table.tenant_key(lit(tenant_id)))


def filter_recently_changed(
    table: LakeTable, days: int, now: datetime | None = None
) -> DataFrame:
    """Return all tenants' rows updated since `days` * 24 hours before `now`, with no upper bound."""
    return table.rows.where(is_recent(table, days, now or datetime.now(timezone.utc)))


def is_recent(table: LakeTable, days: int, now: datetime) -> Column:
    cutoff = time_literal(now - timedelta(days=days), table.type_of(table.updated_at))
    return column(table.updated_at) >= cutoff


def project(table: LakeTable, select_items: Sequence[str | Column]) -> DataFrame:
    """Select `*`, columns and SQL expressions. The items must come from a trusted caller.

    Raises:
        TableError: If an item cannot be resolved against the table. Raised before any row is read.
    """
    expressions = [
        expr(item) if isinstance(item, str) else item for item in select_items
    ]
    try:
        return table.rows.select(expressions)
    except AnalysisException as error:
        raise TableError(
            f"Cannot select from {table.name}: {error.getMessage()}"
        ) from error


def prefilter_by_tenants(table: LakeTable, requests: DataFrame) -> LakeTable:
    """Prefilter the table by the `tenant_id` values in `requests`. Other tenants may remain."""
    tenant_keys = table.keyed(requests.select("tenant_id"))
    return table.with_rows(push_down_key_filter(table.rows, tenant_keys, table.tenant))
