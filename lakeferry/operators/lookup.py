"""Join lookups to their tenants' rows.

`lookups` is any DataFrame with a string `tenant_id` column, usually from `intake.lookups`. Operators
that need only per-tenant statistics aggregate the table first, avoiding a row-level join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from lakeferry.functions.columns import column
from lakeferry.functions.vocabulary import exact_sum
from lakeferry.operators import intake
from lakeferry.operators.filters import prefilter_by_tenants
from lakeferry.operators.joins import join_summary, prefilter_by_keys
from lakeferry.operators.lanes import fan_out_scan_join
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import run_outside_scratch_scope, materialize_if_needed

ANSWERED = "answered"
UNMATCHED = "unmatched"


def lookup_join(lookups: DataFrame, table: LakeTable) -> DataFrame:
    """Join lookups to the table by tenant, returning their non-key columns, then the table's."""
    lookups = materialize_if_needed(lookups, "lookups")
    rows = prefilter_by_tenants(table, lookups).rows
    lookup_columns = [name for name in lookups.columns if name != "tenant_id"]
    joined = fan_out_scan_join(
        rows, table.keyed(lookups), table.tenant, table.record_id
    )
    return joined.select(*map(column, lookup_columns + table.columns))


def tenant_summary(table: LakeTable, *aggregates: Column) -> DataFrame:
    """Group the table by `tenant_id` and compute the given aggregates."""
    return table.owned_rows().groupBy(table.tenant_text()).agg(*aggregates)


def tenant_sizes(table: LakeTable) -> DataFrame:
    return tenant_summary(table, count(lit(1)).alias("n_rows"))


@dataclass(frozen=True)
class TenantSizes:
    """Lazily computed, cached `tenant_sizes` for one table snapshot."""

    table: LakeTable

    @cached_property
    def rows(self) -> DataFrame:
        return run_outside_scratch_scope(
            lambda: materialize_if_needed(tenant_sizes(self.table), "tenant-sizes")
        )


def join_tenant_summary(lookups: DataFrame, summary: DataFrame, how: str) -> DataFrame:
    return join_summary(
        lookups, prefilter_by_keys(summary, lookups, "tenant_id"), ["tenant_id"], how
    )


def with_row_counts(lookups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `n_rows` from `tenant_sizes`, defaulting to 0 for an unknown or null tenant."""
    return join_tenant_summary(lookups, sizes, "left").fillna({"n_rows": 0})


def matched_lookups(lookups: DataFrame, table: LakeTable) -> DataFrame:
    """Return the lookups whose tenant has rows, with the row count as `n_rows`."""
    return join_tenant_summary(lookups, tenant_sizes(table), "inner")


def unmatched_lookups(lookups: DataFrame, table: LakeTable) -> DataFrame:
    """Return the lookups whose tenant has no rows."""
    return join_tenant_summary(lookups, tenant_sizes(table), "left_anti")


def with_amount_summary(
    lookups: DataFrame, table: LakeTable, amount_column: str
) -> DataFrame:
    """Add the tenant's row count, last update time, and statistics for an integer cents column."""
    cents = column(amount_column)
    summary = tenant_summary(
        table,
        count(lit(1)).alias("n_rows"),
        count(cents).alias("n_amounts"),
        exact_sum(cents).alias("sum_cents"),
        F.min(cents).alias("min_cents"),
        F.max(cents).alias("max_cents"),
        try_divide(exact_sum(cents).cast("double"), count(cents)).alias("avg_cents"),
        F.max(column(table.updated_at)).alias("last_updated_at"),
    )
    joined = join_tenant_summary(lookups, summary, "left").fillna(
        {"n_rows": 0, "n_amounts": 0}
    )
    return joined.select(*lookups.columns, *summary.columns[1:])


def export_outcomes(
    requests: DataFrame, table: LakeTable, sizes: DataFrame
) -> DataFrame:
    """Classify each request for export mode, adding `tenant_id`, `outcome` and `n_rows`.

    The outcome is `answered`, `unmatched`, `malformed`, `no_query` or `unsupported`. `sizes` comes
    from `tenant_sizes`; a service computes it once for all its micro-batches.
    """
    match_outcome = when(col("n_rows") > 0, ANSWERED).otherwise(UNMATCHED)
    with_counts = with_row_counts(
        intake.extract_tenant_ids(requests, table.forms), sizes
    )
    outcome = coalesce("export_reason", match_outcome).alias("outcome")
    return with_counts.select(*requests.columns, "tenant_id", outcome, "n_rows")
