"""Filter rows to activated tenants.

`activations` has the columns `tenant_id` and `activated_at`. Activation is permanent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeferry.functions.arithmetic import epoch_micros
from lakeferry.functions.columns import column
from lakeferry.operators.joins import join_summary, prefilter_by_keys
from lakeferry.sources.lake import LakeTable


def active_tenants(
    activations: DataFrame, time_column: str = "activated_at"
) -> DataFrame:
    """Return one row per `tenant_id` with its earliest activation time as `active_since`."""
    valid_activations = activations.where(col("tenant_id").isNotNull())
    return valid_activations.groupBy("tenant_id").agg(
        F.min(time_column).alias("active_since")
    )


def filter_active_tenants(table: LakeTable, active_df: DataFrame) -> DataFrame:
    """Return the rows for tenants in `active_df`, the output of `active_tenants`."""
    tenants = table.keyed(active_df.select("tenant_id"))
    active_rows = join_summary(table.rows, tenants, [table.tenant], "left_semi")
    return active_rows.select(*map(column, table.columns))


def filter_since_activation(table: LakeTable, active_df: DataFrame) -> DataFrame:
    """Return rows loaded at or after their tenant's `active_since`, with that column appended."""
    tenants = prefilter_by_keys(table.keyed(active_df), table.rows, table.tenant)
    joined = join_summary(table.rows, tenants, [table.tenant])
    is_active_at_load = epoch_micros(joined, table.loaded_at) >= epoch_micros(
        joined, "active_since"
    )
    return joined.where(is_active_at_load).select(
        *map(column, table.columns), "active_since"
    )
