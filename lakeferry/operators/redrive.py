"""Rebuild logged payloads that were never accepted, using the lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    max_by,
    when,
)

from lakeferry.functions.columns import column, collect_ordered_list
from lakeferry.functions.json_forms import to_json_array
from lakeferry.functions.statuses import is_accepted
from lakeferry.operators.joins import join_summary
from lakeferry.sources.lake import LakeTable


def rebuild_failed_payloads(
    log: DataFrame, contents: DataFrame, table: LakeTable
) -> DataFrame:
    """Return `payload_id`, `tenant_id`, `n_rows`, `n_dropped` and `payload` per failed payload.

    The tenant comes from the latest attempt. Records that were deleted or belong to another tenant
    are dropped, so a redrive cannot repeat a data leak. If no records remain, `payload` is null.

    `log` has one row per POST attempt, and `contents` has one row per position in a payload.
    """
    failed = (
        log.groupBy("payload_id")
        .agg(
            max_by("tenant_id", "attempt").alias("tenant_id"),
            bool_or(is_accepted(col("status"))).alias("accepted"),
        )
        .where(~col("accepted"))
        .drop("accepted")
    )
    positions = join_summary(contents, failed, ["payload_id"]).distinct()
    join_keys = ["tenant_id", "record_id"]
    valid_rows = array_compact(collect_ordered_list("row_json", "row_no"))
    rebuilt = (
        join_summary(positions, _encoded_records(table, positions), join_keys, "left")
        .groupBy("payload_id")
        .agg(
            count("row_json").cast("int").alias("n_rows"),
            count_if(isnull("row_json")).cast("int").alias("n_dropped"),
            when(count("row_json") > 0, to_json_array(valid_rows)).alias("payload"),
        )
    )
    return failed.join(rebuilt, "payload_id", "left").fillna(
        {"n_rows": 0, "n_dropped": 0}
    )


def _encoded_records(table: LakeTable, positions: DataFrame) -> DataFrame:
    """Serialize only the records referenced by `positions` to JSON, and deduplicate them."""
    record_ids = positions.select(col("record_id").alias(table.record_id)).distinct()
    rows = join_summary(table.rows, record_ids, [table.record_id], "left_semi")
    return rows.select(
        table.tenant_text(),
        column(table.record_id).alias("record_id"),
        table.row_json().alias("row_json"),
    ).distinct()
