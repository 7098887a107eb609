"""Services that upsert a change stream into a table with one row per key.

Results are unaffected by duplicate or out-of-order records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.columns import column
from lakeferry.functions.statuses import is_accepted
from lakeferry.operators.latest import latest_per_key
from lakeferry.sinks.batch_tables import MergedTable
from lakeferry.sinks.transport import RetryPolicy
from lakeferry.sources.lake import LakeTable
from lakeferry.streaming.service import ServiceStorage

QUARANTINE = "quarantine"


def current_rows_table(
    table: LakeTable, entity_col: str, storage: ServiceStorage
) -> MergedTable:
    """Return the table of latest rows per tenant and `entity_col`, by update time and record ID."""
    key_cols = [table.tenant, entity_col]
    version_cols = [table.updated_at, table.record_id]
    return storage.merged(
        "current_rows", lambda df: latest_per_key(df, key_cols, version_cols)
    )


def serve_current_rows(
    table: LakeTable, entity_col: str, storage: ServiceStorage
) -> StreamingQuery:
    """Upsert change rows into `current_rows_table`. Rows with a null key go to `QUARANTINE`."""
    target_table = current_rows_table(table, entity_col, storage)
    has_key = column(table.tenant).isNotNull() & column(entity_col).isNotNull()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        storage.appended(QUARANTINE).append(batch_df.where(~has_key), batch_id)
        target_table.merge(batch_df.where(has_key), batch_id)

    return storage.start(table.rows, upsert_batch)


def logged_receipts_table(storage: ServiceStorage) -> MergedTable:
    """Return the table with the latest attempt and the `outcome` for each `payload_id`.

    The outcome is `delivered`, `failed` or `pending`.
    """
    return storage.merged("logged_receipts", _merge_receipts)


def serve_logged_receipts(
    attempts_df: DataFrame,
    storage: ServiceStorage,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Upsert logged POST attempts, made under `retry_policy`, into `logged_receipts_table`."""
    outcome = (
        when(is_accepted(col("status")), "delivered")
        .when(col("attempt") >= retry_policy.max_attempts, "failed")
        .otherwise("pending")
    )
    receipts = attempts_df.select(
        "payload_id",
        "tenant_id",
        col("attempt").alias("attempts"),
        col("status").alias("last_status"),
        col("posted_at").alias("last_posted_at"),
        outcome.alias("outcome"),
    )
    return storage.start(receipts, logged_receipts_table(storage).merge)


def _merge_receipts(receipts: DataFrame) -> DataFrame:
    """Keep each payload's highest attempt, marked `delivered` if any attempt was accepted."""
    aggregated_df = receipts.groupBy("payload_id").agg(
        max_by(struct(*receipts.columns), "attempts").alias("last"),
        bool_or(col("outcome") == "delivered").alias("was_accepted"),
    )
    outcome = when(col("was_accepted"), "delivered").otherwise(col("outcome"))
    latest_df = aggregated_df.select("last.*", "was_accepted")
    return latest_df.withColumn("outcome", outcome).drop("was_accepted")
