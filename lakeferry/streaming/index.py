"""An incrementally maintained per-tenant index of a lake table, and lookups served from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.arithmetic import epoch_micros
from lakeferry.functions.columns import column
from lakeferry.operators import intake
from lakeferry.operators.filters import filter_by_tenant
from lakeferry.operators.lookup import lookup_join, tenant_summary
from lakeferry.sinks.batch_tables import CompactedTable
from lakeferry.sources.lake import LakeTable
from lakeferry.streaming.service import ServiceStorage
from lakeferry.streaming.two_inputs import StreamInput, start_synchronized_streams

LOOKUP_ANSWERS = "lookup_answers"


@dataclass(frozen=True)
class TenantIndex:
    """Full rows of the streaming `table`, clustered by tenant for fast lookups.

    Each batch is range-partitioned by tenant, so Parquet statistics let a lookup skip nearly all
    files. A large tenant spans multiple files.
    """

    table: LakeTable
    home: ServiceStorage

    @property
    def stored(self) -> CompactedTable:
        return CompactedTable(self.home.folder("tenant_index"), self._cluster)

    def add(self, df: DataFrame, batch_id: int) -> None:
        self.stored.merge(df, batch_id)

    def snapshot(self) -> LakeTable:
        return self.table.with_rows(self.stored.read(self.table.rows.schema))

    def fetch(self, tenant_id: str) -> DataFrame:
        return filter_by_tenant(self.snapshot(), tenant_id)

    def summary(self) -> DataFrame:
        """Return `n_rows`, `n_records`, `first_loaded_at` and `last_loaded_at` per `tenant_id`."""
        loaded_at = column(self.table.loaded_at)
        return tenant_summary(
            self.snapshot(),
            count(lit(1)).alias("n_rows"),
            count_distinct(column(self.table.record_id)).alias("n_records"),
            F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"),
        )

    def _cluster(self, df: DataFrame) -> DataFrame:
        sort_cols = [column(self.table.tenant), column(self.table.record_id)]
        # Include the input partition ID so that even duplicates of one record can span files.
        partitioned = df.withColumn("_from", spark_partition_id()).repartitionByRange(
            *sort_cols, "_from"
        )
        return partitioned.drop("_from").sortWithinPartitions(*sort_cols)


def serve_tenant_index(table: LakeTable, storage: ServiceStorage) -> StreamingQuery:
    """Add each new row with a non-null tenant ID to the `TenantIndex`."""
    return storage.start(table.owned_rows(), TenantIndex(table, storage).add)


def serve_lookups(
    table: LakeTable, requests: DataFrame, storage: ServiceStorage
) -> StreamingQuery:
    """Append each lookup's `request_id` and matching rows to `LOOKUP_ANSWERS`.

    A lookup matches its tenant's rows loaded at or before the time it was received. Only requests
    trigger output: rows that arrive later are not added to earlier results.
    """
    index = TenantIndex(table, storage)

    def update_index(batch_df: DataFrame, batch_id: int) -> None:
        index.add(table.with_rows(batch_df).owned_rows(), batch_id)

    def process_lookups(batch_df: DataFrame, batch_id: int) -> None:
        received_micros = epoch_micros(batch_df, "received_at").alias("_asked")
        lookups = intake.lookups(
            batch_df.select("request_id", "body", received_micros), table.forms
        )
        joined = lookup_join(lookups, index.snapshot())
        as_of_rows = joined.where(
            epoch_micros(joined, table.loaded_at) <= col("_asked")
        )
        storage.appended(LOOKUP_ANSWERS).append(as_of_rows.drop("_asked"), batch_id)

    request_input = StreamInput(
        requests.select("request_id", "body", "received_at"),
        "received_at",
        process_lookups,
    )
    return start_synchronized_streams(
        StreamInput(table.rows, table.loaded_at, update_index), request_input, storage
    )
