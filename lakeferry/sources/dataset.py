"""Readers for a directory of service tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.request_text import RequestPatterns
from lakeferry.sources.lake import LakeTable, open_table
from lakeferry.sources.queue import read_requests

ACTIVATION_SCHEMA = "tenant_id string, activated_at timestamp_ntz"
REPLY_SCHEMA = "tenant_id string, attempt int, status int, retry_after string"
DELIVERY_LOG_SCHEMA = (
    "payload_id long, attempt int, tenant_id string, posted_at timestamp_ntz, status int, "
    "latency_ms int"
)
PAYLOAD_ROW_SCHEMA = "payload_id long, row_no int, record_id long"


@dataclass(frozen=True)
class Dataset:
    """Reads service tables with explicit schemas and lake tables with inferred schemas."""

    spark: SparkSession
    folder: str
    database: str = "lake"

    def table(self, name: str = "businesses", **roles: str) -> LakeTable:
        return open_table(
            self.spark, f"{self.database}.{name}", path=self._path(name), **roles
        )

    def forms(self, name: str = "businesses") -> RequestPatterns:
        """Return the request patterns for a table without opening it."""
        return RequestPatterns(f"{self.database}.{name}")

    def requests(self) -> DataFrame:
        """Read the export requests, one row per delivery of a queue message."""
        return read_requests(self.spark, self._path("export_requests"))

    def activations(self) -> DataFrame:
        """Read the tenant activations, one row per activation event."""
        return self._read("tenant_activations", ACTIVATION_SCHEMA)

    def replies(self) -> DataFrame:
        """Read the scripted endpoint responses for a dry run, by tenant and attempt."""
        return self._read("endpoint_replies", REPLY_SCHEMA)

    def delivery_log(self) -> DataFrame:
        """Read the delivery log of previous runs, one row per logged POST attempt."""
        return self._read("delivery_log", DELIVERY_LOG_SCHEMA)

    def payload_rows(self) -> DataFrame:
        """Read the payload-to-record mapping, one row per record in a logged payload."""
        return self._read("payload_rows", PAYLOAD_ROW_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
