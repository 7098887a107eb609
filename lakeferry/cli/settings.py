"""Build library objects from parsed CLI options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sinks.endpoints import Endpoint, HttpEndpoint, ScriptedEndpoint
from lakeferry.sinks.posting import Destination
from lakeferry.sinks.transport import RetryPolicy
from lakeferry.sources import queue
from lakeferry.sources.dataset import REPLY_SCHEMA
from lakeferry.sources.lake import LakeTable, follow_table, open_table
from lakeferry.streaming.service import ServiceStorage
from lakeferry.streaming.serving import SnapshotSource


@dataclass(frozen=True)
class Settings:
    """A command's parsed options, with factory methods for its sources, sinks and storage."""

    spark: SparkSession
    options: Namespace

    def table(self) -> LakeTable:
        return self._table(open_table)

    def table_stream(self) -> LakeTable:
        return self._table(follow_table)

    def table_snapshots(self) -> SnapshotSource:
        if self.options.refresh:
            return lambda: self._table(partial(open_table, refresh=True))
        return self.table()

    def requests(self) -> DataFrame:
        return queue.read_requests(
            self.spark, self.options.requests, self.options.requests_format
        )

    def request_stream(self) -> DataFrame:
        opts = self.options
        if opts.kafka:
            rate_limit = opts.portion or queue.MESSAGES_PER_TRIGGER
            return queue.read_kafka_stream(self.spark, dict(opts.kafka), rate_limit)
        rate_limit = opts.portion or queue.FILES_PER_TRIGGER
        return queue.read_request_stream(
            self.spark, opts.requests, opts.requests_format, rate_limit
        )

    def read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def follow(self, path: str, schema: str) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(path)

    def endpoint(self) -> Endpoint:
        opts = self.options
        if opts.replies:
            return ScriptedEndpoint(self.read(opts.replies, REPLY_SCHEMA))
        headers = dict(opts.header or [])
        return HttpEndpoint(
            opts.endpoint,
            headers,
            opts.connections,
            opts.connect_timeout,
            opts.read_timeout,
        )

    def destination(self) -> Destination:
        opts = self.options
        retry_policy = RetryPolicy(
            opts.max_attempts, opts.base_wait_ms, not opts.fail_fast, opts.max_wait_ms
        )
        return Destination(
            self.endpoint(), opts.batch_size, retry_policy, not opts.no_archive
        )

    def service(self) -> ServiceStorage:
        trigger_ms = None if self.options.catch_up else self.options.trigger_ms
        return ServiceStorage(
            self.spark, self.options.output, self.options.progress, trigger_ms
        )

    def _table(self, reader: Callable[..., LakeTable]) -> LakeTable:
        opts = self.options
        return reader(
            self.spark,
            opts.table,
            catalog=opts.catalog,
            path=opts.table_path,
            table_format=opts.table_format,
            options=dict(opts.table_option or []),
            tenant=opts.tenant_column,
            record_id=opts.order_column,
            updated_at=opts.updated_column,
            loaded_at=opts.loaded_column,
        )
