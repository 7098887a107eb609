"""Replay stored tables as streams to test a service against historical data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from lakeferry import tuning
from lakeferry.functions.arithmetic import epoch, epoch_micros, add_micros
from lakeferry.functions.columns import column
from lakeferry.session import configured
from lakeferry.sources.lake import LakeTable
from lakeferry.sources.queue import (
    FILES_PER_TRIGGER,
    read_request_stream,
    request_writer,
)
from lakeferry.storage import Folder, scratch_folder
from lakeferry.streaming.service import ServiceStorage

_PERIOD = "_period"


@dataclass(frozen=True)
class _ReplaySource:
    """A replay input, partitioned by period in `staged` and moved to `inbox` period by period."""

    staged: Folder
    inbox: Folder

    def waiting(self, period: int) -> Folder:
        return self.staged.child(f"{_PERIOD}={period}")

    def land(self, period: int) -> None:
        if self.waiting(period).exists():
            self.waiting(period).move_to(self.inbox.child(f"period-{period}"))


class Replay:
    """Splits each input into time periods and lands its rows, unchanged, one period at a time.

    The service stops after each period and resumes from its checkpoint alone for the next.

    Args:
        reference_df, time_col: Period boundaries are approximate quantiles of this column, so each
            period holds about the same number of `reference_df` rows.
        portion: Maximum number of files per input in one micro-batch.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        time_col: str,
        periods: int = 3,
        portion: int = FILES_PER_TRIGGER,
    ) -> None:
        self._spark = reference_df.sparkSession
        self._portion = portion
        self._feeds: list[_ReplaySource] = []
        self._partitions = 1
        fractions = [period / periods for period in range(periods)]
        quantiles = reference_df.select(
            percentile_approx(epoch_micros(reference_df, time_col), fractions, 100)
        ).first()
        self._cuts = sorted(set(quantiles[0] or []))[1:]

    def stream(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return `df` as a stream in which `time_col` determines the period each row arrives in."""
        input_path = self._stage(
            df, time_col, lambda staged_df: staged_df.write.format("parquet")
        )
        reader = self._spark.readStream.option("maxFilesPerTrigger", self._portion)
        return reader.schema(df.schema).parquet(input_path)

    def table(self, table: LakeTable) -> LakeTable:
        """Return a streaming version of `table` that replays its rows by load time."""
        return table.with_rows(self.stream(table.rows, table.loaded_at))

    def requests(self, requests: DataFrame) -> DataFrame:
        """Stream requests in the queue consumer's file format, in the order they were received."""
        input_path = self._stage(requests, "received_at", request_writer)
        return read_request_stream(
            self._spark, input_path, files_per_portion=self._portion
        )

    def run(
        self, start_service: Callable[[ServiceStorage], StreamingQuery]
    ) -> ServiceStorage:
        """Run the service once per period and return its storage."""
        output_path = scratch_folder(self._spark, "replay")
        storage = ServiceStorage(
            self._spark, output_path, trigger_ms=None, partitions=self._partitions
        )
        for period in range(len(self._cuts) + 1):
            for source in self._feeds:
                source.land(period)
            start_service(storage).awaitTermination()
        return storage

    def _stage(
        self,
        df: DataFrame,
        time_col: str,
        make_writer: Callable[[DataFrame], DataFrameWriter],
    ) -> str:
        """Stage all periods in a single write and return the path glob where they will land."""
        paths = (
            scratch_folder(self._spark, purpose) for purpose in ("staged", "inbox")
        )
        source = _ReplaySource(*(Folder(self._spark, path) for path in paths))
        staged_df = df.withColumn(_PERIOD, self._period(df, time_col))
        # Allow one open writer per period so that tasks don't need to sort their rows.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": len(self._cuts) + 2}
        with configured(self._spark, writer_conf):
            make_writer(staged_df).partitionBy(_PERIOD).mode("append").save(
                source.staged.path
            )
        if not source.waiting(0).exists():
            # Even an empty input needs an initial file so that the service creates its tables.
            make_writer(df.limit(0)).save(source.waiting(0).path)
        self._feeds.append(source)
        self._partitions = max(self._partitions, tuning.task_count(df))
        return f"{source.inbox.path}/*"

    def _period(self, df: DataFrame, time_col: str) -> Column:
        """Return the period index: the count of boundaries at or before `time_col`, 0 if null."""
        origin = epoch(df.schema[time_col].dataType)
        period = lit(0)
        for boundary in self._cuts:
            period += when(
                column(time_col) >= add_micros(origin, boundary), 1
            ).otherwise(0)
        return period
