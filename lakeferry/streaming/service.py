"""Output, checkpoint and trigger configuration shared by all streaming services."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeferry.session import configured
from lakeferry.sinks.batch_tables import AppendedTable, MergedTable
from lakeferry.storage import Folder, scratch_scope


@dataclass(frozen=True)
class ServiceStorage:
    """Storage for one service. Restarting with the same storage resumes from the checkpoint.

    Attributes:
        output: Root directory of the output tables.
        progress: Checkpoint directory for offsets and state. Defaults to `<output>/progress`.
        trigger_ms: Trigger interval. If None, the service processes the input available at startup
            and then stops.
        partitions: Number of shuffle partitions, overriding the session setting. Existing state
            keeps its original partition count.
    """

    spark: SparkSession
    output: str
    progress: str | None = None
    trigger_ms: int | None = 1_000
    partitions: int | None = None

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.output).child(name)

    def appended(self, name: str) -> AppendedTable:
        return AppendedTable(self.folder(name))

    def merged(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.folder(name), merge_fn)

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID before committing the batch."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        return self._launch(
            stream.writeStream.outputMode(output_mode).foreachBatch(
                process_with_cleanup
            )
        )

    def start_stateful(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        is_written: Callable[[int], bool],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Like `start`, but for a stateful stream.

        State advances only if every micro-batch is computed, so a batch written just before a
        crash is recomputed on restart without being written again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_written(batch_id):
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_id)

        return self.start(stream, process_batch, output_mode)

    def start_copy(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append every row of `stream`, exactly once, to the Parquet table `name`."""
        writer = stream.writeStream.format("parquet").option(
            "path", self.folder(name).path
        )
        return self._launch(writer)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = (
            Folder(self.spark, self.progress)
            if self.progress
            else self.folder("progress")
        )
        if (
            not checkpoint.child_names()
            and Folder(self.spark, self.output).child_names()
        ):
            # Batch IDs would restart from zero, so new batches would be mistaken for replays.
            raise FileExistsError(
                f"{self.output} is in use, but {checkpoint.path} has no progress."
            )
        if self.trigger_ms is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_ms} milliseconds")
        # A streaming query copies the session config at startup.
        overrides = (
            {"spark.sql.shuffle.partitions": self.partitions} if self.partitions else {}
        )
        with configured(self.spark, overrides):
            return writer.option("checkpointLocation", checkpoint.path).start()


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add a source that contributes no rows but triggers micro-batches while `stream` is idle."""
    rate_reader = stream.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )
    return stream.unionByName(
        rate_reader.load().where(lit(False)).select(), allowMissingColumns=True
    )
