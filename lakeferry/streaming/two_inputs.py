"""Evaluate one stream against the data from another, regardless of which is read faster.

Both streams run in a single query and share micro-batches and a checkpoint. However, each source
advances at its own rate and either can lag, so *follower* rows are buffered in a table until the
*leader* has caught up to their event time:

* The backlog at startup may be out of order, so nothing is evaluated until it is fully read.
* After that, leader batches are assumed to arrive in event-time order. A follower row is evaluated
  once it is older than every row in the latest leader batch, or the leader has no new rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.arithmetic import epoch_micros
from lakeferry.streaming.service import ServiceStorage, with_heartbeat


@dataclass(frozen=True)
class StreamInput:
    """A stream, its event-time column, and a handler that takes a batch of rows and a batch ID."""

    rows: DataFrame
    time: str
    handle: Callable[[DataFrame, int], object]

    def tagged(self, name: str) -> DataFrame:
        event_time = epoch_micros(self.rows, self.time).alias("time")
        return self.rows.select(event_time, struct("*").alias(name))


def start_synchronized_streams(
    leader: StreamInput, follower: StreamInput, storage: ServiceStorage
) -> StreamingQuery:
    """Read the backlog, then start the service. An available-now run also drains the buffer."""
    leader_df = leader.tagged("leader")
    follower_df = follower.tagged("follower")
    combined_df = leader_df.unionByName(follower_df, allowMissingColumns=True)
    stream = with_heartbeat(combined_df)
    buffer = _FollowerBuffer(leader, follower, storage)
    while True:
        replace(storage, trigger_ms=None).start(
            stream, buffer.gather
        ).awaitTermination()
        query = storage.start(stream, buffer.release)
        if storage.trigger_ms is not None:
            return query
        query.awaitTermination()
        if buffer.is_empty:
            return query


class _FollowerBuffer:
    """Buffers pending follower rows: those left by the last release and those received since.

    Each release first persists which rows are due, so a replayed micro-batch emits the same rows.
    """

    def __init__(
        self, leader: StreamInput, follower: StreamInput, storage: ServiceStorage
    ) -> None:
        self._leader, self._follower = leader, follower
        self._gathered = storage.appended("gathered")
        self._released = storage.appended("released")
        self.is_empty = False

    def gather(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._released.has(batch_id):
            self.release(batch_df, batch_id)
            return
        self._advance_leader(batch_df, batch_id)
        follower_df = _select_follower_rows(batch_df)
        if not follower_df.isEmpty():
            self._gathered.append(follower_df, batch_id)
            self.is_empty = False

    def release(self, batch_df: DataFrame, batch_id: int) -> None:
        is_due = self._advance_leader(batch_df, batch_id)
        pending_df = _select_follower_rows(batch_df)
        if self.is_empty and pending_df.isEmpty():
            return
        last_release_id = max(
            (n for n in self._released.batch_ids() if n < batch_id), default=-1
        )
        if last_release_id >= 0:
            pending_df = pending_df.union(
                self._released.read(pending_df.schema, [last_release_id]).where(
                    "NOT is_due"
                )
            )
        if buffered_ids := [
            n for n in self._gathered.batch_ids() if last_release_id < n < batch_id
        ]:
            pending_df = pending_df.union(
                self._gathered.read(pending_df.schema, buffered_ids)
            )
        flagged_df = self._released.append(
            pending_df.withColumn("is_due", is_due), batch_id
        )
        self._follower.handle(flagged_df.where("is_due").select("follower.*"), batch_id)
        self.is_empty = flagged_df.where("NOT is_due").isEmpty()
        for table in (self._gathered, self._released):
            table.remove_own_before(batch_id)

    def _advance_leader(self, batch_df: DataFrame, batch_id: int) -> Column:
        """Process the leader's rows and return a predicate for the follower rows now due."""
        leader_df = batch_df.where("leader IS NOT NULL")
        n_rows, min_event_time = leader_df.agg(count(lit(1)), F.min("time")).first()
        if n_rows or batch_id == 0:
            self._leader.handle(leader_df.select("leader.*"), batch_id)
        return coalesce(col("time") < min_event_time, lit(n_rows == 0))


def _select_follower_rows(batch_df: DataFrame) -> DataFrame:
    return batch_df.where("leader IS NULL").select(
        "time", "follower", lit(False).alias("is_due")
    )
