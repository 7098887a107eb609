"""Per-tenant buffering of streamed rows until a batch is full or the flush interval elapses.

Keyed state would shuffle all of a tenant's rows to one task. Instead, open buffers are kept in a
small table that each micro-batch reads, extends using the standard batching operator, and writes
back together with the emitted payloads. This splits a hot tenant across tasks as in a batch job,
and ensures that a row is never both emitted and still buffered.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.columns import column
from lakeferry.functions.json_forms import to_json_array, struct_to_json
from lakeferry.operators.batching import (
    BATCH_SIZE,
    collect_batch_items,
    build_batches,
    partition_for_batches,
)
from lakeferry.operators.timed_batching import FLUSH_INTERVAL_MS
from lakeferry.sinks.batch_tables import AppendedTable
from lakeferry.sinks.posting import Destination
from lakeferry.sources.lake import LakeTable
from lakeferry.streaming.service import ServiceStorage, with_heartbeat
from lakeferry.streaming.serving import deliver_micro_batch

_BATCHES = "batches"
_SCHEMA = (
    "tenant_id string, batch_id string, n_rows int, payload string, "
    "waiting array<struct<arrived_ms: long, json: string>>"
)


def serve_batches(
    table: LakeTable,
    home: ServiceStorage,
    size: int = BATCH_SIZE,
    flush_interval_ms: int = FLUSH_INTERVAL_MS,
    clock: Callable[[], float] = time.time,
    forward: Callable[[DataFrame, int], object] | None = None,
) -> StreamingQuery:
    """Flush a tenant's buffer when it has `size` rows or its oldest row is `flush_interval_ms` old.

    `forward` is called with each micro-batch's `emitted_batches` and its ID. The batches are
    persisted first, so it receives the same payloads if the micro-batch is replayed.
    """
    batches_table = home.appended(_BATCHES)
    row_struct = struct(*map(column, table.columns)).alias("row")
    rows = table.owned_rows().select(table.tenant_text(), row_struct)

    def flush(batch_df: DataFrame, batch_id: int) -> None:
        now_ms = int(clock() * 1_000)
        buffer_exprs = {
            "arrived_ms": f"{now_ms}L",
            "place": "0",
            "json": "string(NULL)",
        }
        pending = batch_df.withColumns(
            {name: F.expr(expr) for name, expr in buffer_exprs.items()}
        )
        if batches_table.has(batch_id - 1):
            buffered = _buffered_rows_after(batches_table, batch_id - 1)
            pending = buffered.unionByName(pending, allowMissingColumns=True)
        # Skip the write when idle, except for the first micro-batch, which creates the table.
        if batch_id > 0 and pending.isEmpty():
            return
        pending = pending.withColumn("record_id", col("row")[table.record_id])
        stored = batches_table.append(
            _cut(pending, size, now_ms - flush_interval_ms, batch_id), batch_id
        )
        if forward:
            forward(_filter_emitted_batches(stored), batch_id)

    return home.start(with_heartbeat(rows), flush)


def serve_pushes(
    table: LakeTable,
    destination: Destination,
    home: ServiceStorage,
    flush_interval_ms: int = FLUSH_INTERVAL_MS,
) -> StreamingQuery:
    """Run `serve_batches`, posting each payload and appending its receipt to `RECEIPTS`."""
    deliver = partial(deliver_micro_batch, destination, home)
    return serve_batches(
        table, home, destination.batch_size, flush_interval_ms, forward=deliver
    )


def drain(
    start_query: Callable[[ServiceStorage], StreamingQuery],
    home: ServiceStorage,
    flush_interval_ms: int = FLUSH_INTERVAL_MS,
) -> None:
    """Rerun a service that has caught up and stopped until all of its buffers are flushed."""
    while latest_ms := buffered_rows(home).agg(F.max("arrived_ms")).first()[0]:
        time.sleep(max(0.0, (latest_ms + flush_interval_ms) / 1_000 - time.time()))
        start_query(home).awaitTermination()


def emitted_batches(home: ServiceStorage) -> DataFrame:
    """Return all batches emitted so far: `tenant_id`, `batch_id`, `n_rows` and `payload`."""
    return _filter_emitted_batches(home.appended(_BATCHES).read(_SCHEMA))


def buffered_rows(home: ServiceStorage) -> DataFrame:
    """Return the buffered rows: `tenant_id`, `place` (buffer position), `arrived_ms` and `json`."""
    batches_table = home.appended(_BATCHES)
    return _buffered_rows_after(batches_table, batches_table.batch_ids()[-1])


def _filter_emitted_batches(batches: DataFrame) -> DataFrame:
    return batches.where(col("payload").isNotNull()).drop("waiting")


def _buffered_rows_after(batches_table: AppendedTable, batch_id: int) -> DataFrame:
    buffers = batches_table.read(_SCHEMA, [batch_id])
    exploded = buffers.select(
        "tenant_id", posexplode("waiting").alias("place", "entry")
    )
    return exploded.select("tenant_id", "place", "entry.*")


def _cut(pending: DataFrame, size: int, cutoff_ms: int, batch_id: int) -> DataFrame:
    """Batch rows oldest first, setting `payload` on ready batches and `waiting` on the rest."""
    partitioned = partition_for_batches(
        pending, ["tenant_id"], ["arrived_ms", "place", "record_id"], size
    )
    entry = struct(
        "arrived_ms", coalesce("json", struct_to_json(col("row"))).alias("json")
    )
    items = column("items")
    is_ready = (col("n_rows") == size) | (items[0]["arrived_ms"] <= cutoff_ms)
    return build_batches(partitioned, size, collect_batch_items(entry)).select(
        "tenant_id",
        concat_ws("/", "tenant_id", lit(batch_id), "batch_no").alias("batch_id"),
        "n_rows",
        when(is_ready, to_json_array(items["json"])).alias("payload"),
        when(~is_ready, items).alias("waiting"),
    )
