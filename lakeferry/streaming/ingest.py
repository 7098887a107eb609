"""Services that ingest a stream into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize
from lakeferry.streaming.dedup import deduplicate_stream
from lakeferry.streaming.service import ServiceStorage

OWNED_ROWS = "owned_rows"
RAW_REQUESTS = "raw_requests"
FIRST_DELIVERIES = "first_deliveries"


def serve_owned_rows(table: LakeTable, storage: ServiceStorage) -> StreamingQuery:
    """Append each new row with a non-null tenant ID to `OWNED_ROWS`. Late data is never dropped."""
    return storage.start_copy(table.owned_rows(), OWNED_ROWS)


def serve_raw_requests(requests: DataFrame, storage: ServiceStorage) -> StreamingQuery:
    """Append each request to `RAW_REQUESTS` without validation."""
    return storage.start_copy(requests, RAW_REQUESTS)


def serve_first_deliveries(
    requests: DataFrame, storage: ServiceStorage
) -> StreamingQuery:
    """Append each message's first delivery, by time and then request ID, to `FIRST_DELIVERIES`.

    The state store holds only IDs and timestamps. Message bodies bypass it and are kept only for
    the current micro-batch.
    """
    output_table = storage.appended(FIRST_DELIVERIES)
    deliveries = requests.select("message_id", "request_id", "received_at", "body")
    earliest = F.min(struct("received_at", "request_id")).alias("first")
    first_delivery_keys = deduplicate_stream(requests, ["message_id"], earliest).select(
        "first"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined = materialize(batch_df, "deliveries")
        first_ids = combined.where("first IS NOT NULL").select("first.request_id")
        deduplicated = combined.where("first IS NULL").join(
            first_ids, "request_id", "left_semi"
        )
        output_table.append(deduplicated.select(deliveries.columns), batch_id)

    stream = deliveries.unionByName(first_delivery_keys, allowMissingColumns=True)
    return storage.start_stateful(stream, write_batch, output_table.has, "update")
