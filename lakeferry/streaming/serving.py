"""Streaming services that process requests in export mode or query mode."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lakeferry.operators import intake
from lakeferry.operators.answers import QueryMode
from lakeferry.operators.export_payloads import partition_for_export
from lakeferry.operators.lookup import ANSWERED, TenantSizes
from lakeferry.plans.answers import store_requests
from lakeferry.plans.export import build_answered_payloads, request_outcomes
from lakeferry.plans.trusted import TrustedAnswers, TrustedMode
from lakeferry.sinks.posting import Delivery, Destination
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize, scratch_folder
from lakeferry.streaming.recall import AnswerCache
from lakeferry.streaming.service import ServiceStorage

OUTCOMES = "outcomes"
RECEIPTS = "receipts"
ANSWERS = "answers"

# A fixed snapshot for the service's lifetime, or a function that loads one per micro-batch.
SnapshotSource = LakeTable | Callable[[], LakeTable]

_log = logging.getLogger(__name__)


def serve_exports(
    requests: DataFrame,
    table: SnapshotSource,
    destination: Destination,
    home: ServiceStorage,
) -> StreamingQuery:
    """Post each lookup's rows and append to `OUTCOMES` and `RECEIPTS` in the `run_export` format.

    A replayed micro-batch posts nothing if its receipts were already written. Otherwise it posts
    again with the same idempotency keys. Undelivered payloads do not stop the service: they are
    retained in their receipts and reported by `read_delivery`.
    """
    tenant_sizes = export_partitions = None
    if isinstance(table, LakeTable):
        tenant_sizes = TenantSizes(table).rows
        export_partitions = partition_for_export(table, destination.batch_size)

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = _resolve_snapshot(table)
        outcomes = home.appended(OUTCOMES).append(
            request_outcomes(batch_df, snapshot, tenant_sizes), batch_id
        )
        payloads = build_answered_payloads(
            outcomes, snapshot, destination.batch_size, export_partitions
        )
        deliver_micro_batch(destination, home, payloads, batch_id)

    return home.start(requests, export_batch)


def deliver_micro_batch(
    destination: Destination, home: ServiceStorage, payloads: DataFrame, batch_id: int
) -> None:
    """Post the payloads and append to `RECEIPTS`, unless this micro-batch already has receipts."""
    receipts = destination.post(payloads, scope=f"{home.output}#{batch_id}")
    delivery = Delivery(home.appended(RECEIPTS).append(receipts, batch_id))
    if n_undelivered := delivery.undelivered().count():
        _log.warning(
            "Micro-batch %d left %d payloads undelivered.", batch_id, n_undelivered
        )


def read_delivery(home: ServiceStorage) -> Delivery:
    return Delivery(home.appended(RECEIPTS).read())


def serve_answers(
    requests: DataFrame,
    table: SnapshotSource,
    home: ServiceStorage,
    now: datetime | None = None,
) -> StreamingQuery:
    """Append answer rows to `ANSWERS`, and every request's `outcome` and `n_rows` to `OUTCOMES`.

    If `now` is None, CURRENT_TIMESTAMP is the processing time of the request's micro-batch.
    """

    def answer_batch(
        validated_df: DataFrame, tenant_sizes: TenantSizes, batch_id: int
    ) -> DataFrame:
        answers_df = QueryMode(
            validated_df, tenant_sizes.table, now, tenant_sizes
        ).answers()
        return _answer_outcomes(
            validated_df, home.appended(ANSWERS).append(answers_df, batch_id)
        )

    return _serve_validated(requests, table, home, answer_batch)


def serve_trusted_answers(
    requests: DataFrame,
    table: SnapshotSource,
    home: ServiceStorage,
    now: datetime | None = None,
) -> StreamingQuery:
    """Like `serve_answers`, but execute trusted senders' own SQL, as `run_trusted_answers` does.

    A failing statement does not stop the service. Use `read_trusted_answers` to read the output.
    If `now` is set, a statement over all tenants is answered once and cached for as long as the
    table contents are unchanged.
    """
    shared_cache = (
        AnswerCache(home, table, now) if isinstance(table, LakeTable) else None
    )

    def answer_batch(
        validated_df: DataFrame, tenant_sizes: TenantSizes, batch_id: int
    ) -> DataFrame:
        cache = shared_cache or AnswerCache(home, tenant_sizes.table, now)
        answers_table = home.appended(ANSWERS)
        # Rows written before a crash may come from a different snapshot, so don't cache them.
        is_replayed = answers_table.has(batch_id)
        cache_lookup = partial(cache.recall, batch_id=batch_id)
        mode = TrustedMode(
            validated_df, tenant_sizes.table, now, tenant_sizes, cache_lookup
        )
        outcomes = materialize(
            mode.outcomes(answers_table.append(mode.answers(), batch_id)), "outcomes"
        )
        if not is_replayed:
            cache.remember(mode.own_statements(outcomes), batch_id)
        return outcomes

    return _serve_validated(requests, table, home, answer_batch)


def read_trusted_answers(home: ServiceStorage) -> TrustedAnswers:
    return TrustedAnswers(home.appended(OUTCOMES).read(), home.appended(ANSWERS).read())


def _serve_validated(
    requests: DataFrame,
    table: SnapshotSource,
    home: ServiceStorage,
    answer_batch: Callable[[DataFrame, TenantSizes, int], DataFrame],
) -> StreamingQuery:
    """Validate each micro-batch, write its answers via `answer_batch`, and append its outcomes."""
    shared_sizes = TenantSizes(table) if isinstance(table, LakeTable) else None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if home.appended(OUTCOMES).has(batch_id):
            return
        tenant_sizes = shared_sizes or TenantSizes(table())
        validated_df = intake.validate(
            batch_df.select("request_id", "body"), tenant_sizes.table
        )
        stored_df = store_requests(validated_df, scratch_folder(home.spark, "requests"))
        home.appended(OUTCOMES).append(
            answer_batch(stored_df, tenant_sizes, batch_id), batch_id
        )

    return home.start(requests, process_batch)


def _resolve_snapshot(table: SnapshotSource) -> LakeTable:
    return table() if callable(table) else table


def _answer_outcomes(validated_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    is_answered = col("query_reason").isNull()
    return validated_df.join(
        answers_df.groupBy("request_id").count(), "request_id", "left"
    ).select(
        "request_id",
        coalesce("query_reason", lit(ANSWERED)).alias("outcome"),
        when(is_answered, coalesce("count", lit(0))).alias("n_rows"),
    )
