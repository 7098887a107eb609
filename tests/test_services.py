"""Test how streaming services handle restarts, crashes, late data and timers."""

from __future__ import annotations

import json
import random
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lakeferry.sinks.posting import DeliveryError, Destination
from lakeferry.sources.dataset import ACTIVATION_SCHEMA, DELIVERY_LOG_SCHEMA
from lakeferry.sources.lake import LakeTable, open_table
from lakeferry.sources.queue import read_request_stream, append_requests
from lakeferry.streaming import (
    activation,
    buffering,
    index,
    ingest,
    monitoring,
    serving,
    upserts,
)
from lakeferry.streaming.replay import Replay
from lakeferry.streaming.service import ServiceStorage
from tests.recording import RecordingEndpoint
from tests.support import (
    ITEM_SCHEMA,
    timestamp_at,
    bag,
    body,
    make_dataframe,
    make_items_table,
    make_lookup_body,
    make_requests,
    collect_tuples,
)


class ParquetSourceFolder:
    """A Parquet streaming source directory that tests can append rows to."""

    def __init__(self, spark, folder, schema, **options):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.schema = schema
        self.stream = (
            spark.readStream.schema(schema).options(**options).parquet(self.path)
        )

    def add(self, *rows):
        make_dataframe(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.path, "append"
        )


class CrashBeforeCommitStore(ServiceStorage):
    """Service storage that fails after writing a micro-batch but before committing it."""

    def start(self, stream, batch_handler, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("crash on purpose")

        return super().start(stream, handle_and_crash, mode)


def crash_and_restart(start_service, storage):
    with pytest.raises(StreamingQueryException, match="crash on purpose"):
        start_service(
            CrashBeforeCommitStore(storage.spark, storage.output, trigger_ms=None)
        ).awaitTermination()
    start_service(storage).awaitTermination()


@pytest.fixture
def home(spark, tmp_path):
    return ServiceStorage(spark, str(tmp_path / "home"), trigger_ms=None)


@pytest.fixture
def queue(tmp_path):
    (tmp_path / "queue").mkdir()
    return str(tmp_path / "queue")


def test_request_stream_limits_files_per_micro_batch(spark, home, queue):
    for first_id in range(3):
        append_requests(make_requests(spark, ["a\nb"], first_id).coalesce(1), queue)
    query = ingest.serve_raw_requests(
        read_request_stream(spark, queue, files_per_portion=2), home
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]


def test_rejects_existing_output_without_checkpoint(spark, home, queue, tmp_path):
    home.appended("earlier").append(spark.range(1), 0)
    with pytest.raises(FileExistsError, match="has no progress"):
        ingest.serve_raw_requests(read_request_stream(spark, queue), home)


def test_export_recovers_from_failures_before_and_after_writing_receipts(
    spark, home, queue, tmp_path
):
    table = make_items_table(
        spark, [(1, "a", 1, timestamp_at(0)), (2, "b", 2, timestamp_at(0))]
    )
    endpoint = RecordingEndpoint(tmp_path / "posts", refused_tenant="b")

    def start_service(storage, endpoint=endpoint):
        requests = read_request_stream(spark, queue)
        return serving.serve_exports(requests, table, Destination(endpoint), storage)

    append_requests(make_requests(spark, [make_lookup_body("a"), "not json"]), queue)
    with pytest.raises(StreamingQueryException, match="task lost on purpose"):
        start_service(home, replace(endpoint, task_failures=2)).awaitTermination()
    crash_and_restart(start_service, home)
    assert (len(endpoint.posts()), len(set(endpoint.posts()))) == (3, 1)

    append_requests(
        make_requests(
            spark,
            [make_lookup_body("a"), make_lookup_body("b"), make_lookup_body("c")],
            2,
        ),
        queue,
    )
    start_service(home).awaitTermination()
    outcomes = sorted(
        collect_tuples(home.appended(serving.OUTCOMES).read(), "request_id", "outcome")
    )
    expected = ["answered", "malformed", "answered", "answered", "unmatched"]
    assert outcomes == list(enumerate(expected))
    delivery = serving.read_delivery(home)
    assert sorted(collect_tuples(delivery.receipts, "tenant_id")) == [
        ("a",),
        ("a",),
        ("b",),
    ]
    assert len({key for key, _ in endpoint.posts()}) == 3
    with pytest.raises(DeliveryError):
        delivery.raise_if_incomplete()


def test_answers_are_written_exactly_once_and_reflect_table_updates(
    spark, home, queue, tmp_path
):
    lake = ParquetSourceFolder(spark, tmp_path / "lake", ITEM_SCHEMA)

    def start_service(storage):
        requests = read_request_stream(spark, queue)
        return serving.serve_answers(
            requests, lambda: open_table(spark, "shop.items", path=lake.path), storage
        )

    for n in range(2):
        lake.add((n, "a", n, timestamp_at(0)))
        append_requests(
            make_requests(spark, [make_lookup_body("a", "count(*)")], n), queue
        )
        crash_and_restart(start_service, home)
    append_requests(make_requests(spark, [None], 2), queue)
    start_service(home).awaitTermination()
    answers, outcomes = (
        home.appended(name).read() for name in (serving.ANSWERS, serving.OUTCOMES)
    )
    assert sorted(collect_tuples(answers)) == [
        (0, 1, '{"count(*)":1}'),
        (1, 1, '{"count(*)":2}'),
    ]
    assert bag(outcomes) == bag(
        [(0, "answered", 1), (1, "answered", 1), (2, "malformed", None)]
    )


def test_deduplication_state_survives_crash(spark, home, queue):
    def start_service(storage):
        return ingest.serve_first_deliveries(read_request_stream(spark, queue), storage)

    append_requests(make_requests(spark, ["first"]), queue)
    crash_and_restart(start_service, home)
    append_requests(make_requests(spark, ["again", "other"]), queue)
    start_service(home).awaitTermination()
    deduplicated_df = home.appended(ingest.FIRST_DELIVERIES).read()
    assert sorted(collect_tuples(deduplicated_df, "message_id", "body")) == [
        ("m0", "first"),
        ("m1", "other"),
    ]


def test_deduplication_state_does_not_grow_with_body_size(spark, home, queue):
    long_body = random.Random(0).randbytes(500_000).hex()
    append_requests(make_requests(spark, [long_body]), queue)
    ingest.serve_first_deliveries(
        read_request_stream(spark, queue), home
    ).awaitTermination()
    assert collect_tuples(home.appended(ingest.FIRST_DELIVERIES).read(), "body") == [
        (long_body,)
    ]
    assert home.folder("progress").size_in_bytes() < 100_000


def test_trusted_answers_survive_failed_statement_and_crash(spark, home, queue):
    table = make_items_table(
        spark, [(1, "a", 4, timestamp_at(0)), (2, "b", 0, timestamp_at(0))]
    )

    def start_service(storage):
        return serving.serve_trusted_answers(
            read_request_stream(spark, queue), table, storage
        )

    append_requests(
        make_requests(
            spark,
            [make_lookup_body("a", "8/price"), make_lookup_body("b", "8/price"), "?"],
        ),
        queue,
    )
    crash_and_restart(start_service, home)
    answers = serving.read_trusted_answers(home)
    outcomes = sorted(
        collect_tuples(answers.outcomes, "request_id", "outcome", "n_rows")
    )
    assert outcomes == [(0, "answered", 1), (1, "failed", None), (2, "rejected", None)]
    assert collect_tuples(answers.rows) == [(0, 1, '{"(8 / price)":2.0}')]


def test_full_statement_result_is_reused_until_table_changes(spark, home, queue):
    schema = "record_id long, tenant_id string, price int, updated_at timestamp_ntz"
    recent_filter = "updated_at >= CURRENT_TIMESTAMP - INTERVAL '1' DAY"
    request_body = body(
        f"SELECT price FROM shop.items WHERE ({recent_filter} OR price > 0) ;"
    )
    for request_id, price in enumerate([4, 4, 55]):
        append_requests(make_requests(spark, [request_body], request_id), queue)
        table = make_items_table(spark, [(1, "a", price, None)], schema)
        requests = read_request_stream(spark, queue)
        serving.serve_trusted_answers(
            requests, table, home, timestamp_at(0)
        ).awaitTermination()
    answers = serving.read_trusted_answers(home)
    outcomes = collect_tuples(
        answers.outcomes, "request_id", "outcome", "answer_id", "n_rows", "n_bytes"
    )
    assert sorted(outcomes) == [
        (0, "answered", 0, 1, 11),
        (1, "answered", 0, 1, 11),
        (2, "answered", 2, 1, 12),
    ]
    assert sorted(collect_tuples(answers.rows)) == [
        (0, 1, '{"price":4}'),
        (2, 1, '{"price":55}'),
    ]
    assert collect_tuples(answers.of_request(1)) == [(1, '{"price":4}')]


def test_feed_waits_for_request_backlog_and_reuses_idempotency_keys(
    spark, home, queue, tmp_path
):
    lake = ParquetSourceFolder(spark, tmp_path / "lake", ITEM_SCHEMA)
    endpoint = RecordingEndpoint(tmp_path / "p")
    lake.add(
        (1, "a", 0, timestamp_at(1)),
        (1, "a", 0, timestamp_at(1)),
        (2, "b", 0, timestamp_at(4)),
        (3, "b", 0, timestamp_at(5)),
    )
    for bodies, seconds in (
        ([make_lookup_body("b")], 5),
        ([], 0),
        ([make_lookup_body("a")], 0),
    ):
        append_requests(make_requests(spark, bodies, seconds).coalesce(1), queue)

    def start_service(storage, endpoint=endpoint):
        requests = read_request_stream(spark, queue, files_per_portion=1)
        table = LakeTable(lake.stream, "shop.items")
        return activation.serve_tenant_feed(table, requests, endpoint, storage)

    with pytest.raises(StreamingQueryException, match="task lost on purpose"):
        start_service(home, replace(endpoint, task_failures=2)).awaitTermination()
    crash_and_restart(start_service, home)
    assert sorted(
        collect_tuples(home.appended(activation.POSTS).read(), "record_id")
    ) == [(1,), (1,), (3,)]
    idempotency_keys = [key for key, _ in endpoint.posts()]
    assert len(idempotency_keys) > len(set(idempotency_keys)) == 3


def test_lookups_wait_for_row_backlog_across_crash(spark, home, queue, tmp_path):
    lake = ParquetSourceFolder(
        spark, tmp_path / "lake", ITEM_SCHEMA, maxFilesPerTrigger=1
    )
    for seconds in (9, 2, 5, 1):
        lake.add((seconds, "a", 0, timestamp_at(seconds)))
    append_requests(make_requests(spark, [make_lookup_body("a")], 5), queue)

    def start_service(storage):
        table = LakeTable(lake.stream, "shop.items")
        return index.serve_lookups(table, read_request_stream(spark, queue), storage)

    crash_and_restart(start_service, home)
    answers = home.appended(index.LOOKUP_ANSWERS).read()
    assert sorted(collect_tuples(answers, "request_id", "record_id")) == [
        (5, 1),
        (5, 2),
        (5, 5),
    ]
    assert len(home.folder("tenant_index").child_names()) == 4


def test_running_filter_buffers_rows_until_control_stream_catches_up(
    spark, home, tmp_path
):
    def read_stream(name, schema):
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        return reader.parquet(f"{tmp_path}/landed-*/{name}")

    # Stage both inputs so they become visible atomically while the service is running.
    (tmp_path / "staged").mkdir()
    lake = ParquetSourceFolder(spark, tmp_path / "staged/lake", ITEM_SCHEMA)
    lake.add(
        (1, "a", 0, timestamp_at(2)),
        (2, "c", 0, timestamp_at(4)),
        (3, "c", 0, timestamp_at(5)),
        (4, "c", 0, timestamp_at(10)),
    )
    control = ParquetSourceFolder(spark, tmp_path / "staged/control", ACTIVATION_SCHEMA)
    for tenant, seconds in (("a", 1), ("b", 5), ("c", 5)):
        control.add((tenant, timestamp_at(seconds)))
    table = LakeTable(read_stream("lake", ITEM_SCHEMA), "t")
    storage = replace(home, trigger_ms=100)
    query = activation.serve_active_rows(
        table, read_stream("control", ACTIVATION_SCHEMA), storage
    )
    active_rows = home.appended(activation.ACTIVE_ROWS)
    deadline = time.monotonic() + 120
    try:
        while not active_rows.batch_ids():
            assert query.isActive and time.monotonic() < deadline
        (tmp_path / "staged").rename(tmp_path / "landed-1")
        while (4,) not in collect_tuples(active_rows.read(), "record_id"):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        query.stop()
    assert sorted(collect_tuples(active_rows.read(), "record_id")) == [(1,), (3,), (4,)]


def test_endpoint_health_counts_posts_once_despite_crash_and_late_duplicates(
    spark, home, tmp_path
):
    delivery_log = ParquetSourceFolder(spark, tmp_path / "log", DELIVERY_LOG_SCHEMA)

    def start_service(storage):
        return monitoring.serve_endpoint_health(
            delivery_log.stream, storage, "1 hour", "1 hour"
        )

    delivery_log.add(
        (1, 1, "a", timestamp_at(0), 429, 5),
        (2, 1, "a", timestamp_at(10**7), 200, None),
    )
    crash_and_restart(start_service, home)
    delivery_log.add(
        (1, 1, "a", timestamp_at(0), 429, 5), (1, 2, "a", timestamp_at(1), None, 9)
    )
    start_service(home).awaitTermination()
    metrics = sorted(collect_tuples(monitoring.endpoint_health_table(home).read()))
    assert [row[1:] for row in metrics] == [
        (2, 0, 1, 0, 1, 0, 9),
        (1, 1, 0, 0, 0, 0, None),
    ]


def test_buffers_persist_across_restarts_and_flush_on_size_or_timeout(
    spark, home, tmp_path
):
    lake = ParquetSourceFolder(spark, tmp_path / "lake", ITEM_SCHEMA)
    table = LakeTable(lake.stream, "shop.items")

    def run_and_collect_batches(now_seconds, **ids_by_tenant):
        if ids_by_tenant:
            lake.add(
                *[
                    (n, tenant, 0, timestamp_at(0))
                    for tenant, ids in ids_by_tenant.items()
                    for n in ids
                ]
            )
        buffering.serve_batches(
            table, home, 3, 1_000, lambda: now_seconds
        ).awaitTermination()
        payloads = collect_tuples(buffering.emitted_batches(home), "payload")
        return sorted(
            sorted(row["record_id"] for row in json.loads(payload))
            for (payload,) in payloads
        )

    assert run_and_collect_batches(0, a=[1, 2], b=[7]) == []
    assert run_and_collect_batches(0.5, a=[3, 3], b=[8]) == [[1, 2, 3]]
    assert run_and_collect_batches(1) == [[1, 2, 3], [7, 8]]
    assert run_and_collect_batches(1.5) == [[1, 2, 3], [3], [7, 8]]
    assert buffering.buffered_rows(home).isEmpty()


def test_buffered_batches_are_reposted_identically_after_failure(spark, home, tmp_path):
    lake = ParquetSourceFolder(spark, tmp_path / "lake", ITEM_SCHEMA)
    endpoint = RecordingEndpoint(tmp_path / "p")

    def start_service(storage, endpoint=endpoint):
        destination = Destination(endpoint, batch_size=2)
        return buffering.serve_pushes(
            LakeTable(lake.stream, "t"), destination, storage, 10**9
        )

    lake.add(*[(n, "a", 0, timestamp_at(0)) for n in (1, 2, 3)])
    with pytest.raises(StreamingQueryException, match="task lost on purpose"):
        start_service(home, replace(endpoint, task_failures=2)).awaitTermination()
    crash_and_restart(start_service, home)
    lake.add((4, "a", 0, timestamp_at(0)))
    start_service(home).awaitTermination()
    posted_batches = [
        [row["record_id"] for row in json.loads(payload)]
        for _, payload in set(endpoint.posts())
    ]
    assert sorted(posted_batches) == [[1, 2], [3, 4]]
    assert collect_tuples(serving.read_delivery(home).receipts, "delivered") == [
        (True,),
        (True,),
    ]


def test_replaying_empty_input_produces_empty_table(spark):
    empty_df = make_dataframe(spark, [], ACTIVATION_SCHEMA)
    replay = Replay(empty_df, "activated_at")
    control = replay.stream(empty_df, "activated_at")
    storage = replay.run(
        lambda storage: activation.serve_active_tenants(control, storage)
    )
    assert activation.active_tenants_table(storage).read().isEmpty()


def test_running_service_flushes_idle_tenant(spark, home, tmp_path):
    lake = ParquetSourceFolder(spark, tmp_path / "lake", ITEM_SCHEMA)
    lake.add((1, "a", 0, timestamp_at(0)))
    query = buffering.serve_batches(
        LakeTable(lake.stream, "t"), replace(home, trigger_ms=200)
    )
    try:
        deadline = time.monotonic() + 120
        while not query.recentProgress or buffering.emitted_batches(home).isEmpty():
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        query.stop()
    assert collect_tuples(buffering.emitted_batches(home), "tenant_id", "n_rows") == [
        ("a", 1)
    ]


def test_replayed_micro_batch_is_indexed_once_and_fetch_returns_all_rows(
    spark, home, tmp_path
):
    lake = ParquetSourceFolder(spark, tmp_path / "lake", ITEM_SCHEMA)
    table = LakeTable(lake.stream, "shop.items")
    row = (1, "a", 5, timestamp_at(0))
    for _ in range(2):
        lake.add(row, (2, "A", 6, timestamp_at(0)), (3, None, 7, timestamp_at(0)))
        crash_and_restart(
            lambda storage: index.serve_tenant_index(table, storage), home
        )
    assert collect_tuples(index.TenantIndex(table, home).fetch("a")) == [row, row]


def test_keeps_earliest_activation_when_it_arrives_late(spark, home, tmp_path):
    control = ParquetSourceFolder(spark, tmp_path / "control", ACTIVATION_SCHEMA)
    for seconds in (5, 1, 9):
        control.add(("a", timestamp_at(seconds)), (None, timestamp_at(0)))
        activation.serve_active_tenants(control.stream, home).awaitTermination()
    assert collect_tuples(activation.active_tenants_table(home).read()) == [
        ("a", timestamp_at(1))
    ]


def test_upsert_ignores_stale_versions_and_quarantines_null_keys(spark, home, tmp_path):
    schema = "record_id long, tenant_id string, item long, updated_at timestamp_ntz"
    lake = ParquetSourceFolder(spark, tmp_path / "lake", schema)
    table = LakeTable(lake.stream, "shop.items")
    latest_row = (2, "a", 1, timestamp_at(9))
    null_key_rows = [(5, None, 1, timestamp_at(99)), (6, "a", None, None)]
    for rows in (
        [latest_row, null_key_rows[0]],
        [(1, "a", 1, timestamp_at(9)), (3, "a", 1, None), null_key_rows[1]],
    ):
        lake.add(*rows)
        upserts.serve_current_rows(table, "item", home).awaitTermination()
    assert collect_tuples(upserts.current_rows_table(table, "item", home).read()) == [
        latest_row
    ]
    assert bag(home.appended(upserts.QUARANTINE).read()) == bag(null_key_rows)


def test_receipt_stays_delivered_after_later_failed_attempt(spark, home, tmp_path):
    delivery_log = ParquetSourceFolder(spark, tmp_path / "log", DELIVERY_LOG_SCHEMA)
    receipt_states = []
    for attempt, status in ((1, 500), (3, None), (2, 200), (4, 500)):
        delivery_log.add((1, attempt, "a", timestamp_at(attempt), status, None))
        upserts.serve_logged_receipts(delivery_log.stream, home).awaitTermination()
        receipt_states += collect_tuples(
            upserts.logged_receipts_table(home).read(), "attempts", "outcome"
        )
    assert receipt_states == [
        (1, "pending"),
        (3, "failed"),
        (3, "delivered"),
        (4, "delivered"),
    ]
