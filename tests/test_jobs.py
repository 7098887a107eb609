"""Test the batch jobs' posted payloads, output tables and delivery reporting."""

from __future__ import annotations

import json

import pytest

from lakeferry.plans import scheduled
from lakeferry.plans.answers import (
    get_rejected_requests,
    run_answer_export,
    run_answers,
)
from lakeferry.plans.export import run_export
from lakeferry.plans.resume import ResumableExport
from lakeferry.sinks.posting import DeliveryError, Destination
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import LakeTable
from tests.recording import RecordingEndpoint
from tests.support import (
    timestamp_at,
    bag,
    body,
    make_dataframe,
    make_items_table,
    make_lookup_body,
    make_requests,
    collect_tuples,
)


@pytest.fixture
def table(spark):
    return make_items_table(
        spark, [(n, tenant, n, timestamp_at(n)) for n, tenant in enumerate("aaaab")]
    )


def test_export_records_every_request_and_posts_each_payload_once(
    spark, table, tmp_path
):
    bodies = [
        make_lookup_body("a"),
        make_lookup_body("a", "price", "LIMIT 1"),
        make_lookup_body("b"),
        make_lookup_body("c"),
    ]
    bodies += ["{}", body("x")]
    endpoint = RecordingEndpoint(tmp_path / "posts", refused_tenant="b")
    output = str(tmp_path / "out")
    delivery = run_export(
        make_requests(spark, bodies), table, Destination(endpoint, 4), output
    )

    assert sorted(collect_tuples(spark.read.parquet(f"{output}/outcomes"))) == [
        (0, "a", "answered", 4, None),
        (1, "a", "answered", 4, None),
        (2, "b", "answered", 1, None),
        (3, "c", "unmatched", 0, bodies[3]),
        (4, None, "no_query", 0, "{}"),
        (5, None, "unsupported", 0, bodies[5]),
    ]
    assert sorted(
        collect_tuples(
            delivery.receipts, "tenant_id", "batch_no", "attempts", "delivered"
        )
    ) == [
        ("a", 0, 1, True),
        ("a", 1, 1, True),
        ("b", 0, 3, False),
    ]
    with pytest.raises(DeliveryError, match="1 payloads"):
        delivery.raise_if_incomplete()
    assert len(endpoint.posts()) == 5
    assert set(endpoint.posts()) == set(
        collect_tuples(delivery.receipts, "payload_key", "payload")
    )
    assert len({key for key, _ in endpoint.posts()}) == 3
    with pytest.raises(FileExistsError):
        run_export(make_requests(spark, bodies), table, Destination(endpoint), output)


def test_stores_only_undelivered_payloads_when_archive_disabled(spark, table, tmp_path):
    endpoint = RecordingEndpoint(tmp_path / "posts", refused_tenant="b")
    delivery = scheduled.push_table(
        table, Destination(endpoint, archive=False), str(tmp_path)
    )
    stored_payloads = dict(collect_tuples(delivery.receipts, "tenant_id", "payload"))
    assert (
        stored_payloads["a"] is None
        and json.loads(stored_payloads["b"])[0]["record_id"] == 4
    )
    assert len(endpoint.posts()) == 4


def test_resending_undelivered_payloads_reuses_idempotency_keys(spark, table, tmp_path):
    failing_endpoint = RecordingEndpoint(tmp_path / "before", refused_tenant="b")
    first = scheduled.push_table(
        table, Destination(failing_endpoint), str(tmp_path / "first")
    )
    healthy_endpoint = RecordingEndpoint(tmp_path / "after")
    second = scheduled.push_stored(
        first.receipts, Destination(healthy_endpoint), str(tmp_path / "second")
    )
    assert collect_tuples(second.receipts, "tenant_id", "attempts", "delivered") == [
        ("b", 1, True)
    ]
    assert healthy_endpoint.posts() == collect_tuples(
        first.undelivered(), "payload_key", "payload"
    )


def test_task_retry_reuses_idempotency_keys(spark, large_scale, tmp_path):
    table = make_items_table(spark, [(n, "a", n, timestamp_at(n)) for n in range(60)])
    endpoint = RecordingEndpoint(tmp_path / "posts", task_failures=1)
    requests = make_requests(spark, [make_lookup_body("a")] * 2)
    delivery = run_export(
        requests, table, Destination(endpoint, 4), str(tmp_path / "out")
    )
    delivery.raise_if_incomplete()
    assert len(endpoint.posts()) > 30 == delivery.receipts.count()
    assert bag(set(endpoint.posts())) == bag(
        delivery.receipts, "payload_key", "payload"
    )


def test_resumed_export_posts_only_undelivered_payloads(spark, table, tmp_path):
    output = str(tmp_path / "out")
    failing_endpoint = RecordingEndpoint(tmp_path / "before", refused_tenant="b")
    initial_export = ResumableExport(spark, Destination(failing_endpoint), output)
    initial_export.prepare(
        make_requests(spark, [make_lookup_body("a"), make_lookup_body("b")]), table
    )
    assert initial_export.deliver(max_runs=2).undelivered().count() == 1

    healthy_endpoint = RecordingEndpoint(tmp_path / "after")
    for _ in range(2):
        receipts = (
            ResumableExport(spark, Destination(healthy_endpoint), output)
            .deliver()
            .receipts
        )
    assert sorted(
        collect_tuples(receipts, "tenant_id", "runs", "attempts", "delivered")
    ) == [
        ("a", 1, 1, True),
        ("b", 3, 7, True),
    ]
    assert (len(failing_endpoint.posts()), len(healthy_endpoint.posts())) == (7, 1)
    assert healthy_endpoint.posts()[0] in failing_endpoint.posts()
    with pytest.raises(FileExistsError):
        initial_export.prepare(make_requests(spark, []), table)


def test_answer_export_records_rejection_reasons(spark, table, tmp_path):
    bodies = [
        make_lookup_body("a", "price", "LIMIT 1"),
        make_lookup_body("a", "count(*)"),
        make_lookup_body("a", "cost"),
        None,
    ]
    endpoint = RecordingEndpoint(tmp_path / "posts")
    output = str(tmp_path / "out")
    run_answer_export(
        make_requests(spark, bodies), table, Destination(endpoint), output
    )
    assert [payload for _, payload in endpoint.posts()] == ['[{"price":0}]']
    assert sorted(
        collect_tuples(get_rejected_requests(spark.read.parquet(f"{output}/requests")))
    ) == [
        (1, "not_rows", bodies[1]),
        (2, "refused", bodies[2]),
        (3, "malformed", None),
    ]


def test_query_and_export_modes_support_custom_schema(spark, tmp_path):
    schema = (
        "Org int, seq string, request_id string, `a.b` double, kind map<string,int>"
    )
    rows = [
        (7, "y", "r", 1.5, [("k", None)]),
        (7, "x", None, 2.5, None),
        (8, "z", "", 0.0, []),
    ]
    table = LakeTable(
        make_dataframe(spark, rows, schema), "db.t", tenant="Org", record_id="seq"
    )
    queries = [
        "SELECT request_id, a.b, kind FROM db.t WHERE org = '7' ORDER BY a.b LIMIT 1",
        "SELECT avg(a.b), count(kind) FROM db.t WHERE org = '7'",
        "SELECT DISTINCT(org) FROM db.t WHERE org = '7'",
        "SELECT count(*) FROM db.t WHERE org = '08'",
    ]
    requests = make_requests(spark, map(body, queries))
    assert sorted(
        collect_tuples(run_answers(requests, table, str(tmp_path / "answers")).rows)
    ) == [
        (0, 1, '{"request_id":"r","a.b":1.5,"kind":{"k":null}}'),
        (1, 1, '{"avg(a.b)":2.0,"count(kind)":1}'),
        (2, 1, '{"org":7}'),
        (3, 1, '{"count(*)":0}'),
    ]
    endpoint = RecordingEndpoint(tmp_path / "posts")
    run_export(requests, table, Destination(endpoint), str(tmp_path / "export"))
    [(_, payload)] = endpoint.posts()
    assert [row["seq"] for row in json.loads(payload)] == ["x", "y"] * 3


def test_rerun_does_not_duplicate_rows(spark, odd_folder, tmp_path):
    dataset = Dataset(spark, odd_folder)
    output = str(tmp_path)
    counts = []
    for _ in range(2):
        scheduled.dump_payloads(dataset.table(), output)
        scheduled.quarantine_requests(dataset.requests(), dataset.table(), output)
        scheduled.prepare_resend(
            dataset.delivery_log(), dataset.payload_rows(), dataset.table(), output
        )
        tables = ("payloads", "dead_letters", "resend")
        counts.append(
            [spark.read.parquet(f"{output}/{name}").count() for name in tables]
        )
    assert counts[0] == counts[1] and all(counts[0])
