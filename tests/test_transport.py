"""Tests for the retry loop and HTTP connection that run without network access."""

from __future__ import annotations

import http.client
import io
import threading

import pyarrow as pa
import pytest

from lakeferry.sinks import transport
from lakeferry.sinks.endpoints import HttpEndpoint
from lakeferry.sinks.transport import PayloadSender, Reply, RetryPolicy

HTTP_DATE = "Tue, 01 Jul 2025 00:05:00 GMT"


class RecordingTransport:
    def __init__(self, replies):
        self.replies = iter(replies)
        self.posts = []
        self.waits = []
        self.closed = False

    def send(self, request):
        self.posts.append(request)
        reply = next(self.replies)
        if isinstance(reply, Exception):
            raise reply
        return Reply(*reply) if isinstance(reply, tuple) else Reply(reply)

    def pause(self, milliseconds):
        self.waits.append(milliseconds)

    def close(self):
        self.closed = True


@pytest.mark.parametrize(
    ("replies", "waits", "last_status", "delivered"),
    [
        ([204], [], 204, True),
        ([500, 503, 200], [1_000, 2_000], 200, True),
        ([(429, "7"), 200], [7_000], 200, True),
        ([(429, "0"), (503, "9"), 299], [0, 2_000], 299, True),
        ([(429, HTTP_DATE), (429, "1.5"), 429], [2_000, 4_000], 429, False),
        ([400, 301, 199], [1_000, 2_000], 199, False),
        (
            [500, http.client.BadStatusLine(""), TimeoutError()],
            [1_000, 2_000],
            None,
            False,
        ),
    ],
)
def test_retries_and_backoff_depend_on_response(replies, waits, last_status, delivered):
    conn = RecordingTransport(replies)
    result = PayloadSender(lambda: conn, RetryPolicy(), {}, 1).deliver(conn, b"[]")
    assert result[:4] == (len(replies), last_status, delivered, sum(waits))
    assert (result[4] is None) == (last_status is not None)
    assert conn.waits == waits


def test_retries_stop_when_delay_exceeds_max_wait():
    conn = RecordingTransport([(429, "60"), (429, "61")])
    policy = RetryPolicy(max_wait_ms=60_000)
    assert PayloadSender(lambda: conn, policy, {}, 1).deliver(conn, b"[]")[:4] == (
        2,
        429,
        False,
        60_000,
    )


def test_connections_are_released_during_backoff():
    accepted = threading.Event()

    class BlockingBackoffConnection(transport.ScriptedConnection):
        def send(self, request):
            if request.body == b"[1]":
                accepted.set()
            return Reply(200 if accepted.is_set() else 503)

        def pause(self, milliseconds):
            assert accepted.wait(timeout=20)

    bodies = pa.array([b"[0]"] * 5 + [b"[1]"])
    nulls = pa.nulls(6)
    batch = (bodies, nulls, pa.array([0] * 6), nulls)
    [results] = PayloadSender(
        BlockingBackoffConnection, RetryPolicy(), {}, connections=2
    ).deliver_all(iter([batch]))
    assert all(results.field("delivered").to_pylist())


def test_fail_fast_stops_on_client_error_but_retries_throttling():
    conn = RecordingTransport([429, 408, 404])
    policy = RetryPolicy(9, retry_client_errors=False)
    assert PayloadSender(lambda: conn, policy, {}, 1).deliver(conn, b"[]")[:3] == (
        3,
        404,
        False,
    )


def test_attempt_count_resumes_across_runs_but_backoff_resets():
    conn = RecordingTransport([500, 200])
    result = PayloadSender(lambda: conn, RetryPolicy(), {}, 1).deliver(
        conn, b"[]", "key", 6
    )
    assert [request.attempt for request in conn.posts] == [7, 8]
    assert (result[0], conn.waits) == (8, [1_000])


def test_requests_run_concurrently_and_preserve_result_order():
    barrier = threading.Barrier(4, timeout=30)
    connections = []

    class EchoTransport(RecordingTransport):
        def send(self, request):
            barrier.wait()
            return Reply(int(request.body))

    def connect():
        connections.append(EchoTransport([]))
        return connections[-1]

    statuses = list(range(200, 240))
    batch = (pa.array([str(status).encode() for status in statuses]),)
    results = list(
        PayloadSender(connect, RetryPolicy(), {}, 4).deliver_all(iter([batch, batch]))
    )
    assert [
        result_batch.field("last_status").to_pylist() for result_batch in results
    ] == [statuses, statuses]
    assert [conn.closed for conn in connections] == [True] * 4


class FakeSocket:
    """In-memory replacement for the sockets used by `http.client`."""

    def __init__(self, responses):
        self.responses = iter(responses)
        self.sent = b""
        self.opened = []
        self.hung_up = False

    def open(self, address, *_):
        self.opened.append(address)
        return self

    def sendall(self, data):
        self.sent += data

    def makefile(self, *_):
        return io.BytesIO(next(self.responses))

    def close(self, *_):
        pass

    settimeout = setsockopt = close


def test_http_requests_reuse_connection_and_reconnect_after_disconnect(monkeypatch):
    success_response = b"HTTP/1.1 204 No Content\r\n\r\n"
    throttled_response = (
        b"HTTP/1.1 429 Slow\r\nRetry-After: 3\r\nContent-Length: 2\r\n\r\nno"
    )
    sock = FakeSocket([throttled_response, b"", success_response, success_response])
    sleep_calls = []
    monkeypatch.setattr(http.client.socket, "create_connection", sock.open)
    monkeypatch.setattr(transport, "_is_readable", lambda _: sock.hung_up)
    monkeypatch.setattr(transport.time, "sleep", sleep_calls.append)
    # The host and token are dummy values.
    endpoint = HttpEndpoint(
        "http://receiver.invalid:81/in?v=1", {"Authorization": "Bearer test"}
    )
    sender = endpoint.courier(RetryPolicy())
    conn = sender.connect()

    assert sender.deliver(conn, '["é"]'.encode(), "k1") == (3, 204, True, 5_000, None)
    assert (sleep_calls, sock.opened) == ([3, 2], [("receiver.invalid", 81)] * 2)
    for fragment in (
        "POST /in?v=1 HTTP/1.1",
        "Content-Type: application/json",
        "Content-Length: 6",
    ):
        assert sock.sent.decode().count(fragment) == 3
    for fragment in ("Idempotency-Key: k1", "Authorization: Bearer test", '["é"]'):
        assert sock.sent.decode().count(fragment) == 3

    sock.hung_up = True
    assert sender.deliver(conn, b"[]")[:3] == (1, 204, True)
    assert len(sock.opened) == 3


@pytest.mark.parametrize(
    "url", ["", "receiver.invalid", "ftp://receiver.invalid", "http://u:p@h"]
)
def test_endpoint_rejects_invalid_url(url):
    with pytest.raises(ValueError, match="http or https URL"):
        HttpEndpoint(url)
