"""Executor-side delivery logic: HTTP connections and the retry loop."""

from __future__ import annotations

import http.client
import json
import re
import selectors
import socket
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from queue import SimpleQueue
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_TYPE = pa.struct(
    {
        "attempts": pa.int32(),
        "last_status": pa.int32(),
        "delivered": pa.bool_(),
        "wait_ms": pa.int64(),
        "error": pa.string(),
    }
)

_WHOLE_SECONDS = re.compile("[0-9]{1,9}")

# Limit on in-flight payloads per connection, including those waiting for a retry.
_OPEN_PAYLOADS_PER_CONNECTION = 8


class Post(NamedTuple):
    """A single POST attempt. `context` is metadata that the endpoint attached to the payload."""

    body: bytes
    headers: Mapping[str, str]
    attempt: int
    context: str | None


class Reply(NamedTuple):
    """An HTTP status code and raw Retry-After header. The status is None after an I/O error."""

    status: int | None
    retry_after: str | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limits and backoff settings for posting a payload.

    Attributes:
        max_attempts: Maximum number of attempts, including the first.
        base_wait_ms: The backoff after attempt n is n times this value, doubled after a 429. If a
            429 has a Retry-After header in whole seconds, that delay is used instead.
        retry_client_errors: If false, do not retry 4xx responses other than 408 and 429.
        max_wait_ms: If set, stop retrying when the next backoff would exceed this value.
    """

    max_attempts: int = 3
    base_wait_ms: int = 1_000
    retry_client_errors: bool = True
    max_wait_ms: int | None = None

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.base_wait_ms < 0:
            raise ValueError(f"Need at least one attempt and no negative wait: {self}")

    def should_retry(self, attempt: int, reply: Reply) -> bool:
        is_client_error = 400 <= (reply.status or 0) < 500 and reply.status not in (
            408,
            429,
        )
        if attempt >= self.max_attempts or (
            is_client_error and not self.retry_client_errors
        ):
            return False
        return (
            self.max_wait_ms is None or self.wait_ms(attempt, reply) <= self.max_wait_ms
        )

    def wait_ms(self, attempt: int, reply: Reply) -> int:
        if reply.status != 429:
            return self.base_wait_ms * attempt
        if _WHOLE_SECONDS.fullmatch(reply.retry_after or ""):
            return int(reply.retry_after) * 1_000
        return 2 * self.base_wait_ms * attempt


class Connection(Protocol):
    """A connection to the endpoint. Only one thread sends on it at a time."""

    def send(self, post: Post) -> Reply:
        """Send a request. Raises OSError or http.client.HTTPException if no response arrives."""

    def pause(self, milliseconds: int) -> None:
        """Wait before the next attempt."""

    def close(self) -> None:
        """Release the connection."""


class HttpConnection:
    """A keep-alive HTTP/1.1 connection that opens lazily and does not follow redirects."""

    def __init__(self, url: str, connect_timeout: float, read_timeout: float) -> None:
        parts = urlsplit(url)
        is_https = parts.scheme == "https"
        client_class = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        self._client = client_class(parts.netloc, timeout=connect_timeout)
        self._target = urlunsplit(("", "", parts.path or "/", parts.query, ""))
        self._read_timeout = read_timeout

    def send(self, post: Post) -> Reply:
        try:
            self._ensure_open()
            self._client.request("POST", self._target, post.body, dict(post.headers))
            response = self._client.getresponse()
            response.read()
        except (OSError, http.client.HTTPException):
            self.close()
            raise
        return Reply(response.status, response.getheader("Retry-After"))

    def pause(self, milliseconds: int) -> None:
        time.sleep(milliseconds / 1_000)

    def close(self) -> None:
        self._client.close()

    def _ensure_open(self) -> None:
        # An idle socket that is readable has been closed by the peer.
        if self._client.sock and _is_readable(self._client.sock):
            self.close()
        if not self._client.sock:
            self._client.connect()
            self._client.sock.settimeout(self._read_timeout)


def _is_readable(sock: socket.socket) -> bool:
    with selectors.DefaultSelector() as selector:
        selector.register(sock, selectors.EVENT_READ)
        return bool(selector.select(timeout=0))


class ScriptedConnection:
    """A stub that never sleeps and reads replies from `Post.context`, JSON keyed by attempt."""

    def send(self, post: Post) -> Reply:
        scripted = (
            json.loads(post.context).get(str(post.attempt)) if post.context else None
        )
        if scripted is None:
            return Reply(200)
        if scripted.get("status") is None:
            raise ConnectionError("scripted I/O error")
        return Reply(**scripted)

    def pause(self, milliseconds: int) -> None:
        pass

    def close(self) -> None:
        pass


class _ConnectionPool:
    """A connection pool shared between threads. No connection is held during retry backoff."""

    def __init__(self, connections: Sequence[Connection]) -> None:
        self._connections = connections
        self._idle = SimpleQueue()
        for connection in connections:
            self._idle.put(connection)

    def send(self, post: Post) -> Reply:
        connection = self._idle.get()
        try:
            return connection.send(post)
        finally:
            self._idle.put(connection)

    def pause(self, milliseconds: int) -> None:
        self._connections[0].pause(milliseconds)

    def close(self) -> None:
        for connection in self._connections:
            connection.close()


@dataclass(frozen=True)
class PayloadSender:
    """Posts a task's payloads over a fixed-size connection pool, sequentially if the size is 1."""

    connect: Callable[[], Connection]
    policy: RetryPolicy
    headers: Mapping[str, str]
    connections: int

    def deliver_all(
        self, batches: Iterator[tuple[pa.Array, ...]]
    ) -> Iterator[pa.Array]:
        """Deliver Arrow batches of `deliver`'s last four arguments and yield receipt batches."""
        with (
            closing(
                _ConnectionPool([self.connect() for _ in range(self.connections)])
            ) as pool,
            ThreadPoolExecutor(
                self.connections * _OPEN_PAYLOADS_PER_CONNECTION
            ) as thread_pool,
        ):
            map_fn = thread_pool.map if self.connections > 1 else map
            for columns in batches:
                arguments = (values.to_pylist() for values in columns)
                yield pa.array(
                    list(map_fn(partial(self.deliver, pool), *arguments)), RECEIPT_TYPE
                )

    def deliver(
        self,
        connection: Connection,
        body: bytes,
        key: str | None = None,
        previous_attempts: int = 0,
        context: str | None = None,
    ) -> tuple:
        """Post one payload, retrying according to the policy, and return its receipt."""
        headers = {"Content-Type": "application/json", **self.headers}
        if key:
            headers["Idempotency-Key"] = key
        attempt, total_wait_ms = 0, 0
        while True:
            attempt += 1
            post = Post(body, headers, previous_attempts + attempt, context)
            try:
                reply, error = connection.send(post), None
            except (OSError, http.client.HTTPException) as exc:
                reply, error = Reply(None), f"{type(exc).__name__}: {exc}"
            delivered = 200 <= (reply.status or 0) < 300
            if delivered or not self.policy.should_retry(attempt, reply):
                return post.attempt, reply.status, delivered, total_wait_ms, error
            wait_ms = self.policy.wait_ms(attempt, reply)
            connection.pause(wait_ms)
            total_wait_ms += wait_ms
