"""HTTP and mock endpoints for payload delivery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_json,
)

from lakeferry import tuning
from lakeferry.operators.joins import join_summary
from lakeferry.sinks.transport import (
    Connection,
    PayloadSender,
    HttpConnection,
    RetryPolicy,
    ScriptedConnection,
)

EARLIER_ATTEMPTS = "_earlier_attempts"
CONTEXT = "_context"


class Endpoint(ABC):
    """Base class for endpoints that receive payloads."""

    @abstractmethod
    def courier(self, policy: RetryPolicy) -> PayloadSender:
        """Create the sender each task uses. It is pickled, so it must not hold open resources."""

    def attach_context(self, payloads: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Add the `CONTEXT` string column, which is passed to the connection on every attempt."""
        return payloads.withColumn(CONTEXT, lit(None).cast("string"))


@dataclass(frozen=True)
class HttpEndpoint(Endpoint):
    """An HTTP or HTTPS endpoint. The URL has no default because tenant data is sent to it.

    Attributes:
        headers: Headers sent with every request, for example for authorization.
        connections: Concurrent requests per task. Total concurrency at the endpoint is this value
            times the number of running tasks.
        connect_timeout, read_timeout: Timeouts in seconds.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    connect_timeout: float = 5
    read_timeout: float = 30

    def __post_init__(self) -> None:
        parts = urlsplit(self.url)
        if (
            parts.scheme not in ("http", "https")
            or not parts.hostname
            or parts.username
        ):
            raise ValueError(
                "The endpoint must be an http or https URL without credentials."
            )
        if self.connections < 1:
            raise ValueError(f"Need at least one connection, not {self.connections}.")

    def courier(self, policy: RetryPolicy) -> PayloadSender:
        connection_factory: Callable[[], Connection] = partial(
            HttpConnection, self.url, self.connect_timeout, self.read_timeout
        )
        return PayloadSender(
            connection_factory, policy, dict(self.headers), self.connections
        )


@dataclass(frozen=True)
class ScriptedEndpoint(Endpoint):
    """A dry-run endpoint that mocks only the network and records retry delays without sleeping.

    `replies` has `tenant_id`, `attempt` (1-based), `status` and `retry_after`. Each row defines the
    response to that attempt for all of the tenant's payloads. A null status simulates an I/O error,
    and a missing row defaults to HTTP 200.
    """

    replies: DataFrame

    def courier(self, policy: RetryPolicy) -> PayloadSender:
        return PayloadSender(ScriptedConnection, policy, headers={}, connections=1)

    def attach_context(self, payloads: DataFrame, policy: RetryPolicy) -> DataFrame:
        # Attach only the responses for each payload's next `max_attempts` attempts.
        attempt = col("attempt")
        attempt_offsets = sequence(
            greatest(attempt - policy.max_attempts, lit(0)), attempt - 1
        )
        entries = collect_set(struct(attempt, struct("status", "retry_after")))
        responses = (
            self.replies.where(attempt >= 1)
            .withColumn(EARLIER_ATTEMPTS, explode(attempt_offsets))
            .groupBy("tenant_id", EARLIER_ATTEMPTS)
            .agg(to_json(map_from_entries(entries)).alias(CONTEXT))
        )
        join_keys = ["tenant_id", EARLIER_ATTEMPTS]
        if tuning.fits_broadcast(self.replies):
            return payloads.join(broadcast(responses), join_keys, "left")
        return join_summary(payloads, responses, join_keys, "left")
