"""A fake endpoint that records every POST and can simulate a mid-task failure."""

from __future__ import annotations

import json
import sys
import uuid
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from lakeferry.sinks.endpoints import Endpoint
from lakeferry.sinks.transport import (
    PayloadSender,
    Post,
    Reply,
    RetryPolicy,
    ScriptedConnection,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class _RecordingTransport(ScriptedConnection):
    folder: Path
    refused_tenant: str | None
    task_failures: int

    def send(self, post: Post) -> Reply:
        entry = [post.headers.get("Idempotency-Key"), post.body.decode()]
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(entry))
        if TaskContext.get().attemptNumber() < self.task_failures:
            raise RuntimeError("task lost on purpose")
        return Reply(503 if f'"{self.refused_tenant}"' in entry[1] else 200)


@dataclass(frozen=True)
class RecordingEndpoint(Endpoint):
    """Returns 503 for `refused_tenant`. Each task's first `task_failures` attempts fail after a POST."""

    folder: Path
    refused_tenant: str | None = None
    task_failures: int = 0

    def courier(self, policy: RetryPolicy) -> PayloadSender:
        self.folder.mkdir(exist_ok=True)
        connect = partial(
            _RecordingTransport, self.folder, self.refused_tenant, self.task_failures
        )
        return PayloadSender(connect, policy, headers={}, connections=2)

    def posts(self) -> list[tuple[str | None, str]]:
        """Return the idempotency key and body of every recorded POST."""
        return [tuple(json.loads(path.read_text())) for path in self.folder.iterdir()]
