"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeferry.queries import (
    answers,
    batches,
    encodings,
    exports,
    lookups,
    reports,
    requests,
    scans,
    services,
)

_MODULES = (
    exports,
    answers,
    services,
    scans,
    requests,
    lookups,
    batches,
    encodings,
    reports,
)


@dataclass(frozen=True)
class Query:
    """A query function and the optional reference SQL that defines its expected result."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return every public function in the query modules with its `<NAME>_SQL` constant, if any."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
