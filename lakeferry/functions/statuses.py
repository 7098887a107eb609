"""Classify logged HTTP status codes. A null status indicates an I/O error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

STATUS_CLASSES = ("ok", "throttled", "server_error", "io_error", "other")


def is_accepted(status: Column) -> Column:
    """Return true for a 2xx status and false for anything else, including null."""
    return coalesce(status.between(200, 299), lit(False))


def status_class(status: Column) -> Column:
    """Map an HTTP status code to one of `STATUS_CLASSES`."""
    return (
        when(status.isNull(), "io_error")
        .when(is_accepted(status), "ok")
        .when(status == 429, "throttled")
        .when(status >= 500, "server_error")
        .otherwise("other")
    )
