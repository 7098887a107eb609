"""Fixed clock, input helpers and error logging shared by the built-in queries."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from lakeferry.operators import intake
from lakeferry.sinks.endpoints import ScriptedEndpoint
from lakeferry.sinks.posting import Delivery, DeliveryError, Destination
from lakeferry.sources.dataset import Dataset

# Freeze the current time so that results are deterministic for the same input tables.
NOW = datetime(2025, 7, 1)

_log = logging.getLogger(__name__)


def stored_lookups(data: Dataset) -> DataFrame:
    return intake.lookups(data.requests(), data.forms())


def scripted_destination(data: Dataset, archive: bool = True) -> Destination:
    return Destination(ScriptedEndpoint(data.replies()), archive=archive)


def log_errors_and_get_receipts(delivery: Delivery) -> DataFrame:
    """Log any delivery error that a production run would raise, then return the receipts."""
    try:
        delivery.raise_if_incomplete()
    except DeliveryError as exc:
        _log.error("Delivery failed: %s", exc)
    return delivery.receipts
