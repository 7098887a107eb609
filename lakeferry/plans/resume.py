"""A resumable export in which each rerun posts only the payloads that are still undelivered."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeferry.operators.latest import latest_per_key
from lakeferry.plans.export import build_answered_payloads, request_outcomes
from lakeferry.sinks.batch_tables import MergedTable
from lakeferry.sinks.posting import (
    Delivery,
    Destination,
    post_payloads,
    with_payload_key,
)
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import Folder, materialize_if_needed, write_table

MAX_RUNS = 4

_PAYLOAD_KEY_COLUMNS = ["tenant_id", "batch_no"]


class ResumableExport:
    """Keeps all state in `output`, so any process can resume without the requests or the table.

    `payloads` is written once, before anything is posted. `receipts` has one row per payload, with
    `runs` and `attempts` accumulated across all runs.
    """

    def __init__(
        self, spark: SparkSession, destination: Destination, output: str
    ) -> None:
        self._destination = destination
        self._output = Folder(spark, output)
        self._payloads = self._output.child("payloads")
        self._receipts = MergedTable(
            self._output.child("receipts"),
            lambda df: latest_per_key(df, _PAYLOAD_KEY_COLUMNS, ["runs"]),
        )

    def is_prepared(self) -> bool:
        return self._payloads.is_committed()

    def prepare(self, requests: DataFrame, table: LakeTable) -> None:
        """Write the payloads. They cannot be replaced, as receipts may already reference them."""
        if self.is_prepared():
            raise FileExistsError(f"{self._output.path} already holds an export.")
        outcomes_path = self._output.child("outcomes").path
        outcomes = write_table(
            request_outcomes(requests, table), outcomes_path, replace=True
        )
        payloads = build_answered_payloads(
            outcomes, table, self._destination.batch_size
        )
        write_table(
            with_payload_key(payloads, uuid.uuid4().hex),
            self._payloads.path,
            replace=True,
        )

    def deliver(self, max_runs: int = MAX_RUNS) -> Delivery:
        """Post undelivered payloads, retrying until none remain or `max_runs` is reached."""
        if max_runs < 1:
            raise ValueError(f"Need at least one run, not {max_runs}.")
        if not self.is_prepared():
            raise FileNotFoundError(
                f"No payloads have been prepared in {self._output.path}."
            )
        payloads = self._output.spark.read.parquet(self._payloads.path)
        last_run = self._receipts.last_batch_id() or 0
        delivery = Delivery(self._receipts.read()) if last_run else None
        for run in range(last_run + 1, last_run + max_runs + 1):
            if delivery and delivery.undelivered().isEmpty():
                break
            receipts = self._post(_get_pending_payloads(payloads, delivery)).withColumn(
                "runs", lit(run)
            )
            self._receipts.merge(receipts, run)
            delivery = Delivery(self._receipts.read(receipts.schema))
        return delivery

    def _post(self, pending: DataFrame) -> DataFrame:
        destination = self._destination
        receipts = post_payloads(
            pending, destination.endpoint, destination.retry, col("tried")
        )
        return receipts.drop("payload", "tried")


def _get_pending_payloads(payloads: DataFrame, delivery: Delivery | None) -> DataFrame:
    """Return the undelivered payloads, with the number of previous attempts in `tried`."""
    if delivery is None:
        return payloads.withColumn("tried", lit(0))
    failed = delivery.undelivered().select(
        *_PAYLOAD_KEY_COLUMNS, col("attempts").alias("tried")
    )
    # Materialize the failures so Spark knows their size and can avoid shuffling the payloads.
    return payloads.join(materialize_if_needed(failed, "failed"), _PAYLOAD_KEY_COLUMNS)
