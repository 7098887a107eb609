"""Post payloads from the executors.

Every action on a DataFrame returned here resends its payloads. Write it once and read the stored
result. Spark may still rerun a task, so delivery is at-least-once. For exactly-once semantics, a
receiver can deduplicate on the `Idempotency-Key` header, which is stable across retries.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from lakeferry import tuning
from lakeferry.functions.columns import column
from lakeferry.functions.json_forms import to_stringified_json
from lakeferry.operators.batching import BATCH_SIZE
from lakeferry.operators.groups import POSITION, number_rows
from lakeferry.sinks.endpoints import CONTEXT, EARLIER_ATTEMPTS, Endpoint
from lakeferry.sinks.transport import RECEIPT_TYPE, RetryPolicy
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import write_table


class DeliveryError(RuntimeError):
    """Raised when one or more payloads could not be delivered."""


@dataclass(frozen=True)
class Destination:
    """Delivery configuration: the endpoint, maximum rows per batch and retry policy.

    Attributes:
        archive: If true, keep the payload in every receipt; otherwise only for failed deliveries.
    """

    endpoint: Endpoint
    batch_size: int = BATCH_SIZE
    retry: RetryPolicy = RetryPolicy()
    archive: bool = True

    def deliver(self, payloads: DataFrame, receipts_path: str) -> Delivery:
        """Post the payloads and write their receipts to `receipts_path`, which must not exist."""
        return Delivery(write_table(self.post(payloads), receipts_path))

    def post(self, payloads: DataFrame, scope: str | None = None) -> DataFrame:
        """Call `post_payloads`, deriving idempotency keys from `scope` if the payloads have none.

        If `scope` is omitted, a random one makes the keys unique to this export.
        """
        if "payload_key" not in payloads.columns:
            payloads = with_payload_key(payloads, scope or uuid.uuid4().hex)
        receipts = post_payloads(payloads, self.endpoint, self.retry)
        if self.archive:
            return receipts
        return receipts.withColumn("payload", when(~col("delivered"), col("payload")))


@dataclass(frozen=True)
class Delivery:
    """A job's stored delivery receipts. Reading them does not resend any payloads."""

    receipts: DataFrame

    def undelivered(self) -> DataFrame:
        return self.receipts.where(~col("delivered"))

    def raise_if_incomplete(self) -> None:
        if n_undelivered := self.undelivered().count():
            raise DeliveryError(
                f"{n_undelivered} payloads are undelivered; see their receipts."
            )


def with_payload_key(payloads: DataFrame, scope: str) -> DataFrame:
    """Add `payload_key`, an idempotency key hashed from `scope`, the payload and its other columns.

    `scope` distinguishes exports that intentionally send the same content, such as two
    micro-batches.
    """
    metadata = to_json(
        struct(*(column(name) for name in payloads.columns if name != "payload"))
    )
    hash_input = concat_ws("\n", lit(scope), metadata, xxhash64("payload"))
    return payloads.withColumn("payload_key", sha2(hash_input, 256))


def post_payloads(
    payloads: DataFrame,
    endpoint: Endpoint,
    policy: RetryPolicy = RetryPolicy(),
    earlier_attempts: Column | None = None,
) -> DataFrame:
    """Post each row's `payload`, with its `payload_key` if present, and add receipt columns.

    The columns are `attempts` (including `earlier_attempts`), `last_status` (null after an I/O
    error), `delivered`, `wait_ms` (delay between attempts) and `error` (the last I/O error). A
    failed delivery does not fail the job. Payloads are passed to Python as Arrow batches, and only
    the receipts are returned to the JVM.
    """
    sender = endpoint.courier(policy)
    deliver_udf = arrow_udf(
        sender.deliver_all, from_arrow_type(RECEIPT_TYPE)
    ).asNondeterministic()
    key = (
        col("payload_key")
        if "payload_key" in payloads.columns
        else lit(None).cast("string")
    )
    attempt_offset = lit(0) if earlier_attempts is None else earlier_attempts
    receipt = deliver_udf(col("payload").cast("binary"), key, EARLIER_ATTEMPTS, CONTEXT)
    return (
        endpoint.attach_context(
            payloads.withColumn(EARLIER_ATTEMPTS, attempt_offset), policy
        )
        .withColumn("_receipt", receipt)
        .select(*map(column, payloads.columns), "_receipt.*")
    )


def post_rows(
    table: LakeTable, endpoint: Endpoint, scope: str | None = None
) -> DataFrame:
    """Post each row individually as stringified JSON, without retries.

    Idempotency keys are deterministic within `scope`, and duplicate rows get distinct keys.

    Returns one row per post: `record_id`, `tenant_id`, `payload`, `http_status` and `error`.
    """
    df = table.rows
    if tuning.is_small(df):
        # Small inputs have few partitions and sequential requests are slow, so add parallelism.
        df = df.repartition(tuning.task_count(df), column(table.record_id))
    payloads = number_rows(df, [table.record_id], [table.record_id]).select(
        column(table.record_id).alias("record_id"),
        table.tenant_text(),
        to_stringified_json(df.schema).alias("payload"),
        POSITION,
    )
    keyed_payloads = with_payload_key(payloads, scope or uuid.uuid4().hex)
    receipts = post_payloads(keyed_payloads, endpoint, RetryPolicy(max_attempts=1))
    status = col("last_status").alias("http_status")
    return receipts.select("record_id", "tenant_id", "payload", status, "error")
