"""Audit reports on request patterns, export volume and endpoint deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    least,
    lit,
    octet_length,
    struct,
    when,
)

from lakeferry.functions.arithmetic import ceil_div, epoch_micros
from lakeferry.functions.columns import column
from lakeferry.functions.json_forms import json_array_bytes
from lakeferry.functions.request_text import MALFORMED, NO_QUERY, TENANT_LOOKUP
from lakeferry.functions.statuses import is_accepted
from lakeferry.operators import intake
from lakeferry.operators.batching import BATCH_SIZE
from lakeferry.operators.joins import join_summary
from lakeferry.operators.lookup import (
    export_outcomes,
    matched_lookups,
    tenant_sizes,
    tenant_summary,
)
from lakeferry.sources.lake import LakeTable


def request_shapes(validated: DataFrame) -> DataFrame:
    """Summarize `intake.validate` output by `request_type`, `select_list` and `order_list`."""
    return (
        validated.where(col("kind").isNotNull())
        .groupBy(
            "request_type",
            array_join("select_items", ",").alias("select_list"),
            array_join("sort_keys", ",").alias("order_list"),
        )
        .agg(
            count(lit(1)).alias("n_requests"),
            count_distinct("tenant_id").alias("n_tenants"),
            F.max("row_limit").alias("max_limit"),
        )
    )


def export_volume(
    lookups: DataFrame, table: LakeTable, size: int = BATCH_SIZE
) -> DataFrame:
    """Compute export mode's row, payload and byte counts per tenant without building payloads."""
    request_counts = lookups.groupBy("tenant_id").agg(count(lit(1)).alias("n_requests"))
    tenant_stats = tenant_summary(
        table,
        count(lit(1)).alias("n_rows"),
        F.sum(octet_length(table.row_json())).alias("n_bytes"),
    )
    rows_out = col("n_requests") * col("n_rows")
    n_payloads = ceil_div(rows_out, size)
    bytes_out = json_array_bytes(
        col("n_requests") * col("n_bytes"), rows_out, n_payloads
    )
    return (
        request_counts.join(tenant_stats, "tenant_id", "left")
        .fillna({"n_rows": 0, "n_bytes": 0})
        .withColumns(
            {"rows_out": rows_out, "n_payloads": n_payloads, "bytes_out": bytes_out}
        )
        .drop("n_bytes")
    )


def overshared_exports(validated: DataFrame, table: LakeTable) -> DataFrame:
    """Return the row lookups for which export mode sends more rows or columns than requested."""
    is_row_lookup = (col("kind") == intake.ROW) & (col("request_type") == TENANT_LOOKUP)
    items = col("select_items")
    extra_columns = F.filter(
        lit(list(table.vocabulary.columns)),
        lambda name: (items[0] != "*") & ~array_contains(items, name),
    )
    return (
        matched_lookups(validated.where(is_row_lookup), table)
        .select(
            "request_id",
            "tenant_id",
            col("n_rows").alias("rows_sent"),
            least("n_rows", "row_limit").alias("rows_asked"),
            extra_columns.alias("extra_columns"),
        )
        .where((col("rows_sent") > col("rows_asked")) | (F.size("extra_columns") > 0))
    )


def redelivered_messages(requests: DataFrame, table: LakeTable) -> DataFrame:
    """Return the messages that were delivered more than once.

    A message is `poison` if its first delivery has no query text. `surplus_rows` counts the rows
    exported by its redeliveries.
    """
    is_poison = col("outcome").isin(MALFORMED, NO_QUERY).alias("poison")
    messages = (
        export_outcomes(requests, table, tenant_sizes(table))
        .groupBy("message_id")
        .agg(
            count(lit(1)).alias("n_deliveries"),
            F.min(struct("received_at", "request_id", is_poison, "n_rows")).alias(
                "first"
            ),
            F.max("received_at").alias("last_at"),
            F.sum("n_rows").alias("rows_out"),
        )
    )
    return messages.where(col("n_deliveries") > 1).select(
        "message_id",
        col("first.request_id").alias("first_request_id"),
        "n_deliveries",
        col("first.received_at").alias("first_at"),
        "last_at",
        "first.poison",
        (col("rows_out") - col("first.n_rows")).alias("surplus_rows"),
    )


def delivery_gaps(
    lookups: DataFrame,
    table: LakeTable,
    delivery_log: DataFrame,
    payload_records: DataFrame,
) -> DataFrame:
    """Reconcile expected and actual deliveries, returning `tenant_id`, `record_id` and `finding`.

    A record is expected once a lookup for its tenant is received at or after its load time. It is
    reported as `never_posted` if no post was attempted, or `failed` if none was accepted. A record
    accepted for a tenant that doesn't own it is reported as `wrong_tenant`, or `unknown_record` if
    it is not in the table.

    `delivery_log` has one row per post attempt, and `payload_records` one per record in a payload.
    """
    latest_lookups = lookups.groupBy("tenant_id").agg(
        F.max(epoch_micros(lookups, "received_at")).alias("asked")
    )
    load_times = table.owned_rows().select(
        table.tenant_text(),
        column(table.record_id).alias("record_id"),
        epoch_micros(table.rows, table.loaded_at).alias("landed"),
    )
    tenant_records = join_summary(
        load_times, latest_lookups, ["tenant_id"], "left"
    ).selectExpr("tenant_id", "record_id", "coalesce(landed <= asked, false) AS owed")
    payloads = delivery_log.groupBy("payload_id", "tenant_id").agg(
        bool_or(is_accepted(col("status"))).alias("accepted")
    )
    posts = payload_records.join(payloads, "payload_id").select(
        "tenant_id", "record_id", "accepted"
    )

    # `owed` is null if the tenant doesn't own the record; `accepted` is null if never posted.
    discrepancies = (
        tenant_records.unionByName(posts, allowMissingColumns=True)
        .groupBy("tenant_id", "record_id")
        .agg(bool_or("owed").alias("owed"), bool_or("accepted").alias("accepted"))
        .where("owed AND accepted IS NOT TRUE OR owed IS NULL AND accepted")
    )
    known_ids = table.rows.select(column(table.record_id).alias("record_id")).distinct()
    finding = (
        when(col("accepted").isNull(), "never_posted")
        .when(col("owed"), "failed")
        .when(col("is_known"), "wrong_tenant")
        .otherwise("unknown_record")
    )
    joined = discrepancies.join(
        known_ids.withColumn("is_known", lit(True)), "record_id", "left"
    )
    return joined.select("tenant_id", "record_id", finding.alias("finding"))
