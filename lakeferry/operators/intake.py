"""Parse and validate raw requests into typed columns.

Each function takes a batch or streaming DataFrame with a `body` column and adds columns row by
row. A malformed body never raises an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    inline,
    length,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
)

from lakeferry import tuning
from lakeferry.functions import request_text
from lakeferry.functions.columns import evaluate_once
from lakeferry.functions.request_text import REFUSED, TENANT_LOOKUP, UNSUPPORTED
from lakeferry.functions.vocabulary import Vocabulary
from lakeferry.sources.lake import LakeTable

ROW = "row"
AGGREGATE = "aggregate"
DISTINCT = "distinct"

CLAUSES = ("kind", "tenant_id", "days", "select_items", "sort_keys", "row_limit")

_MAX_LIMIT_DIGITS = 9


def decode(requests: DataFrame) -> DataFrame:
    """Add `query_text`, and set `problem` to `malformed` or `no_query` where it is null."""
    body = col("body")
    decode_error = when(
        col("query_text").isNull(), request_text.classify_envelope_error(body)
    )
    return (
        tuning.ensure_parallelism(requests)
        .withColumn("_query", request_text.extract_query_field(body))
        .withColumn("query_text", evaluate_once(request_text.query_text(col("_query"))))
        .withColumn("problem", decode_error)
        .drop("_query")
    )


def classify(requests: DataFrame, patterns: request_text.RequestPatterns) -> DataFrame:
    """Decode requests and add `request_type`. A pattern match does not mean it is safe to run."""
    request_type = evaluate_once(patterns.request_type(col("query_text")))
    return decode(requests).withColumn("request_type", request_type)


def extract_tenant_ids(
    requests: DataFrame, patterns: request_text.RequestPatterns
) -> DataFrame:
    """Add `tenant_id` for lookups, and a rejection reason in `export_reason` for other requests."""
    tenant = evaluate_once(patterns.lookup_tenant(col("query_text")))
    return (
        decode(requests)
        .withColumn("tenant_id", tenant)
        .withColumn(
            "export_reason", _export_reject_reason(col("tenant_id").isNotNull())
        )
        .drop("query_text", "problem")
    )


def lookups(requests: DataFrame, patterns: request_text.RequestPatterns) -> DataFrame:
    """Return only the lookup requests, replacing `body` with `tenant_id`."""
    parsed = extract_tenant_ids(requests, patterns)
    return parsed.where(col("tenant_id").isNotNull()).drop("body", "export_reason")


def validate(requests: DataFrame, table: LakeTable) -> DataFrame:
    """Classify requests and validate their clauses against the table schema.

    Adds the `CLAUSES` columns, which are complete for the kinds that query mode supports: `row`,
    `aggregate` and `distinct`. `export_reason` and `query_reason` hold each mode's rejection reason.
    """
    clauses = table.forms.clauses(col("query_text"), col("request_type"))
    tenant, days, limit, sort_keys, select_items = (
        col("_clauses")[index] for index in range(5)
    )
    parsed_clauses = struct(
        nullif(tenant, lit("")).alias("tenant_id"),
        nullif(days, lit("")).cast("int").alias("days"),
        request_text.select_items(select_items).alias("select_items"),
        request_text.parse_order_keys(sort_keys).alias("sort_keys"),
        when(length(limit).between(1, _MAX_LIMIT_DIGITS), limit.cast("int")).alias(
            "row_limit"
        ),
    )
    is_lookup = col("request_type") == TENANT_LOOKUP
    kind = when(
        length(limit) <= _MAX_LIMIT_DIGITS, _query_kind(table.vocabulary, is_lookup)
    )
    query_reason = coalesce(
        "problem",
        when(col("request_type") == UNSUPPORTED, UNSUPPORTED),
        when(col("kind").isNull(), REFUSED),
    )
    return (
        classify(requests, table.forms)
        .withColumn("_clauses", evaluate_once(clauses))
        .select("*", inline(array(parsed_clauses)))
        .withColumn("kind", evaluate_once(kind))
        .withColumns(
            {
                "export_reason": _export_reject_reason(is_lookup),
                "query_reason": query_reason,
            }
        )
        .drop("_clauses", "problem")
    )


def dead_letters(requests: DataFrame, table: LakeTable) -> DataFrame:
    """Return requests rejected by at least one mode, with both reasons and the original body."""
    return (
        validate(requests, table)
        .where(coalesce("export_reason", "query_reason").isNotNull())
        .select("request_id", "body", "export_reason", "query_reason")
    )


def _export_reject_reason(is_lookup: Column) -> Column:
    return coalesce("problem", when(~is_lookup, UNSUPPORTED))


def _query_kind(vocabulary: Vocabulary, is_lookup: Column) -> Column:
    select_items = col("select_items")
    sort_keys = col("sort_keys")

    def selects_unique_subset(allowed: Iterable[str]) -> Column:
        return size(
            array_intersect(select_items, _list_item_literals(allowed))
        ) == size(select_items)

    selects_columns = selects_unique_subset(["*"]) | selects_unique_subset(
        vocabulary.columns
    )
    is_unordered = size(sort_keys) == 0
    has_valid_sort_keys = (
        size(array_except(sort_keys, _list_item_literals(vocabulary.sort_keys))) == 0
    )
    is_unordered_lookup = is_lookup & is_unordered
    is_single_distinct = (size(select_items) == 1) & selects_unique_subset(
        vocabulary.distincts
    )
    return (
        when(selects_columns & (is_unordered | has_valid_sort_keys), ROW)
        .when(
            is_unordered_lookup & selects_unique_subset(vocabulary.aggregates),
            AGGREGATE,
        )
        .when(is_unordered_lookup & is_single_distinct, DISTINCT)
    )


def _list_item_literals(items: Iterable[str]) -> Column:
    """Build an array literal of the items that can appear in a comma-separated list."""
    joined = ",".join(item for item in items if "," not in item)
    return array_remove(split(lit(joined), ","), "")
