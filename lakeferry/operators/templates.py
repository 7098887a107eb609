"""Group trusted senders' requests into templates, so that one SQL query serves many requests.

Requests that differ only in tenant and limit share a template, which is evaluated for all of their
tenants at once. Any other statement is standalone: it gets its own template and is evaluated once,
however many requests repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    isnull,
    sha2,
    shiftleft,
    shiftright,
    when,
)

from lakeferry.functions.columns import column, evaluate_once
from lakeferry.functions.json_forms import to_named_json
from lakeferry.operators.groups import POSITION
from lakeferry.operators.joins import broadcast_if_small, join_summary
from lakeferry.operators.views import LIMIT, TIERS, VIEW, effective_limit
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize_if_needed

TEMPLATE = ("statement", "items", "condition", "keys")

# Window functions and DISTINCT change meaning when tenants are combined. Comments can hide clauses.
_CROSS_ROW_PATTERN = r"(?i)\A(?:DISTINCT|ALL)\b|\bOVER\b|--|/\*"

# Sort keys that reference a select item, by ordinal or by its own alias, also change meaning.
_ORDINAL_SORT_PATTERN = r"(?i)(?:\A|,)\s*+(?:\d++|ALL)(?:[\s,]|\z)"
_SELF_ALIASING_PATTERN = r"""(?i)`|[)\]'"]\w|explode|inline|stack|json_tuple"""


def assign_templates(requests: DataFrame, table: LakeTable) -> DataFrame:
    """Assign each classified request its view, limit, `template_id` and `TEMPLATE` columns.

    A template has either a standalone `statement` or the other three clauses. If Spark would reject
    a request's limit, `fault` holds the error class.
    """
    clauses = table.forms.single_tenant_clauses(
        column("query_text"), column("request_type")
    )
    tenant, condition, limit, sort_keys, select_items = (
        get("clauses", index) for index in range(5)
    )
    is_standalone = (
        isnull("clauses")
        | concat_ws(" ", select_items, sort_keys).rlike(_CROSS_ROW_PATTERN)
        | sort_keys.rlike(_ORDINAL_SORT_PATTERN)
        | (sort_keys != "") & select_items.rlike(_SELF_ALIASING_PATTERN)
        | limit.rlike(r"\A0++\z")
    )
    is_limit_too_large = ~is_standalone & (limit != "") & limit.try_cast("int").isNull()
    parsed_columns = {
        "tenant_id": tenant,
        "items": select_items,
        "condition": condition,
        "keys": sort_keys,
    }
    return (
        requests.withColumn("clauses", evaluate_once(clauses))
        .select(
            "request_id",
            when(is_standalone, column("query_text")).alias("statement"),
            *(
                when(~is_standalone, text).alias(name)
                for name, text in parsed_columns.items()
            ),
            effective_limit(when(~is_standalone, limit.try_cast("int"))).alias(LIMIT),
            when(is_limit_too_large, "INVALID_LIMIT_LIKE_EXPRESSION.DATA_TYPE").alias(
                "fault"
            ),
        )
        .withColumn("template_id", sha2(to_named_json(TEMPLATE), 256))
        .withColumn(VIEW, concat_ws("|", "tenant_id", "template_id"))
    )


def is_whole_statement(view: Column) -> Column:
    """Return whether a view from `assign_templates` is a standalone statement, with no tenant."""
    return ~view.contains("|")


def assign_answer_ids(requests: DataFrame) -> DataFrame:
    """Add `answer_id`: the lowest request id per standalone statement, else the request's own."""
    standalone_requests = requests.where("statement IS NOT NULL")
    answer_ids = standalone_requests.groupBy(VIEW).agg(
        F.min("request_id").alias("answer_id")
    )
    joined = join_summary(requests.drop(*TEMPLATE), answer_ids, [VIEW], "left")
    return joined.withColumn("answer_id", coalesce("answer_id", "request_id"))


def densify_positions(results: DataFrame) -> DataFrame:
    """Convert stored `monotonically_increasing_id` values to consecutive positions per view.

    These ids hold the partition id in the upper bits and the row's offset in the lower 33 bits.
    """
    with_origin = results.withColumn("_origin", shiftleft(shiftright(POSITION, 33), 33))
    preceding_rows = F.sum("count").over(
        Window.partitionBy(VIEW).orderBy("_origin")
    ) - column("count")
    gaps = (
        with_origin.groupBy(VIEW, "_origin")
        .count()
        .select(VIEW, "_origin", (column("_origin") - preceding_rows).alias("_gap"))
        .where("_gap > 0")
    )
    joined = with_origin.join(
        broadcast_if_small(materialize_if_needed(gaps, "gaps")),
        [VIEW, "_origin"],
        "left",
    )
    return joined.selectExpr(
        VIEW, TIERS, f"{POSITION} - nvl(_gap, 0) AS {POSITION}", "row_json"
    )
