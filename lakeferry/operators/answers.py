"""Query mode: evaluate each request with its own select list, filter, sort order and limit.

Requests are not compiled into individual Spark queries. Their clauses are treated as data, so one
plan serves every query shape: each row's request determines which columns are sorted or serialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from lakeferry.functions.columns import column, collect_ordered_list
from lakeferry.functions.json_forms import json_member, merge_json_members, value_text
from lakeferry.operators import batching, intake
from lakeferry.operators.asks import (
    DAYS,
    ITEMS,
    KEYS,
    KIND,
    REQUEST,
    RequestUsage,
    to_request_specs,
    choose_by_name,
)
from lakeferry.operators.filters import prefilter_by_tenants
from lakeferry.operators.groups import cut_into_parts
from lakeferry.operators.joins import broadcast_if_small, join_summary
from lakeferry.operators.lanes import BUCKET, assign_buckets
from lakeferry.operators.lookup import TenantSizes
from lakeferry.operators.selection import RowSelection, with_view, candidate_size_scope
from lakeferry.operators.views import (
    LIMIT,
    ROW_NO,
    TIERS,
    VIEW,
    NumberedViews,
    aggregate_views,
)
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize_if_needed

ANSWER_SCHEMA = "request_id long, row_no long, row_json string"

_QUERY_KEY = "_question"
_DISTINCT = "_distinct_item"


class QueryMode:
    """Evaluates a set of requests against a table.

    Args:
        requests: Output of `intake.validate`. Rows with a null `kind` are skipped. This DataFrame
            is read several times, so it should be materialized.
        now: The value of CURRENT_TIMESTAMP in every request.
        sizes: Tenant sizes for `table`, for reuse when several request sets share a snapshot.
    """

    def __init__(
        self,
        requests: DataFrame,
        table: LakeTable,
        now: datetime | None = None,
        sizes: TenantSizes | None = None,
    ) -> None:
        self._table = table
        self._words = table.vocabulary
        self._asks = to_request_specs(requests)
        self._usage = RequestUsage.of(self._asks)
        self._now = now or datetime.now(timezone.utc)
        self._sizes = sizes or TenantSizes(table)

    def answers(self) -> DataFrame:
        """Return all result rows: `request_id`, 1-based `row_no` and the items as `row_json`."""
        results = []
        if self._usage.has_row_lookups or self._usage.intervals:
            selected = self._selected(self._item_columns)
            results.append(
                _select_answer_columns(selected, self._row_json.alias("row_json"))
            )
        if self._usage.among(self._words.distincts):
            results.append(self._distinct_answers())
        if self._usage.among(self._words.aggregates):
            results.append(self._aggregate_answers())
        if not results:
            return self._asks.sparkSession.createDataFrame([], ANSWER_SCHEMA).limit(0)
        return reduce(DataFrame.unionByName, results)

    def rows(self, *columns: str) -> DataFrame:
        """Return row request results: `request_id`, `row_no` and the given `columns`."""
        return _select_answer_columns(self._selected(columns), *map(column, columns))

    def distinct_values(self) -> DataFrame:
        """Return DISTINCT request results: `request_id`, `row_no`, `column_name`, `value_text`."""
        selected_item = col(ITEMS)[0]
        names = self._usage.among(self._words.distincts)
        labels = {item: lit(name.lower()) for item, name in names.items()}
        value_texts = {
            item: value_text(column(name), self._table.type_of(name))
            for item, name in names.items()
        }
        return _select_answer_columns(
            self._distinct_rows(),
            choose_by_name(selected_item, labels).alias("column_name"),
            choose_by_name(selected_item, value_texts).alias("value_text"),
        )

    def payloads(self, size: int = batching.BATCH_SIZE) -> DataFrame:
        """Batch row request results into payloads by request and tenant.

        Returns `request_id`, `tenant_id`, 0-based `batch_no`, `n_rows` and `payload`. Rows with a
        null tenant count toward the request's limit, but are omitted as they have no recipient.
        """
        batching.check_batch_size(size)
        specs = materialize_if_needed(_with_query_key(self._row_asks), "asks")
        queries = specs.drop(REQUEST).distinct()
        selection = self._selection(
            list(dict.fromkeys([self._table.tenant, *self._item_columns]))
        )
        lookup_views, recent_views = selection.numbered_apart(self._row_asks)
        batches = _lookup_batches(self._encoded(lookup_views, queries), size)
        if recent_views is not None:
            with candidate_size_scope(self._table):
                recent_rows = self._encoded(
                    recent_views, queries.where(f"{DAYS} IS NOT NULL")
                )
                batches = batches.unionByName(_recent_batches(recent_rows, size))
        request_ids = broadcast_if_small(
            specs.selectExpr(_QUERY_KEY, f"{REQUEST} AS request_id")
        )
        payloads = batching.to_payloads(batches).join(request_ids, _QUERY_KEY)
        return payloads.select(
            "request_id", "tenant_id", "batch_no", "n_rows", "payload"
        )

    @property
    def _row_asks(self) -> DataFrame:
        return with_view(self._asks.where(col(KIND) == intake.ROW).drop(KIND))

    def _selection(self, columns: Sequence[str]) -> RowSelection:
        return RowSelection(self._table, columns, self._usage, self._now, self._sizes)

    def _selected(self, columns: Sequence[str]) -> DataFrame:
        return _fan_out_to_requests(
            self._selection(columns).numbered(self._row_asks), self._row_asks
        )

    def _encoded(self, numbered_views: NumberedViews, queries: DataFrame) -> DataFrame:
        return _fan_out_to_requests(numbered_views, queries).select(
            _QUERY_KEY,
            ROW_NO,
            self._table.tenant_text(),
            self._row_json.alias("row_json"),
        )

    @cached_property
    def _summary_asks(self) -> DataFrame:
        """Non-row request specs. A tenant has one view per DISTINCT item and one for aggregates."""
        distinct_item = when(col(KIND) == intake.DISTINCT, col(ITEMS)[0])
        specs = self._asks.where(col(KIND) != intake.ROW).withColumn(
            _DISTINCT, distinct_item
        )
        return materialize_if_needed(
            specs.withColumn(VIEW, concat_ws("|", "tenant_id", _DISTINCT)), "asks"
        )

    @cached_property
    def _summaries(self) -> DataFrame:
        """The distinct `_values` or aggregates for each summary view, computed in a single scan."""
        table = prefilter_by_tenants(self._table, self._summary_asks)
        views = aggregate_views(self._summary_asks, ["tenant_id", _DISTINCT])
        views = materialize_if_needed(table.keyed(views), "views")
        aggregates = self._usage.among(self._words.aggregates)
        names = self._usage.among(self._words.distincts)
        values = [
            when(col(_DISTINCT) == item, column(name)).alias(name)
            for item, name in names.items()
        ]
        inputs = {name: when(isnull(_DISTINCT), column(name)) for name in table.columns}
        joined = table.rows.join(broadcast_if_small(views), table.tenant)
        joined = joined.withColumns(
            {**inputs, "_values": struct(*values, VIEW, LIMIT, TIERS)}
        )
        agg_exprs = (
            aggregate.expression().alias(item) for item, aggregate in aggregates.items()
        )
        summaries = joined.groupBy(_DISTINCT, "_values").agg(
            lit(True).alias("_found"), *agg_exprs
        )
        flattened = summaries.select("_values.*", _DISTINCT, *map(column, aggregates))
        return materialize_if_needed(flattened, "summaries")

    def _distinct_rows(self) -> DataFrame:
        """Return each DISTINCT request's values in its selected column, leaving the others null."""
        names = [*self._usage.among(self._words.distincts).values()]
        distinct_rows = self._summaries.where(isnotnull(_DISTINCT))
        numbered_views = NumberedViews.of(
            cut_into_parts(distinct_rows, [VIEW], names or [VIEW]), names
        )
        return _fan_out_to_requests(
            numbered_views, self._summary_asks.where(isnotnull(_DISTINCT))
        )

    @property
    def _item_columns(self) -> list[str]:
        selected_columns = self._usage.among(self._words.columns).values()
        return (
            self._table.columns if "*" in self._usage.items else list(selected_columns)
        )

    @cached_property
    def _row_json(self) -> Column:
        names = self._usage.among(self._words.columns)
        projected_json = _items_json(
            {item: json_member(item, column(name)) for item, name in names.items()}
        )
        if "*" not in self._usage.items:
            return projected_json
        return when(col(ITEMS)[0] == "*", self._table.row_json()).otherwise(
            projected_json
        )

    def _distinct_answers(self) -> DataFrame:
        names = self._usage.among(self._words.distincts)
        members = {
            item: json_member(name.lower(), column(name))
            for item, name in names.items()
        }
        return _select_answer_columns(
            self._distinct_rows(), _items_json(members).alias("row_json")
        )

    def _aggregate_answers(self) -> DataFrame:
        specs = self._summary_asks.where(isnull(_DISTINCT))
        aggregates = self._usage.among(self._words.aggregates)
        agg_rows = self._summaries.where(isnull(_DISTINCT)).select(
            VIEW, *map(column, aggregates)
        )
        members = {
            item: json_member(item, aggregate.or_empty(column(item)))
            for item, aggregate in aggregates.items()
        }
        results = join_summary(specs, agg_rows, [VIEW], "left")
        results = results.withColumn(ROW_NO, lit(1).cast("long"))
        return _select_answer_columns(results, _items_json(members).alias("row_json"))


def _lookup_batches(results: DataFrame, size: int) -> DataFrame:
    """Batch lookup results directly by row number, since each lookup has a single tenant."""
    batch_no = expr(f"({ROW_NO} - 1) div {size} AS batch_no")
    return results.groupBy(_QUERY_KEY, "tenant_id", batch_no).agg(
        expr("int(count(*)) AS n_rows"),
        collect_ordered_list("row_json", ROW_NO).alias("items"),
    )


def _recent_batches(results: DataFrame, size: int) -> DataFrame:
    tenant_rows = materialize_if_needed(
        results.where("tenant_id IS NOT NULL"), "answers"
    )
    partitions = batching.partition_for_batches(
        tenant_rows, [_QUERY_KEY, "tenant_id"], [ROW_NO], size
    )
    return batching.build_batches(
        partitions, size, batching.collect_batch_items(column("row_json"))
    )


def _with_query_key(specs: DataFrame) -> DataFrame:
    """Add a key shared by identical queries so their payloads are built only once.

    Hot queries are salted with one key per bucket to spread their posts across tasks.
    """
    keyed = specs.withColumn(_QUERY_KEY, concat_ws(" ", VIEW, LIMIT, ITEMS))
    salted, _ = assign_buckets(keyed, [_QUERY_KEY])
    digest = unhex(sha2(concat_ws(" ", _QUERY_KEY, BUCKET), 256))
    return salted.withColumn(_QUERY_KEY, digest).drop(BUCKET)


def _fan_out_to_requests(numbered_views: NumberedViews, specs: DataFrame) -> DataFrame:
    return numbered_views.hand_out(specs.drop("tenant_id", DAYS, KEYS))


def _select_answer_columns(results: DataFrame, *columns: Column | str) -> DataFrame:
    selected = results.select(REQUEST, ROW_NO, *columns)
    return selected.withColumnsRenamed({REQUEST: "request_id", ROW_NO: "row_no"})


def _items_json(members: Mapping[str, Column]) -> Column:
    return merge_json_members(
        transform(ITEMS, lambda item: choose_by_name(item, members))
    )
