"""Run a trusted sender's SQL in Spark against a fixed table snapshot and timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from lakeferry.functions import sql_text
from lakeferry.functions.columns import SortKey, column, nested_literal, quoted
from lakeferry.functions.failures import SPARK_ERRORS, classify_statement_error
from lakeferry.functions.json_forms import struct_to_json
from lakeferry.operators.groups import POSITION, number_rows
from lakeferry.operators.joins import collect_pushdown_keys, join_summary
from lakeferry.operators.views import LIMIT, TIERS, VIEW
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize, materialize_if_needed

RESULT_SCHEMA = f"{VIEW} string, {TIERS} array<long>, {POSITION} long, row_json string"

# Leaf plan nodes whose rows come from the statement itself rather than from a table.
_INTERNAL_SOURCE_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}


@dataclass(frozen=True)
class PlanFingerprint:
    """Compares equal for statements with the same canonicalized plan and output schema."""

    schema: str
    plan: JavaObject


class StatementEvaluator:
    """Evaluates SQL templates, exposing only the table's own columns to the sender's SQL.

    Args:
        extracts: Materialized rows covering each template's tenants, keyed by `template_id`.
    """

    def __init__(
        self,
        table: LakeTable,
        now: datetime,
        extracts: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._table = table
        self._now = now
        self._extracts = extracts or {}
        self._alias = quoted(table.name.rpartition(".")[2])

    def objection(self, template: Row) -> str | None:
        """Return why the template is invalid for every tenant, or None. No rows are read."""
        statement = template.statement or _build_all_tenants_sql(template, self._table)
        try:
            query = self._run(self._bind(statement))
        except SPARK_ERRORS as error:
            if reason := classify_statement_error(error):
                return reason
            raise
        return (
            "TABLE_OR_VIEW_NOT_FOUND"
            if _source_table_ids(query) - _source_table_ids(self._table.rows)
            else None
        )

    def meaning(self, template: Row) -> PlanFingerprint | None:
        """Fingerprint a full statement already validated by `objection`, if it is deterministic."""
        if not template.statement:
            return None
        try:
            query = self._run(self._bind(template.statement))
            plan = query._jdf.queryExecution().optimizedPlan()
        except SPARK_ERRORS as error:
            if classify_statement_error(error):
                return None
            raise
        return (
            PlanFingerprint(query.schema.json(), plan.canonicalized())
            if plan.deterministic()
            else None
        )

    def with_extract(
        self, templates: Sequence[Row], views: DataFrame
    ) -> StatementEvaluator:
        """Materialize the data these templates need for the tenants in `views` in one table scan.

        The returned evaluator reads from that extract, but subqueries still see the full table.
        In-memory tables are not extracted, since there is no scan to save.
        """
        if not _source_table_ids(self._table.rows):
            return self
        new_templates = [
            template
            for template in templates
            if template.template_id not in self._extracts
        ]
        plans = {
            template.template_id: self._analyzed(template) for template in new_templates
        }
        # Nondeterministic functions like `input_file_name` could give other results on the extract.
        plans = {
            template_id: plan
            for template_id, plan in plans.items()
            if plan.deterministic()
        }
        if not plans:
            return self
        try:
            extract = self._extract(
                views, set().union(*map(_referenced_columns, plans.values()))
            )
        except SPARK_ERRORS as error:
            # The table may be a view that fails on some rows. Only queries reading them should fail.
            if classify_statement_error(error):
                return self
            raise
        return StatementEvaluator(self._table, self._now, dict.fromkeys(plans, extract))

    def evaluate(self, template: Row, views: DataFrame) -> DataFrame:
        """Return the template's rows for `views` in `RESULT_SCHEMA`. Positions may have gaps."""
        if template.statement:
            result = self._whole(template.statement, views.first())
        else:
            views = self._keyed(views)
            rows = self._rows_of(
                views, self._extracts.get(template.template_id, self._table.rows)
            )
            try:
                result = self._ordered_rows(template, views, rows)
            except AnalysisException as error:
                if error.getCondition() != "MISSING_GROUP_BY":
                    raise
                result = self._aggregates(template, views, rows)
        return result.select(VIEW, TIERS, col(POSITION).cast("long"), "row_json")

    def _whole(self, statement: str, view: Row) -> DataFrame:
        view_columns = {
            VIEW: lit(view[VIEW]),
            TIERS: nested_literal(view[TIERS], "array<long>"),
        }
        rows = _encoded(self._run(self._bind(statement)), 0)
        return rows.withColumnRenamed("_sequence", POSITION).withColumns(view_columns)

    def _analyzed(self, template: Row) -> JavaObject:
        """Return the template's analyzed plan, excluding the table CTE that `_run` prepends."""
        query = self._run(self._bind(_build_all_tenants_sql(template, self._table)))
        return query._jdf.queryExecution().analyzed().children().last()

    def _extract(self, views: DataFrame, used_columns: set[str]) -> DataFrame:
        """Materialize the tenants' rows. Pruned columns become nulls so the SQL still resolves."""
        table = self._table
        key_columns = (table.tenant, table.record_id)
        required_columns = [
            name
            for name in table.columns
            if name in key_columns or name.lower() in used_columns
        ]
        rows = self._rows_of(self._keyed(views), table.rows).select(
            *map(column, required_columns)
        )
        projection = (
            (
                column(name)
                if name in required_columns
                else lit(None).cast(table.type_of(name)).alias(name)
            )
            for name in table.columns
        )
        return materialize(rows, "extract", compressed=True).select(*projection)

    def _keyed(self, views: DataFrame) -> DataFrame:
        return self._table.keyed(views).withColumnRenamed(self._table.tenant, "_tenant")

    def _rows_of(self, views: DataFrame, source: DataFrame) -> DataFrame:
        """Filter `source` to the tenants in `views`.

        A small tenant set uses an IN list, so conditions are not evaluated on other tenants' rows.
        """
        tenant = self._table.tenant
        pushdown_keys = collect_pushdown_keys(views, "_tenant")
        if pushdown_keys is not None:
            return source.where(column(tenant).isin(pushdown_keys))
        tenant_keys = views.select(col("_tenant").alias(tenant))
        rows = join_summary(source, tenant_keys, [tenant], "left_semi")
        return rows.select(*map(column, self._table.columns))

    def _ordered_rows(
        self, template: Row, views: DataFrame, rows: DataFrame
    ) -> DataFrame:
        sort_terms = sql_text.parse_sort_terms(self._bind(template["keys"]))
        sort_terms.append((quoted(self._table.record_id), False))
        sort_exprs = [f"{expr} AS _sort_{n}" for n, (expr, _) in enumerate(sort_terms)]
        order = [
            SortKey(f"_sort_{n}", descending)
            for n, (_, descending) in enumerate(sort_terms)
        ]
        selected = self._select(template, rows, [self._tenant_item, *sort_exprs])
        return _number_view_rows(
            materialize_if_needed(selected, "selected"), views, order
        )

    def _aggregates(
        self, template: Row, views: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Aggregate all tenants in one GROUP BY. Tenants with no rows get the empty-input result."""
        group_by = f"GROUP BY {self._alias}.{quoted(self._table.tenant)}"
        grouped = self._select(template, rows, [self._tenant_item], group_by)
        grouped = materialize(grouped, "grouped")
        result = _number_view_rows(grouped, views, [])
        unmatched_views = views.join(grouped, "_tenant", "left_anti")
        if unmatched_views.isEmpty():
            return result
        default_json = [
            row.row_json for row in self._select(template, rows.limit(0), []).collect()
        ]
        default_rows = posexplode(nested_literal(default_json, "array<string>")).alias(
            POSITION, "row_json"
        )
        return result.unionByName(
            unmatched_views.select("*", default_rows), allowMissingColumns=True
        )

    def _select(
        self, template: Row, rows: DataFrame, leading_exprs: list[str], suffix: str = ""
    ) -> DataFrame:
        select_list = ", ".join([*leading_exprs, self._bind(template["items"])])
        source = (
            f"FROM {{rows}} AS {self._alias} WHERE {self._bind(template.condition)}"
        )
        return _encoded(
            self._run(f"SELECT {select_list} {source} {suffix}", rows=rows),
            len(leading_exprs),
        )

    @property
    def _tenant_item(self) -> str:
        return f"{quoted(self._table.tenant)} AS _tenant"

    def _bind(self, sql: str) -> str:
        """Bind the sender's SQL and escape braces, which `_run` treats as DataFrame placeholders."""
        bound = sql_text.bind_statement(sql, self._table.name, self._alias, self._now)
        return bound.replace("{", "{{").replace("}", "}}")

    def _run(self, statement: str, **dataframes: DataFrame) -> DataFrame:
        sql = f"WITH {self._alias} AS (SELECT * FROM {{table}}) {statement}"
        return self._table.rows.sparkSession.sql(
            sql, table=self._table.rows, **dataframes
        )


def _build_all_tenants_sql(template: Row, table: LakeTable) -> str:
    order_by = template["keys"] and f"ORDER BY {template['keys']}"
    return f"SELECT {template['items']} FROM {table.name} WHERE {template.condition} {order_by}"


def _encoded(result: DataFrame, n_leading: int) -> DataFrame:
    """Keep the leading columns, serialize the rest as `row_json`, and record order in `_sequence`."""
    leading_columns = result.columns[:n_leading]
    names = sql_text.make_names_unique(result.columns[n_leading:])
    temp_names = [f"_item_{n}" for n in range(len(names))]
    row = struct(
        *(col(temp_name).alias(name) for temp_name, name in zip(temp_names, names))
    )
    sequence = monotonically_increasing_id().alias("_sequence")
    row_json = struct_to_json(row).alias("row_json")
    return result.toDF(*leading_columns, *temp_names).select(
        *leading_columns, sequence, row_json
    )


def _number_view_rows(
    rows: DataFrame, views: DataFrame, order: list[SortKey]
) -> DataFrame:
    numbered = number_rows(rows, ["_tenant"], [*order, "_sequence"])
    return join_summary(numbered, views, ["_tenant"]).where(col(POSITION) < col(LIMIT))


def _referenced_columns(plan: JavaObject) -> set[str]:
    """Return the lowercase names of the columns that `plan` references, including in subqueries."""
    references = plan.references().toSeq()
    children = plan.children()
    names = {
        attribute.name().lower()
        for attribute in map(references.apply, range(references.size()))
    }
    return names.union(
        *map(_referenced_columns, map(children.apply, range(children.size())))
    )


def _source_table_ids(df: DataFrame) -> set[int]:
    """Return the semantic hash of each table that `df` reads, including in subqueries."""
    plan = df._jdf.queryExecution().analyzed()
    subqueries = plan.subqueriesAll()
    source_ids = set()
    for subplan in (plan, *map(subqueries.apply, range(subqueries.size()))):
        leaves = subplan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() not in _INTERNAL_SOURCE_NODES:
                source_ids.add(leaf.semanticHash())
    return source_ids
