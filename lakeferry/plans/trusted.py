"""Query mode for trusted senders, whose requests may contain expressions, subqueries and other SQL.

The request text is executed as Spark SQL. It cannot access other tables, but can call any function
with the session's privileges. Use `plans.answers` for senders who should not have that access.

Row, aggregate and distinct requests are still answered without executing their text. The rest are
grouped into *templates*, and one Spark query answers all requests that share a template.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from lakeferry.functions.failures import SPARK_ERRORS, classify_statement_error
from lakeferry.functions.request_text import REFUSED
from lakeferry.operators import intake, templates
from lakeferry.operators.answers import QueryMode
from lakeferry.operators.groups import POSITION
from lakeferry.operators.joins import broadcast_if_small, join_summary
from lakeferry.operators.lookup import ANSWERED, TenantSizes
from lakeferry.operators.statements import RESULT_SCHEMA, StatementEvaluator
from lakeferry.operators.views import (
    LIMIT,
    ROW_NO,
    VIEW,
    NumberedViews,
    aggregate_views,
)
from lakeferry.plans.answers import store_requests
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import (
    JSON_ROW_OPTIONS,
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)

FAILED, REJECTED = "failed", "rejected"

_PARALLEL_TEMPLATES = 8
_TEMPLATES_IN_MEMORY = 256

_VIEW_STATUS_SCHEMA = f"{VIEW} string, reason string, same_as string"


@dataclass(frozen=True)
class TrustedAnswers:
    """The outcome of every request, and the answer rows.

    A statement that is not scoped to a tenant may return the whole table, so the requests that
    repeat it share one answer.

    Attributes:
        outcomes: `request_id` and `outcome`. Answered requests have `answer_id`, `n_rows` and
            `n_bytes`. Those that failed, or were rejected for matching neither request form, have
            a `reason`.
        rows: `answer_id` (the id of the answer's first request), `row_no` (1-based) and `row_json`.
    """

    outcomes: DataFrame
    rows: DataFrame

    def of_request(self, request_id: int) -> DataFrame:
        """Return the full answer to one request, as `row_no` and `row_json`."""
        outcome = (
            self.outcomes.where(col("request_id") == request_id)
            .select("answer_id")
            .first()
        )
        return self.rows.where(
            col("answer_id") == (outcome and outcome.answer_id)
        ).drop("answer_id")

    def as_one_table(self) -> DataFrame:
        """Return each answer's rows under its first request, plus one row per remaining request."""
        first_request_id = col("answer_id").alias("request_id")
        answer_rows = self.rows.select(
            first_request_id, lit(ANSWERED).alias("outcome"), "*"
        )
        other_outcomes = self.outcomes.where(
            "NOT (answer_id <=> request_id AND n_rows > 0)"
        )
        return answer_rows.unionByName(
            other_outcomes.drop("n_rows", "n_bytes"), allowMissingColumns=True
        )


def run_trusted_answers(
    requests: DataFrame, table: LakeTable, output: str, now: datetime | None = None
) -> TrustedAnswers:
    """Answer every lookup and recent request as if its SQL had been run individually.

    Writes `requests`, `answers` and `outcomes` under `output`.
    """
    mode = TrustedMode(
        store_requests(intake.validate(requests, table), output), table, now
    )
    rows = write_table(mode.answers(), f"{output}/answers")
    return TrustedAnswers(write_table(mode.outcomes(rows), f"{output}/outcomes"), rows)


class TrustedMode:
    """Wraps `QueryMode` and, on construction, executes the statements that it would refuse.

    A statement that fails, even partway through, returns no rows and affects no other request.
    Only cluster and storage failures are raised.

    Args:
        cache_lookup: Takes the views of the standalone statements and returns any earlier
            `own_statements` rows for them. Cached statements are not rerun, and their requests
            share the earlier answer.
    """

    def __init__(
        self,
        requests: DataFrame,
        table: LakeTable,
        now: datetime | None = None,
        sizes: TenantSizes | None = None,
        cache_lookup: Callable[[DataFrame], DataFrame | None] | None = None,
    ) -> None:
        now = now or datetime.now(timezone.utc)
        self._requests = requests
        self._ordinary = QueryMode(requests, table, now, sizes)
        refused = requests.where(col("query_reason") == REFUSED)
        sql_requests = materialize(templates.assign_templates(refused, table), "asks")
        standalone = sql_requests.where("statement IS NOT NULL").select(
            "request_id", VIEW
        )
        self._recalled = None
        if (
            cache_lookup
            and (cached := cache_lookup(standalone.select(VIEW))) is not None
        ):
            self._recalled = standalone.join(cached, VIEW).withColumn(
                "outcome", lit(ANSWERED)
            )
            sql_requests = materialize(
                sql_requests.join(cached, VIEW, "left_anti"), "new-asks"
            )
        runner = _TemplateRunner(
            sql_requests.where("fault IS NULL"), StatementEvaluator(table, now)
        )
        self._of_tenants, self._of_statements, view_statuses = runner.run_all()
        reason = coalesce("fault", "reason")
        with_status = sql_requests.join(view_statuses, VIEW, "left").withColumn(
            "reason", reason
        )
        self._asks = materialize(
            templates.assign_answer_ids(with_status), "judged-asks"
        )

    def answers(self) -> DataFrame:
        """Build `TrustedAnswers.rows`."""
        is_standalone = templates.is_whole_statement(col(VIEW))
        first_requests = self._asks.where("answer_id = request_id AND reason IS NULL")
        lookups = first_requests.where(~is_standalone).select("answer_id", VIEW, LIMIT)
        tenant_rows = NumberedViews(self._of_tenants, lit(False)).hand_out(lookups)
        # A standalone statement may return the entire table, so avoid a shuffle when adding ids.
        answer_ids = first_requests.where(is_standalone).selectExpr(
            "answer_id", f"nvl(same_as, {VIEW}) AS {VIEW}"
        )
        standalone_rows = templates.densify_positions(self._of_statements).join(
            broadcast_if_small(answer_ids), VIEW
        )
        regular_rows = self._ordinary.answers().withColumnRenamed(
            "request_id", "answer_id"
        )
        return regular_rows.union(
            tenant_rows.select("answer_id", ROW_NO, "row_json")
        ).union(standalone_rows.select("answer_id", col(POSITION) + 1, "row_json"))

    def outcomes(self, answers: DataFrame) -> DataFrame:
        """Build `TrustedAnswers.outcomes` from the stored `answers`."""
        answer_sizes = answers.groupBy("answer_id").agg(
            count(lit(1)).alias("n_rows"),
            F.sum(octet_length("row_json")).alias("n_bytes"),
        )

        def to_outcomes(requests: DataFrame, error_outcome: str) -> DataFrame:
            is_answered = col("reason").isNull()
            outcome = (
                when(is_answered, ANSWERED).otherwise(error_outcome).alias("outcome")
            )
            answer_id = when(is_answered, col("answer_id")).alias("answer_id")
            return requests.select("request_id", outcome, "reason", answer_id)

        regular_requests = self._requests.where(
            ~col("query_reason").eqNullSafe(REFUSED)
        )
        regular_requests = regular_requests.selectExpr(
            "request_id", "query_reason AS reason", "request_id AS answer_id"
        )
        all_outcomes = to_outcomes(regular_requests, REJECTED).union(
            to_outcomes(self._asks, FAILED)
        )
        answered = join_summary(
            all_outcomes.where("reason IS NULL"), answer_sizes, ["answer_id"], "left"
        )
        answered = answered.fillna({"n_rows": 0, "n_bytes": 0})
        if self._recalled is not None:
            answered = answered.unionByName(
                self._recalled.drop(VIEW), allowMissingColumns=True
            )
        return all_outcomes.where("reason IS NOT NULL").unionByName(
            answered, allowMissingColumns=True
        )

    def own_statements(self, outcomes: DataFrame) -> DataFrame:
        """Return `VIEW`, `answer_id`, `n_rows` and `n_bytes` for each new standalone answer."""
        first_requests = self._asks.where("answer_id = request_id AND reason IS NULL")
        standalone = first_requests.where(
            templates.is_whole_statement(col(VIEW))
        ).select("request_id", VIEW)
        return outcomes.join(standalone, "request_id").select(
            VIEW, "answer_id", "n_rows", "n_bytes"
        )


class _TemplateRunner:
    """Runs templates and writes each view's rows, or a status if it failed or is a duplicate."""

    def __init__(self, requests: DataFrame, evaluator: StatementEvaluator) -> None:
        self.asks, self.statements = requests, evaluator
        self._of_tenants, self._of_statements, self._remarks = (
            scratch_folder(requests.sparkSession, purpose)
            for purpose in ("tenant-results", "statement-results", "remarks")
        )

    def run_all(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Run all templates and return the tenant results, standalone results and view statuses.

        A status has either the view's failure `reason` or, in `same_as`, the view it duplicates.
        """
        template_iter = (
            self.asks.select("template_id", *templates.TEMPLATE)
            .distinct()
            .toLocalIterator()
        )
        with ThreadPoolExecutor(_PARALLEL_TEMPLATES) as pool:
            for batch in batched(template_iter, _TEMPLATES_IN_MEMORY):
                by_error = defaultdict(list)
                for template, reason in zip(
                    batch, pool.map(self.statements.objection, batch)
                ):
                    by_error[reason].append(template)
                valid_templates, by_fingerprint = by_error.pop(None, []), defaultdict(
                    list
                )
                for template, fingerprint in zip(
                    valid_templates, pool.map(self.statements.meaning, valid_templates)
                ):
                    by_fingerprint[fingerprint or template.template_id].append(template)
                with scratch_scope():
                    run_group = partial(
                        self._run, self._sharing_one_scan(valid_templates)
                    )
                    list(pool.map(run_group, by_fingerprint.values()))
                for reason, invalid_templates in by_error.items():
                    self._store_failure(self._views(invalid_templates), reason)
        return (
            self._read(self._of_tenants, RESULT_SCHEMA),
            self._read(self._of_statements, RESULT_SCHEMA),
            self._read(self._remarks, _VIEW_STATUS_SCHEMA),
        )

    def _sharing_one_scan(self, valid_templates: list[Row]) -> StatementEvaluator:
        tenant_templates = [
            template for template in valid_templates if not template.statement
        ]
        if len(tenant_templates) < 2:
            return self.statements
        return self.statements.with_extract(
            tenant_templates, self._views(tenant_templates)
        )

    def _run(
        self, evaluator: StatementEvaluator, equivalent_templates: list[Row]
    ) -> None:
        """Write the first template's results and reuse them for the equivalent templates."""
        first, *duplicates = equivalent_templates
        with scratch_scope():
            succeeded = self._run_for(evaluator, first, self._views([first]))
        if succeeded and duplicates:
            same_as = lit(first.template_id).alias("same_as")
            self._store(self._views(duplicates).select(VIEW, same_as), self._remarks)
            return
        for duplicate in duplicates:
            self._run(evaluator, [duplicate])

    def _run_for(
        self,
        evaluator: StatementEvaluator,
        template: Row,
        views: DataFrame,
        depth: int = 0,
    ) -> bool:
        """Run the template for `views` and return whether all succeeded on the first attempt."""
        folder = self._of_statements if template.statement else self._of_tenants
        try:
            self._store(evaluator.evaluate(template, views), folder)
            return True
        except SPARK_ERRORS as error:
            if not (reason := classify_statement_error(error)):
                raise
        if views.count() <= 1:
            self._store_failure(views, reason)
            return False
        # An expression failed on some tenants' data. Bisect the tenants to isolate the failures.
        if depth == 0:
            evaluator = evaluator.with_extract([template], views)
        for bucket in (0, 1):
            in_bucket = pmod(xxhash64(VIEW, lit(depth)), 2) == bucket
            self._run_for(evaluator, template, views.where(in_bucket), depth + 1)
        return False

    def _views(self, selected_templates: list[Row]) -> DataFrame:
        is_selected = col("template_id").isin(
            [template.template_id for template in selected_templates]
        )
        return aggregate_views(self.asks.where(is_selected), ["tenant_id"])

    def _store_failure(self, views: DataFrame, reason: str) -> None:
        self._store(views.select(VIEW, lit(reason).alias("reason")), self._remarks)

    def _store(self, result: DataFrame, folder: str) -> None:
        result.write.options(**JSON_ROW_OPTIONS).parquet(f"{folder}/{uuid.uuid4().hex}")

    def _read(self, folder: str, schema: str) -> DataFrame:
        return self.asks.sparkSession.read.schema(schema).parquet(
            folder, recursiveFileLookup=True
        )
