"""Tests for query mode with trusted clients."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from lakeferry.functions import sql_text
from lakeferry.functions.failures import SPARK_ERRORS
from lakeferry.functions.json_forms import to_named_json
from lakeferry.operators import intake, templates
from lakeferry.operators.statements import StatementEvaluator
from lakeferry.plans.trusted import run_trusted_answers
from lakeferry.session import configured
from lakeferry.sources.lake import LakeTable
from tests.support import (
    timestamp_at,
    bag,
    body,
    make_items_table,
    make_lookup_body,
    make_requests,
    collect_tuples,
)

SCHEMA = "record_id long, tenant_id string, price int, updated_at timestamp_ntz"
RECENT_FILTER_SQL = (
    "FROM shop.items WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL '1' DAY"
)
SECONDS_PER_DAY = 86_400


def collect_json_responses(spark, table, bodies, output_dir):
    """Return each request's ordered result rows as JSON strings, or its failure reason."""
    result = run_trusted_answers(
        make_requests(spark, bodies), table, str(output_dir), timestamp_at(0)
    )
    rows_by_answer_id = defaultdict(list)
    for answer_id, row_no, row_json in sorted(collect_tuples(result.rows)):
        rows_by_answer_id[answer_id].append(row_json)
        assert row_no == len(rows_by_answer_id[answer_id])
    outcome_rows = result.outcomes.orderBy("request_id").collect()
    assert set(rows_by_answer_id) <= {row.answer_id for row in outcome_rows}
    assert all(
        row.n_rows == (None if row.reason else len(rows_by_answer_id[row.answer_id]))
        for row in outcome_rows
    )
    return [
        row.reason.split(".")[0] if row.reason else rows_by_answer_id[row.answer_id]
        for row in outcome_rows
    ]


def outcomes(spark, rows, bodies, output_dir):
    """Like `collect_json_responses`, but return each result row as a list of values."""
    return [
        (
            response
            if isinstance(response, str)
            else [list(json.loads(row_json).values()) for row_json in response]
        )
        for response in collect_json_responses(
            spark, make_items_table(spark, rows, SCHEMA), bodies, output_dir
        )
    ]


def make_parquet_table(spark, rows, base_dir):
    table = make_items_table(spark, rows, SCHEMA)
    table.rows.write.parquet(f"{base_dir}/lake")
    return table.with_rows(spark.read.parquet(f"{base_dir}/lake"))


def test_evaluates_expressions_subqueries_and_additional_clauses(spark, tmp_path):
    rows = [
        (1, "a", 4, timestamp_at(-SECONDS_PER_DAY)),
        (2, "a", 8, timestamp_at(-2 * SECONDS_PER_DAY)),
        (3, "b", 0, None),
        (4, "c_1", 2, timestamp_at(0)),
        (5, "d", 1, None),
    ]
    cases = {
        make_lookup_body("a", "price"): [[4], [8]],
        make_lookup_body("a", "pow(price,2),'x,{y}'", "ORDER BY -price LIMIT 1"): [
            [64, "x,{y}"]
        ],
        make_lookup_body("d", "pow(price,2),'x,{y}'", "ORDER BY -price"): [
            [1, "x,{y}"]
        ],
        make_lookup_body("b", "price,price", "LIMIT 2147483647"): [[0, 0]],
        make_lookup_body(
            "b", "price,price", "LIMIT 2147483648"
        ): "INVALID_LIMIT_LIKE_EXPRESSION",
        make_lookup_body("a", "sequence(1,price,-1)"): "IllegalArgumentException",
        make_lookup_body("b", "sequence(1,price,-1)"): [[[1, 0]]],
        make_lookup_body(
            "a", "format_string('%d',tenant_id)"
        ): "IllegalFormatConversionException",
        make_lookup_body("a", "8/(8-price)"): "DIVIDE_BY_ZERO",
        make_lookup_body(
            "a", "raise_error('java.io.IOException')"
        ): "USER_RAISED_EXCEPTION",
        make_lookup_body("a", "8/count(*)"): [[4]],
        make_lookup_body("gone", "8/count(*)"): "DIVIDE_BY_ZERO",
        make_lookup_body("a", "sum(price)*2,count(*)+1"): [[24, 3]],
        make_lookup_body("gone", "sum(price)*2,count(*)+1"): [[None, 1]],
        make_lookup_body("b", "(SELECT(MAX(price))FROM(shop.items))"): [[8]],
        make_lookup_body("a", "count(*)OVER()"): [[2], [2]],
        make_lookup_body("b", "count(*)OVER()"): [[1]],
        make_lookup_body("a", "price+0", "ORDER BY 1 DESC"): [[8], [4]],
        make_lookup_body("a", "8/price"): [[2], [1]],
        make_lookup_body("b", "8/price"): "DIVIDE_BY_ZERO",
        make_lookup_body("d", "8/price"): [[8]],
        make_lookup_body("a", "cost"): "UNRESOLVED_COLUMN",
        make_lookup_body("a", "price)"): "PARSE_SYNTAX_ERROR",
        body(f"SELECT record_id {RECENT_FILTER_SQL} OR price = 0) ORDER BY price;"): [
            [3],
            [4],
            [1],
        ],
        body(f"SELECT -price {RECENT_FILTER_SQL} ) AND tenant_id = 'c_1';"): [[-2]],
        body(
            f"SELECT count(*) {RECENT_FILTER_SQL} ) AND tenant_id = 'a' OR price = 0;"
        ): [[2]],
        body(
            f"SELECT * {RECENT_FILTER_SQL} ) UNION ALL SELECT * FROM nothing;"
        ): "TABLE_OR_VIEW_NOT_FOUND",
        body("DELETE FROM shop.items"): "unsupported",
    }
    assert dict(zip(cases, outcomes(spark, rows, list(cases), tmp_path))) == cases


def test_result_rows_are_numbered_in_order_across_partitions(spark, tmp_path):
    rows = [(n, "a", n * 37 % 200, timestamp_at(0)) for n in range(200)]
    request = body(f"SELECT price {RECENT_FILTER_SQL} OR 1=1) ORDER BY price DESC;")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        responses = outcomes(spark, rows, [request, request], tmp_path)
    assert responses == [[[price] for price in reversed(range(200))]] * 2


def test_results_match_standalone_sql_including_column_names_and_order(spark, tmp_path):
    table = make_items_table(
        spark,
        [
            (1, "a", 4, timestamp_at(0)),
            (2, "a", 8, timestamp_at(0)),
            (3, "b", 6, timestamp_at(0)),
        ],
        SCHEMA,
    )
    projections = ("struct(*)", "items.*", "explode(array(2,1)),price", "*,price+1")
    statements = [
        *(
            f"SELECT {projection} FROM shop.items WHERE tenant_id = '{tenant}' LIMIT {limit}"
            for projection in projections
            for tenant, limit in (("a", 3), ("a", 1), ("b", 77))
        ),
        "SELECT (-price)price FROM shop.items WHERE tenant_id = 'a' ORDER BY price",
        f"SELECT price {RECENT_FILTER_SQL} ) AND price > 1 AND tenant_id = 'a' AND price BETWEEN 5 AND 9;",
        f"SELECT price {RECENT_FILTER_SQL} ) AND tenant_id = 'a' AND price = 4 OR price = 6 ORDER BY price;",
        f"SELECT count(*) {RECENT_FILTER_SQL} ) AND tenant_id = 'a' AND true GROUP BY price;",
    ]
    expected = []
    for statement in statements:
        bound_sql = sql_text.bind_statement(
            statement, "shop.items", "{rows} AS items", timestamp_at(0)
        )
        expected_df = spark.sql(bound_sql, rows=table.rows)
        expected.append(
            [
                row_json
                for (row_json,) in expected_df.select(
                    to_named_json(expected_df.columns)
                ).collect()
            ]
        )
    assert (
        collect_json_responses(spark, table, map(body, statements), tmp_path)
        == expected
    )


def test_requests_differing_only_by_tenant_share_a_template(spark):
    table = make_items_table(spark, [], SCHEMA)
    bodies = [
        body(
            f"SELECT price {RECENT_FILTER_SQL} ) AND tenant_id = 't{n}' AND lower(tenant_id) != 'or';"
        )
        for n in range(40)
    ]
    requests_df = templates.assign_templates(
        intake.validate(make_requests(spark, bodies), table), table
    )
    assert requests_df.select("template_id").distinct().count() == 1


def test_duplicate_statements_share_a_result_and_each_request_has_an_outcome(
    spark, tmp_path
):
    table = make_items_table(
        spark, [(1, "a", 4, timestamp_at(0)), (2, "b", 8, None)], SCHEMA
    )
    valid_body, invalid_body = (
        body(f"SELECT {c} {RECENT_FILTER_SQL} OR 1=1) ORDER BY 1;")
        for c in ("price", "x")
    )
    requests_df = make_requests(
        spark,
        [
            valid_body,
            invalid_body,
            valid_body,
            invalid_body,
            make_lookup_body("c"),
            None,
        ],
    )
    result = run_trusted_answers(requests_df, table, str(tmp_path), timestamp_at(0))
    assert bag(
        result.as_one_table(), "request_id", "outcome", "answer_id", "row_json"
    ) == bag(
        [
            (0, "answered", 0, '{"price":4}'),
            (0, "answered", 0, '{"price":8}'),
            (1, "failed", None, None),
            (2, "answered", 0, None),
            (3, "failed", None, None),
            (4, "answered", 4, None),
            (5, "rejected", None, None),
        ]
    )
    assert sorted(collect_tuples(result.of_request(2))) == [
        (1, '{"price":4}'),
        (2, '{"price":8}'),
    ]


def test_statements_with_same_plan_execute_once_and_keep_their_own_results(
    spark, tmp_path, monkeypatch
):
    original_evaluate = StatementEvaluator.evaluate
    evaluated_statements = []

    def spy_evaluate(self, template, views):
        evaluated_statements.append(template.statement)
        return original_evaluate(self, template, views)

    monkeypatch.setattr(StatementEvaluator, "evaluate", spy_evaluate)
    table = make_items_table(
        spark, [(1, "a", 4, timestamp_at(0)), (2, "b", 8, None)], SCHEMA
    )
    table.rows.write.parquet(f"{tmp_path}/items")
    table = table.with_rows(spark.read.parquet(f"{tmp_path}/items"))
    cases = {
        ("price", "1=1"): ['{"price":4}', '{"price":8}'],
        ("price", "2=2"): ['{"price":4}', '{"price":8}'],
        ("price", "1=2"): ['{"price":4}'],
        ("(price)cost", "1=1"): ['{"cost":4}', '{"cost":8}'],
        ("8/(8-price)", "1=1"): "DIVIDE_BY_ZERO",
        ("8/(8-price)", "2=2"): "DIVIDE_BY_ZERO",
    }
    bodies = [
        body(f"SELECT {projection} {RECENT_FILTER_SQL} OR {predicate}) ORDER BY 1;")
        for projection, predicate in cases
    ]
    assert collect_json_responses(spark, table, bodies, tmp_path / "out") == list(
        cases.values()
    )
    assert (
        sum(statement.startswith("SELECT price") for statement in evaluated_statements)
        == 2
    )


@pytest.mark.parametrize("items", [["8/price"], ["8/price", "-price", "sum(price)+1"]])
def test_templates_and_their_retries_share_one_scan(
    spark, tmp_path, written_plans, items
):
    table = make_parquet_table(
        spark, [(n, f"t{n}", n, None) for n in range(3)], tmp_path
    )
    bodies = [
        make_lookup_body(f"t{n}", projection) for projection in items for n in range(3)
    ]
    responses = collect_json_responses(spark, table, bodies, tmp_path / "out")
    assert responses[:3] == [
        "DIVIDE_BY_ZERO",
        ['{"(8 / price)":8.0}'],
        ['{"(8 / price)":4.0}'],
    ]
    scans = re.findall(r"FileScan .*/lake\].*", "".join(written_plans))
    # A single template is first attempted directly against the source table.
    assert len(scans) == (2 if len(items) == 1 else 1)
    assert not any("updated_at" in scan for scan in scans)


def test_shared_scan_preserves_order_nulls_duplicates_and_subquery_input(
    spark, tmp_path
):
    rows = [
        (2, "a", None, None),
        (1, "a", 4, timestamp_at(0)),
        (1, "a", 4, timestamp_at(0)),
        (3, None, 9, timestamp_at(0)),
    ]
    table = make_parquet_table(spark, [*rows, (4, "", 1, None)], tmp_path)
    count_subquery = (
        "(SELECT(count(*))FROM(shop.items)WHERE(updated_at=TIMESTAMP_NTZ'2025-06-01'))"
    )
    cases = {
        make_lookup_body("a", "*EXCEPT(record_id,price,updated_at)"): [
            ["a"],
            ["a"],
            ["a"],
        ],
        make_lookup_body("gone", "(SELECT(PRICE))"): [],
        make_lookup_body("a", "(SELECT(PRICE))"): [[4], [4], [None]],
        make_lookup_body("a", count_subquery, "LIMIT 1"): [[3]],
        make_lookup_body("a", "contains(input_file_name(),'/lake/')", "LIMIT 1"): [
            [True]
        ],
        make_lookup_body("gone", "count(*)+1"): [[1]],
    }
    responses = collect_json_responses(spark, table, list(cases), tmp_path / "out")
    values = [
        [list(json.loads(row_json).values()) for row_json in response]
        for response in responses
    ]
    assert dict(zip(cases, values)) == cases


def test_view_column_error_fails_only_queries_that_read_it(spark, tmp_path):
    table = make_parquet_table(spark, [(1, "a", 4, None), (2, "b", 0, None)], tmp_path)
    table = table.with_rows(table.rows.selectExpr("*", "8 div price AS share"))
    bodies = [
        make_lookup_body("a", "(share)x"),
        make_lookup_body("b", "(share)x"),
        make_lookup_body("b", "(price)x"),
    ]
    responses = collect_json_responses(spark, table, bodies, tmp_path / "out")
    assert responses == [['{"x":2}'], "DIVIDE_BY_ZERO", ['{"x":0}']]


def test_statement_cannot_access_other_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/other")
    request = make_lookup_body(
        "a", f"(SELECT(max(id))FROM(parquet.`{tmp_path}/other`))"
    )
    responses = outcomes(spark, [(1, "a", 4, None)], [request], tmp_path / "out")
    assert responses == ["TABLE_OR_VIEW_NOT_FOUND"]


def test_storage_error_propagates_instead_of_marking_request_failed(spark, tmp_path):
    # The file is intentionally corrupt.
    (tmp_path / "items.parquet").write_text("no Parquet")
    table = LakeTable(
        spark.read.schema(SCHEMA).parquet(f"{tmp_path}/items.parquet"), "shop.items"
    )
    with pytest.raises(SPARK_ERRORS, match="FAILED_READ_FILE"):
        collect_json_responses(
            spark, table, [make_lookup_body("a", "-price")], tmp_path / "out"
        )


def test_bind_statement_preserves_string_literals():
    statement = "SELECT 'shop.items', current_timestamp() FROM Shop.Items, shop.items2"
    assert sql_text.bind_statement(statement, "shop.items", "t", timestamp_at(0)) == (
        "SELECT 'shop.items', TIMESTAMP_NTZ '2025-06-01 00:00:00' FROM t, shop.items2"
    )
