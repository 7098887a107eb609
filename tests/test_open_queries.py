"""Test queries without exact reference SQL using invariants, error bounds or brute force."""

from __future__ import annotations

import base64
import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from lakeferry.operators import estimates
from lakeferry.queries import answers, batches, exports, reports, services
from lakeferry.queries.encodings import JSON_BATCH_PAYLOADS_SQL
from lakeferry.queries.shared_sql import LOOKUPS, NOW_SQL, VALIDATED, lookups_sql
from lakeferry.sources.lake import LakeTable
from tests.support import bag, run_sql, collect_tuples

OWNED_ROWS_SQL = (
    "SELECT record_id, tenant_id FROM businesses WHERE tenant_id IS NOT NULL"
)


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_batch_invariants(result, folder):
    """Assert each row is in exactly one single-tenant batch of 1 to 100 rows.

    Return a (tenant, size) pair for each batch.
    """
    rows = collect_tuples(result)
    assert bag(row[:2] for row in rows) == bag(run_sql(folder, OWNED_ROWS_SQL))
    batch_sizes = Counter(batch_id for _, _, batch_id, _ in rows)
    assert all(
        n_rows == batch_sizes[batch_id] <= 100 for _, _, batch_id, n_rows in rows
    )
    tenant_batches = {(tenant, batch_id) for _, tenant, batch_id, _ in rows}
    assert len(tenant_batches) == len(batch_sizes)
    return [(tenant, batch_sizes[batch_id]) for tenant, batch_id in tenant_batches]


def assert_quantiles(approx_quantiles, values):
    values, n = sorted(values), len(values)
    for probability, estimate in zip((0.5, 0.95, 0.99), approx_quantiles, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * n + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * n <= max_rank + tolerance


def test_unordered_batches_are_nearly_full(spark, folder):
    sizes_by_tenant = defaultdict(list)
    for tenant, size in assert_batch_invariants(
        batches.unordered_batches(spark, folder), folder
    ):
        sizes_by_tenant[tenant].append(size)
    assert all(
        len(sizes) <= math.ceil(sum(sizes) / 90) for sizes in sizes_by_tenant.values()
    )


def test_streamed_batches_contain_each_row_exactly_once(spark, odd_folder):
    assert_batch_invariants(services.stream_batches(spark, odd_folder), odd_folder)


def expected_json_value(value):
    """Return the expected parsed JSON for a legacy value, with finite floats as decimals."""
    if isinstance(value, dict):
        return {
            name: expected_json_value(field_value)
            for name, field_value in value.items()
        }
    if isinstance(value, bytes):
        return base64.b64encode(value).decode()
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float):
        return Decimal(repr(value)) if math.isfinite(value) else json.dumps(value)
    return value


def test_any_schema_export_matches_brute_force_join(spark, folder):
    sql = f"""WITH {lookups_sql("legacy_businesses")}
        SELECT b.* FROM lookups l JOIN legacy_businesses b ON b.tenant_id::VARCHAR = l.tenant_id
        ORDER BY request_id, record_id"""
    rows_by_tenant = defaultdict(list)
    for row in run_sql(folder, sql).to_pylist(maps_as_pydicts="strict"):
        rows_by_tenant[str(row["tenant_id"])].append(expected_json_value(row))
    expected = {
        (tenant, start // 100): rows[start : start + 100]
        for tenant, rows in rows_by_tenant.items()
        for start in range(0, len(rows), 100)
    }

    result = collect_tuples(exports.any_schema_export(spark, folder))
    assert len(result) == len(expected) > 0
    for tenant, batch_no, n_rows, record_ids, payload in result:
        records = json.loads(payload, parse_float=Decimal)
        for record in records:
            if isinstance(record["rating"], Decimal):
                record["rating"] = expected_json_value(float(record["rating"]))
        assert records == expected[tenant, batch_no]
        assert (n_rows, record_ids) == (
            len(records),
            [row["record_id"] for row in records],
        )


@pytest.fixture(scope="module")
def expression_answers(spark, sample_folder):
    """Map each request ID to its outcome and ordered JSON answer rows."""
    result = answers.answer_expression_requests(spark, sample_folder).collect()
    rows_by_answer = defaultdict(list)
    for row in sorted(
        (row for row in result if row.row_no), key=lambda row: row.row_no
    ):
        rows_by_answer[row.answer_id].append(row.row_json)
        assert row.row_no == len(rows_by_answer[row.answer_id])
    return {
        row.request_id: (row.outcome, rows_by_answer[row.answer_id]) for row in result
    }


def test_expression_answers_match_duckdb_results(sample_folder, expression_answers):
    standard_answers = defaultdict(list)
    for request_id, _, row_json in sorted(
        collect_tuples(run_sql(sample_folder, answers.ANSWER_REQUESTS_SQL))
    ):
        standard_answers[request_id].append(row_json)
    validated_sql = (
        f"WITH {VALIDATED} SELECT request_id, query_reason, query_text FROM validated"
    )
    requests = collect_tuples(run_sql(sample_folder, validated_sql))
    assert len(expression_answers) == len(requests)
    for request_id, reason, statement in requests:
        outcome, json_rows = expression_answers[request_id]
        if reason != "refused":
            assert (outcome, json_rows) == (
                "rejected" if reason else "answered",
                standard_answers[request_id],
            )
            continue
        try:
            duckdb_sql = statement.replace("lake.", "").replace(
                "CURRENT_TIMESTAMP", NOW_SQL
            )
            expected = run_sql(
                sample_folder, f"FROM ({duckdb_sql.rstrip(';')})"
            ).to_pylist()
        except duckdb.Error:
            assert (outcome, json_rows) == ("failed", [])
            continue
        actual_values = (
            json.loads(row_json, parse_float=Decimal).values() for row_json in json_rows
        )
        expected_values = (expected_json_value(row).values() for row in expected)
        assert (outcome, Counter(map(tuple, actual_values))) == (
            "answered",
            Counter(map(tuple, expected_values)),
        )


def test_trusted_service_matches_batch_answers(
    spark, sample_folder, expression_answers
):
    expected = [
        (
            (request_id, outcome, len(json_rows), len("".join(json_rows).encode()))
            if outcome == "answered"
            else (request_id, outcome, None, None)
        )
        for request_id, (outcome, json_rows) in expression_answers.items()
    ]
    assert bag(services.answer_expression_requests_stream(spark, sample_folder)) == bag(
        expected
    )


def test_hot_tenant_counts_are_exact_for_small_table(spark, odd_folder):
    sql = f"""SELECT tenant_id, count(*) AS n_rows, (sum(n_rows) OVER ())::BIGINT
        FROM ({OWNED_ROWS_SQL}) GROUP BY tenant_id"""
    assert bag(reports.hot_tenants_approx(spark, odd_folder)) == bag(
        run_sql(odd_folder, sql)
    )


def test_hot_tenant_counts_stay_within_error_bounds_when_sketches_overflow(spark):
    total = 600_000
    tenant_expr = (
        "if(id % 2 = 0, concat('once-', id), string(int(sqrt(pmod(hash(id), 150000)))))"
    )
    df = spark.range(total, numPartitions=130).selectExpr(f"{tenant_expr} AS tenant_id")
    exact_counts = dict(
        collect_tuples(df.groupBy("tenant_id").count().where("count > 1"))
    )
    result = collect_tuples(estimates.find_heavy_tenants(LakeTable(df, "t")))
    required_tenants = {
        tenant for tenant, count in exact_counts.items() if count >= 0.001 * total
    }
    assert required_tenants and required_tenants <= {tenant for tenant, _, _ in result}
    for tenant, approx_rows, total_rows in result:
        assert total_rows == total
        assert exact_counts[tenant] >= 0.0005 * total
        assert abs(approx_rows - exact_counts[tenant]) <= 0.00025 * total


def test_requested_tenant_estimates_are_within_tolerance(spark, folder, summer_time):
    sql = f"WITH {LOOKUPS} SELECT received_at::DATE, tenant_id FROM lookups"
    lookups = collect_tuples(run_sql(folder, sql))
    result = collect_tuples(reports.requested_tenants_approx(spark, folder))
    assert {row[:2] for row in result} == set(
        Counter(day for day, _ in lookups).items()
    )
    for report_date, _, *approx_counts in result:
        for window_days, estimate in zip((1, 7), approx_counts):
            exact_count = len(
                {
                    tenant
                    for day, tenant in lookups
                    if 0 <= (report_date - day).days < window_days
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_requested_tenant_estimates_are_within_tolerance_at_high_cardinality(spark):
    lookups = spark.range(400_000).select(
        (col("id") % 300_000).cast("string").alias("tenant_id"),
        expr("timestamp_ntz '2025-06-01' + make_dt_interval(id div 200000)").alias(
            "received_at"
        ),
    )
    result = sorted(collect_tuples(estimates.estimate_requested_tenants(lookups)))
    approx_counts = [value for row in result for value in row[2:]]
    assert approx_counts == pytest.approx(
        [200_000, 200_000, 200_000, 300_000], rel=0.03
    )


def test_payload_size_quantiles_are_within_tolerance(spark, folder):
    sql = f"SELECT n_rows = 100, list(strlen(payload)) FROM ({JSON_BATCH_PAYLOADS_SQL}) GROUP BY 1"
    sizes = dict(collect_tuples(run_sql(folder, sql)))
    result = collect_tuples(reports.payload_size_quantiles(spark, folder))
    assert bag(row[:3] for row in result) == bag(
        (k, len(v), max(v)) for k, v in sizes.items()
    )
    for row in result:
        assert_quantiles(row[3:], sizes[row[0]])


def test_post_latency_quantiles_are_within_tolerance(spark, folder, summer_time):
    sql = """SELECT posted_at::DATE, coalesce(status BETWEEN 200 AND 299, false), list(latency_ms)
        FROM (SELECT DISTINCT * FROM delivery_log) WHERE latency_ms IS NOT NULL GROUP BY 1, 2"""
    latencies = {row[:2]: row[2] for row in collect_tuples(run_sql(folder, sql))}
    result = collect_tuples(reports.post_latency_quantiles(spark, folder))
    assert bag(row[:3] for row in result) == bag(
        (*k, len(v)) for k, v in latencies.items()
    )
    for row in result:
        assert_quantiles(row[3:], latencies[row[:2]])
