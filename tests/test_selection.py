"""Test which data row requests materialize on a large table, and which plans read it."""

from __future__ import annotations

import re

import pytest

from lakeferry import tuning
from lakeferry.operators import intake, selection
from lakeferry.operators.answers import QueryMode
from lakeferry.operators.groups import PART
from lakeferry.plans.answers import store_requests
from lakeferry.session import configured
from lakeferry.storage import write_table
from tests.support import (
    timestamp_at,
    bag,
    body,
    make_items_table,
    make_lookup_body,
    explain_plan,
    make_requests,
    collect_tuples,
)

SCHEMA = "record_id long, tenant_id string, price int, updated_at timestamp_ntz"
RECENT_FILTER_SQL = (
    "FROM shop.items WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL '1' DAY )"
)


def make_query_mode(spark, rows, bodies, folder):
    table = make_items_table(spark, rows, SCHEMA)
    table = table.with_rows(write_table(table.rows, f"{folder}/lake"))
    requests = store_requests(
        intake.validate(make_requests(spark, bodies), table), str(folder)
    )
    return QueryMode(requests, table, timestamp_at(0))


def test_range_boundaries_are_computed_only_for_hot_tenant_candidates(
    spark, tmp_path, monkeypatch
):
    original_cut_into_parts = selection.cut_into_parts
    calls = []

    def spy_cut_into_parts(rows, keys, order):
        calls.append((rows, parts := original_cut_into_parts(rows, keys, order)))
        return parts

    monkeypatch.setattr(selection, "cut_into_parts", spy_cut_into_parts)
    unskewed_ids = range(1_100)
    hot_ids = range(2_000, 6_000)
    rows = [(n, f"t{n}", n, None) for n in unskewed_ids] + [
        (n, "hot", n, timestamp_at(0)) for n in hot_ids
    ]
    rows += [
        (0, "t0", 0, None),
        (-1, "t0", None, None),
        (-2, None, 1, timestamp_at(0)),
        (-3, "", 2, timestamp_at(0)),
    ]
    bodies = [make_lookup_body(f"t{n}", "price") for n in unskewed_ids]
    bodies += [
        make_lookup_body("hot", "price", "ORDER BY price DESC"),
        make_lookup_body("gone"),
        None,
    ]
    bodies += [body(f"SELECT price {RECENT_FILTER_SQL} ORDER BY price LIMIT 3;")]
    # The table exceeds the small-input threshold, but the hot tenant's rows alone do not.
    settings = {
        tuning.SMALL_INPUT_ROWS.key: 4_500,
        tuning.HOT_GROUP_MIN_ROWS.key: 1_000,
    }
    with configured(spark, settings):
        selected = bag(make_query_mode(spark, rows, bodies, tmp_path).rows("record_id"))

    expected = {n: [n] for n in unskewed_ids} | {
        0: [-1, 0, 0],
        1_100: hot_ids[::-1],
        1_103: [-2, -3, 2_000],
    }
    assert selected == bag(
        (n, *row) for n, ids in expected.items() for row in enumerate(ids, 1)
    )
    [(candidates, parts)] = calls
    assert tuning.source_rows(candidates) == len(hot_ids)
    assert PART in parts.keys


def test_many_requests_are_grouped_into_views_once(spark, tmp_path, written_plans):
    bodies = [
        make_lookup_body(f"t{n}", "price", "LIMIT 1" * (n % 2)) for n in range(9_000)
    ]
    answers = make_query_mode(spark, [(1, "t1", 4, None)], bodies, tmp_path).answers()
    plans = "".join([*written_plans, explain_plan(answers)])
    assert len(re.findall(r"keys=\[_view.*partial_collect_set", plans)) == 1
    assert collect_tuples(answers) == [(1, 1, '{"price":4}')]


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_payloads_scan_only_rows_for_their_request_type(
    spark, tmp_path, large_scale, written_plans, broadcast_rows
):
    rows = [(n, "hot", n, None) for n in range(10, 40)]
    rows += [
        (1, None, 1, timestamp_at(0)),
        (2, "a", None, timestamp_at(0)),
        (2, "a", None, timestamp_at(0)),
        (3, "", 3, timestamp_at(0)),
    ]
    bodies = [
        make_lookup_body("a", "price"),
        make_lookup_body("hot", "price", "LIMIT 1"),
        make_lookup_body("gone"),
        None,
    ]
    bodies += [
        body(f"SELECT price {RECENT_FILTER_SQL} LIMIT 3;"),
        body(f"SELECT price {RECENT_FILTER_SQL} ;"),
    ]
    with configured(spark, {tuning.BROADCAST_ROWS.key: broadcast_rows}):
        payloads = make_query_mode(spark, rows, bodies, tmp_path).payloads()

    recent_plan = written_plans[-1]
    lookup_plan = explain_plan(payloads)
    assert "=swept" in recent_plan and "/lake]" not in recent_plan
    # A hot tenant's top-k lookup reads the "swept" partition only when there are too many
    # lookups to broadcast.
    assert ("=swept" in lookup_plan) == (broadcast_rows == 0)
    duplicates_json = '[{"price":null},{"price":null}]'
    expected = [
        (0, "a", duplicates_json),
        (1, "hot", '[{"price":10}]'),
        (4, "a", duplicates_json),
        (5, "a", duplicates_json),
    ]
    expected += [(5, "", '[{"price":3}]')]
    assert bag(payloads, "request_id", "tenant_id", "payload") == bag(expected)
