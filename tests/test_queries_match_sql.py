"""Test that every query with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

from functools import partial

import pytest

from lakeferry import tuning
from lakeferry.queries import services
from lakeferry.queries.catalog import all_queries
from lakeferry.session import configured
from lakeferry.streaming.replay import Replay
from tests.support import bag, run_sql

QUERIES = {name: query for name, query in all_queries().items() if query.sql}

WITH_LARGE_SCALE_PLANS = [
    "active_since_filter",
    "answer_export",
    "answer_requests",
    "delta_export",
    "partial_answers",
    "tenant_export",
    "tenant_lookup_join",
    "tenant_order_by",
    "tenant_rows",
]


def assert_matches_sql(spark, folder, query_name):
    actual = QUERIES[query_name].run(spark, folder).toArrow()
    expected = run_sql(folder, QUERIES[query_name].sql)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert bag(actual) == bag(expected)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables(spark, odd_folder, summer_time, name):
    assert_matches_sql(spark, odd_folder, name)


@pytest.mark.parametrize("name", WITH_LARGE_SCALE_PLANS)
def test_matches_sql_on_edge_case_tables_with_large_scale_plans(
    spark, odd_folder, large_scale, name
):
    assert_matches_sql(spark, odd_folder, name)


@pytest.mark.parametrize(
    "name", ["answer_export", "answer_requests", "request_top_k", "tenant_lookup_join"]
)
def test_matches_sql_with_large_tables_and_broadcast_requests(
    spark, odd_folder, large_scale, name
):
    with configured(spark, {tuning.BROADCAST_ROWS.key: 10_000}):
        assert_matches_sql(spark, odd_folder, name)


@pytest.mark.parametrize(
    "name", ["tenant_export", "answer_requests", "request_rejects"]
)
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(spark, sample_folder, name)


@pytest.mark.parametrize(
    "name", ["stream_active_filter", "active_tenant_feed", "stream_lookup_join"]
)
def test_matches_sql_with_two_streams_and_one_file_per_trigger(
    spark, sample_folder, monkeypatch, name
):
    monkeypatch.setattr(services, "Replay", partial(Replay, periods=1, portion=1))
    original_stage = Replay._stage

    def stage_in_three_files(replay, df, *args):
        return original_stage(replay, df.repartition(3), *args)

    monkeypatch.setattr(Replay, "_stage", stage_in_three_files)
    assert_matches_sql(spark, sample_folder, name)
