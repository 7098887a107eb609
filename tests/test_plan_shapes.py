"""Test that physical plans avoid unnecessary scans, shuffles and expensive operators."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from lakeferry import tuning
from lakeferry.operators.batching import tenant_payloads
from lakeferry.operators.groups import PART
from lakeferry.queries.catalog import all_queries
from lakeferry.session import configured
from lakeferry.sources.dataset import Dataset
from tests.support import explain_plan

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("tenant_filter", "EqualTo(tenant_id,"),
        ("recent_changes", "GreaterThanOrEqual(updated_at,2025-06-24T00:00)"),
        ("recent_request_rows", "GreaterThanOrEqual(updated_at,"),
        ("drop_null_tenants", "IsNotNull(tenant_id)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_folder, name, pushed):
    plan = explain_plan(QUERIES[name].run(spark, sample_folder), "formatted")
    assert any(pushed in line for line in re.findall("PushedFilters: .*", plan))


@pytest.mark.parametrize(
    "name", ["request_row_counts", "partial_answers", "request_top_k", "timed_batches"]
)
def test_unused_columns_are_pruned(spark, sample_folder, name):
    plan = explain_plan(QUERIES[name].run(spark, sample_folder), "formatted")
    read_schemas = re.findall("ReadSchema: .*", plan)
    assert read_schemas and not any("notes" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "name", ["answer_requests", "any_schema_export", "delta_export", "delivery_gaps"]
)
def test_plan_has_no_cartesian_nested_loop_or_python_operators(
    spark, sample_folder, name
):
    plan = explain_plan(QUERIES[name].run(spark, sample_folder))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


def test_unskewed_tenant_batching_shuffles_once_before_json_encoding(
    spark, sample_folder
):
    plan = explain_plan(tenant_payloads(Dataset(spark, sample_folder).table()))
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "Json" in post_shuffle and "Json" not in pre_shuffle


def test_hot_tenant_batching_adds_no_scan_or_shuffle(spark, sample_folder, large_scale):
    plan = explain_plan(tenant_payloads(Dataset(spark, sample_folder).table()))
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert PART in pre_shuffle.splitlines()[0] and plan.count("FileScan") == 1
    assert "Json" in post_shuffle and "Json" not in pre_shuffle


@pytest.fixture
def large_table_plans(spark, sample_folder, monkeypatch):
    """Provide a function that runs a query with large-table settings.

    It returns the plans of any intermediate writes, followed by the final query plan.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def capture_plans(name):
        settings = {
            tuning.SMALL_INPUT_BYTES.key: 0,
            tuning.HOT_GROUP_MIN_ROWS.key: 20,
            "spark.sql.maxMetadataStringLength": 2_000,
        }
        with configured(spark, settings):
            plans.append(explain_plan(QUERIES[name].run(spark, sample_folder)))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return capture_plans


def find_table_scans(plans):
    return re.findall(r"FileScan .*/businesses\.parquet.*", "".join(plans))


@pytest.mark.parametrize(
    ("name", "most"),
    [("answer_requests", 4), ("answer_export", 3), ("request_top_k", 2)],
)
def test_query_mode_limits_large_table_scan_count(large_table_plans, name, most):
    assert 1 <= len(find_table_scans(large_table_plans(name))) <= most


def test_top_k_lookups_apply_partial_limit_before_shuffle(large_table_plans):
    lines = large_table_plans("request_top_k")[-1].splitlines()
    scan_index = next(n for n, line in enumerate(lines) if find_table_scans(line))
    shuffle_index = max(
        n for n, line in enumerate(lines[:scan_index]) if "- Exchange" in line
    )
    assert any(
        re.search("WindowGroupLimit.*Partial", line)
        for line in lines[shuffle_index:scan_index]
    )


def test_candidates_are_projected_before_materialization(large_table_plans):
    scans = find_table_scans(large_table_plans("recent_request_rows"))
    assert scans and all("GreaterThanOrEqual(updated_at," in scan for scan in scans)
    assert not any("notes" in scan for scan in scans)
