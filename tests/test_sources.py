from __future__ import annotations

from datetime import datetime, timezone

import pytest

from lakeferry.operators import filters
from lakeferry.sources import queue
from lakeferry.sources.lake import LakeTable, TableError, follow_table, open_table
from tests.support import (
    timestamp_at,
    bag,
    make_dataframe,
    make_items_table,
    collect_tuples,
)


def test_reading_table_by_name_or_path_returns_same_rows(spark, tmp_path):
    df = make_items_table(
        spark,
        [(1, " a", 5, timestamp_at(0.000001)), (2, None, None, timestamp_at(0))] * 2,
    ).rows
    path = str(tmp_path / "items")
    df.write.parquet(path)
    spark.sql(f"CREATE DATABASE named_shop LOCATION '{tmp_path}/database'")
    spark.catalog.createTable("named_shop.items", path)
    catalog_table = open_table(spark, "named_shop.items", catalog="spark_catalog")
    assert (
        bag(catalog_table.rows)
        == bag(open_table(spark, "any", path=path).rows)
        == bag(df)
    )
    assert follow_table(spark, "named_shop.items").rows.isStreaming
    assert follow_table(spark, "any", path=path).rows.isStreaming


def test_refreshed_table_includes_externally_appended_rows(spark, tmp_path):
    df = make_items_table(spark, [(1, "a", 5, timestamp_at(0))]).rows
    path = str(tmp_path / "items")
    df.write.parquet(path)
    spark.sql(f"CREATE DATABASE growing_shop LOCATION '{tmp_path}/database'")
    spark.catalog.createTable("growing_shop.items", path)
    assert open_table(spark, "growing_shop.items").rows.count() == 1
    df.write.parquet(path, "append")
    assert open_table(spark, "growing_shop.items", refresh=True).rows.count() == 2


def test_missing_table_or_tenant_column_raises_table_error(spark, tmp_path):
    with pytest.raises(TableError, match="Cannot open table shop.nothing"):
        open_table(spark, "shop.nothing")
    with pytest.raises(TableError, match="Cannot open table"):
        open_table(spark, "shop.items", path=str(tmp_path / "nothing"))
    with pytest.raises(TableError, match="no column 'tenant_id'"):
        LakeTable(spark.range(1), "shop.items")


def test_numeric_tenant_id_matches_only_canonical_decimal_string(spark):
    table = make_items_table(spark, [(7,), (None,)], "tenant_id long")
    counts = [
        filters.filter_by_tenant(table, tenant_id).count()
        for tenant_id in ("7", "007", "x", "9" * 30)
    ]
    assert counts == [1, 0, 0, 0]


@pytest.mark.parametrize(
    "zone", [None, timezone.utc], ids=["timestamp_ntz", "timestamp"]
)
def test_recent_changes_cutoff_is_inclusive(spark, summer_time, zone):
    timestamps = [
        timestamp_at(seconds).replace(tzinfo=zone) for seconds in (-0.000001, 0, 10**7)
    ]
    schema = f"tenant_id long, updated_at {'timestamp' if zone else 'timestamp_ntz'}"
    table = make_items_table(spark, enumerate([*timestamps, None]), schema)
    assert sorted(
        collect_tuples(
            filters.filter_recently_changed(table, 1, timestamp_at(86_400)), "tenant_id"
        )
    ) == [(1,), (2,)]


def test_projection_accepts_wildcard_and_rejects_unknown_columns(spark):
    table = make_items_table(spark, [])
    assert filters.project(table, ["*", "price * 2 AS twice"]).columns == [
        *table.columns,
        "twice",
    ]
    with pytest.raises(TableError, match="cost"):
        filters.project(table, ["price", "cost + 1"])


def test_request_stream_requires_queue_location(spark):
    with pytest.raises(ValueError, match="required"):
        queue.read_request_stream(spark, "")


def test_converts_kafka_records_to_requests_with_unique_ids(spark, summer_time):
    sent_at = datetime(2025, 6, 1, tzinfo=timezone.utc)
    records = make_dataframe(
        spark,
        [
            (b"m", "é".encode(), 0, 1, sent_at),
            (None, None, 1, 0, sent_at),
            (b"m", b"", 1, 1, sent_at),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    requests = queue.requests_from_records(records)
    assert requests.dtypes == make_dataframe(spark, [], queue.REQUEST_SCHEMA).dtypes
    assert sorted(
        collect_tuples(requests, "request_id", "message_id", "sent_at", "body")
    ) == [
        (1, "1", timestamp_at(0), None),
        (65_536, "m", timestamp_at(0), "é"),
        (65_537, "m", timestamp_at(0), ""),
    ]
