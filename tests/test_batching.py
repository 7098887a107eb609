"""Test the batching operators against brute-force reference implementations."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import timedelta
from itertools import accumulate, batched
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakeferry import tuning
from lakeferry.operators import batching
from lakeferry.operators.export_payloads import export_payloads
from lakeferry.operators.flush_rule import FlushRule
from lakeferry.operators.timed_batching import timed_batches
from lakeferry.session import configured
from tests.support import (
    timestamp_at,
    bag,
    make_dataframe,
    make_items_table,
    collect_tuples,
)


def make_table_with_tenant_sizes(spark, sizes):
    rows = [
        (n, tenant, None, timestamp_at(0))
        for tenant, size in sizes.items()
        for n in range(size)
    ]
    return make_items_table(spark, rows)


def test_only_last_batch_per_tenant_is_partial(spark):
    table = make_table_with_tenant_sizes(
        spark, {"a": 99, "b": 100, "c": 101, "": 250, None: 5}
    )
    result = batching.tenant_batches(table, col("record_id"))
    assert sorted(collect_tuples(result, "tenant_id", "batch_no", "n_rows")) == [
        *[("", 0, 100), ("", 1, 100), ("", 2, 50)],
        *[("a", 0, 99), ("b", 0, 100), ("c", 0, 100), ("c", 1, 1)],
    ]


def test_rejects_zero_batch_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        batching.tenant_payloads(make_table_with_tenant_sizes(spark, {}), size=0)


@pytest.mark.parametrize("size", [1, 4, 7])
def test_export_payloads_repeat_rows_for_each_lookup(spark, size):
    tenant_counts = {
        f"{n}x{k}": (n, k)
        for n in (*range(9), 39, 40, 41, 70, 107)
        for k in (0, 1, 2, 45)
    }
    table = make_table_with_tenant_sizes(
        spark, {tenant: n for tenant, (n, _) in tenant_counts.items()}
    )
    lookups = [(tenant,) for tenant, (_, k) in tenant_counts.items() for _ in range(k)]
    result = collect_tuples(
        export_payloads(make_dataframe(spark, lookups, "tenant_id string"), table, size)
    )
    assert bag(row[:4] for row in result) == bag(
        (tenant, batch_no, len(ids), list(ids))
        for tenant, (n, k) in tenant_counts.items()
        for batch_no, ids in enumerate(batched(list(range(n)) * k, size))
    )
    assert all(
        [row["record_id"] for row in json.loads(payload)] == ids
        for *_, ids, payload in result
    )


HOT_TENANT_RECORD_IDS = {
    "different": list(range(203)),
    "in threes": sorted(list(range(50)) * 3),
    "mostly copies": [1, 2] + [3] * 150 + [4],
    "barely hot": list(range(33)),
    "ordinary": list(range(9)),
}


def make_skewed_table(spark):
    rows = [
        (n, tenant, None, timestamp_at(0))
        for tenant, ids in HOT_TENANT_RECORD_IDS.items()
        for n in ids
    ]
    return make_items_table(spark, rows[::-1])


@pytest.mark.parametrize("size", [3, 100])
def test_batches_match_reference_across_hot_tenant_partitions(spark, large_scale, size):
    assert bag(
        batching.tenant_batches(make_skewed_table(spark), col("record_id"), size)
    ) == bag(
        (tenant, batch_no, len(batch), list(batch))
        for tenant, ids in HOT_TENANT_RECORD_IDS.items()
        for batch_no, batch in enumerate(batched(ids, size))
    )


@pytest.mark.parametrize("size", [2, 100])
def test_hot_tenant_batches_are_contiguous_across_lookups(spark, either_join, size):
    lookups = make_dataframe(
        spark, [(tenant,) for tenant in HOT_TENANT_RECORD_IDS] * 11, "tenant_id string"
    )
    with configured(spark, {tuning.HOT_GROUP_MIN_ROWS.key: 20 if size == 100 else 70}):
        result = export_payloads(lookups, make_skewed_table(spark), size)
    assert bag(result, "tenant_id", "batch_no", "record_ids") == bag(
        (tenant, batch_no, list(batch))
        for tenant, ids in HOT_TENANT_RECORD_IDS.items()
        for batch_no, batch in enumerate(batched(ids * 11, size))
    )


def test_unordered_batches_spread_hot_tenant_across_buckets(spark, large_scale):
    sizes = {"hot": 2_001, "small": 11}
    rows = collect_tuples(
        batching.assign_unordered_batches(
            make_table_with_tenant_sizes(spark, sizes), size=10
        )
    )
    batches = Counter(
        (tenant, batch_id, n_rows) for _, tenant, _, _, batch_id, n_rows in rows
    )
    assert Counter(row[1] for row in rows) == sizes
    assert all(count == n_rows <= 10 for (_, _, n_rows), count in batches.items())
    assert sum(tenant == "hot" for tenant, _, _ in batches) <= math.ceil(2_001 / 9)
    assert len({batch_id.split("/")[1] for _, batch_id, _ in batches}) > 8


def batch_by_size_or_deadline(arrivals, size):
    """Yield the expected batches for one tenant, computed row by row."""
    batches = []
    for arrived_at, record_id in sorted(arrivals):
        if (
            not batches
            or len(batches[-1]) == size
            or arrived_at >= batches[-1][0][0] + timedelta(0, 1)
        ):
            batches.append([])
        batches[-1].append((arrived_at, record_id))
    for batch_no, batch in enumerate(batches):
        opened_at = batch[0][0]
        is_full = len(batch) == size
        flush_event = (
            ("size", batch[-1][0])
            if is_full
            else ("timer", opened_at + timedelta(0, 1))
        )
        yield batch_no, len(batch), [
            record_id for _, record_id in batch
        ], opened_at, *flush_event


@pytest.mark.parametrize(("size", "batches_per_block"), [(1, 3), (5, 1), (6, 4)])
def test_timed_batches_match_reference_across_blocks(
    spark, large_scale, size, batches_per_block
):
    rng = Random(size)
    gaps_by_tenant = {
        "never idle": rng.choices([0, 0, 0.1, 0.25, 0.5], k=900),
        "bursty": rng.choices([0, 0, 0, 0.999999, 1, 7], k=90),
        "all at once": [0] * 61,
        "single": [0],
    }
    arrivals_by_tenant = {
        tenant: [
            (timestamp_at(seconds), rng.randrange(10**6))
            for seconds in accumulate(gaps)
        ]
        for tenant, gaps in gaps_by_tenant.items()
    }
    rows = [
        (n, tenant, None, ts)
        for tenant, arrivals in arrivals_by_tenant.items()
        for ts, n in arrivals
    ]
    result = timed_batches(
        make_items_table(spark, rows), size, 1_000, batches_per_block
    )
    assert bag(result) == bag(
        (tenant, *batch)
        for tenant, arrivals in arrivals_by_tenant.items()
        for batch in batch_by_size_or_deadline(arrivals, size)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 12), min_size=8, max_size=40), st.integers(1, 4))
def test_block_transitions_match_batch_boundaries_for_each_offset(gaps, size):
    rule = FlushRule(size, wait_micros=10)
    block_size = len(gaps) - (size - 1)
    times = pa.array([list(accumulate(gaps))])
    sizes = pa.array([block_size])
    for offset, transition in enumerate(rule.handovers(times, sizes)[0].as_py()):
        boundaries = rule.cuts(times, sizes, pa.array([offset]))[0].as_py()
        assert transition == [boundaries[-1] - block_size, len(boundaries) - 1]
