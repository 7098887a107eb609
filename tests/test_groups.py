"""Test that hot groups are split across tasks and give the same results as a standard window."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, udf, when

from lakeferry import tuning
from lakeferry.functions.columns import SortKey, sort_orders
from lakeferry.operators import groups
from lakeferry.operators.groups import GROUP_SIZE, POSITION
from lakeferry.operators.layout import build_partition_layout
from lakeferry.operators.skew import RANGE, Range, detect_skew
from lakeferry.operators.sweeps import RUNNING, TOTAL, PartitionedWindow
from lakeferry.operators.top_rows import (
    SHORT_LIMIT,
    prune_by_sample_cutoff,
    top_n_per_group,
)
from lakeferry.session import configured
from tests.support import bag, explain_plan, collect_tuples

N_ROWS = 6_000
MIXED_ORDER = [
    SortKey("text", descending=True),
    SortKey("score"),
    SortKey("id", descending=True),
]


@pytest.fixture
def skewed(spark, large_scale):
    """Return skewed rows: a third with key `hot`, a third with a null key, the rest evenly spread."""
    return spark.range(N_ROWS, numPartitions=6).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "elt(int(pmod(hash(id), 5)) + 1, NULL, '', 'a', 'é', '🥝') AS text",
        "array(NULL, double('nan'), -0.0d, 0.0d, double('-inf'), 1.5d)[pmod(hash(-id), 6)] score",
    )


def max_partition_size(df):
    with configured(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
        return max(
            n_rows
            for _, n_rows, _ in collect_tuples(
                by_partition.agg(F.count("*"), F.max(POSITION))
            )
        )


def test_detect_skew_flags_only_large_groups(skewed):
    skew = detect_skew(skewed, ["key"])
    assert list(map(skew.estimated_rows, skew.groups)) == pytest.approx(
        [N_ROWS / 3] * 2, rel=0.05
    )
    assert bag(skewed.where(skew.is_hot).select("key").distinct()) == bag(
        [("hot",), (None,)]
    )
    assert not detect_skew(skewed, ["id"]).groups


@pytest.mark.parametrize("limit", [None, 700])
def test_row_numbers_match_standard_window(skewed, limit):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "id",
        (row_number().over(window.orderBy(*sort_orders(MIXED_ORDER))) - 1).alias(
            "position"
        ),
        F.count("*").over(window),
    ).where(col("position") < (limit or N_ROWS))
    actual = groups.number_rows(skewed, ["key"], MIXED_ORDER, limit and lit(limit))
    assert bag(actual, "id", POSITION, GROUP_SIZE) == bag(expected)


def test_running_aggregates_match_standard_window(skewed):
    partitioned_window = PartitionedWindow.along(skewed, ["key"], MIXED_ORDER)
    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy(*sort_orders(MIXED_ORDER))
    digit = col("id") % 7
    sparse_id = when(col("id") % 500 == 0, col("id"))
    assert partitioned_window.skew.groups
    assert bag(partitioned_window.running_sum(digit), "id", RUNNING, TOTAL) == bag(
        skewed.select(
            "id", F.sum(digit).over(running_window), F.sum(digit).over(group_window)
        )
    )
    assert bag(partitioned_window.running_min(sparse_id), "id", RUNNING) == bag(
        skewed.select("id", F.min(sparse_id).over(running_window))
    )


def test_ranges_are_balanced_with_mixed_sort_directions_and_nulls(spark, skewed):
    df = skewed.withColumn("all", lit(True))
    with configured(spark, {tuning.HOT_GROUP_MIN_ROWS.key: 8 * N_ROWS // 20}):
        skew = detect_skew(df, ["all"], MIXED_ORDER)
    sizes = collect_tuples(skew.locate(df, skew.ranges()).groupBy(RANGE).count())
    assert 19 <= len(sizes) <= 21
    assert max(count for _, count in sizes) < 2 * N_ROWS / 20


def test_hash_collision_with_hot_group_is_numbered_separately(spark, large_scale):
    # Hashing skips nulls, so the keys ('x', NULL) and (NULL, 'x') have the same hash.
    df = spark.range(505).selectExpr(
        "id", "if(id < 5, 'x', NULL) a", "if(id < 5, NULL, 'x') b"
    )
    numbered_df = groups.number_rows(df, ["a", "b"], ["id"])
    assert bag(numbered_df, "id", POSITION) == bag(
        (n, n if n < 5 else n - 5) for n in range(505)
    )


@pytest.mark.parametrize(
    "value", ["id", "0"], ids=["different rows", "copies of one row"]
)
def test_single_hot_group_is_split_across_tasks(spark, large_scale, value):
    df = spark.range(N_ROWS, numPartitions=3).selectExpr(
        "id div 1000000 AS key", f"{value} AS v"
    )
    numbered_df = groups.number_rows(df, ["key"], ["v"])
    assert sorted(collect_tuples(numbered_df, POSITION)) == [
        (position,) for position in range(N_ROWS)
    ]
    assert max_partition_size(numbered_df) < N_ROWS / 3


def test_fails_when_input_changes_between_passes(spark, large_scale, tmp_path):
    marker = tmp_path / "changed"
    is_visible = udf(lambda n: n != 7 or marker.exists(), "boolean")
    df = (
        spark.range(200, numPartitions=2)
        .where(is_visible("id"))
        .selectExpr("id", "id < 0 AS key")
    )
    numbered_df = groups.number_rows(df, ["key"], ["id"])
    marker.touch()
    with pytest.raises(PySparkException, match="changed while they were being read"):
        numbered_df.collect()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=9),
    st.integers(0, 12),
    st.booleans(),
)
def test_each_partition_receives_its_rows_plus_overlap(sizes, overlap, wrap_around):
    ranges = [Range(0, index // 2 + 1, "{}", False) for index in range(len(sizes))]
    layout = build_partition_layout(ranges, sizes, overlap, wrap_around)
    total = sum(sizes)
    starts = [0, *accumulate(sizes)]
    received = defaultdict(list)
    for index, assignments in enumerate(layout.homes):
        for partition, cycle in assignments:
            received[partition] += range(
                cycle * total + starts[index], cycle * total + starts[index + 1]
            )
    spans = layout.spans[1:]
    assert [n for span in spans for n in range(span.start, span.end)] == list(
        range(total)
    )
    for partition, (start, end, _, n_rows) in enumerate(spans, start=1):
        assert sorted(received[partition]) == list(range(start, start + n_rows))
        assert start == end or start + n_rows >= min(
            end + overlap, math.inf if wrap_around else total
        )


def test_small_limit_is_applied_before_shuffle(skewed):
    plan = explain_plan(top_n_per_group(skewed, ["key"], ["id"], SHORT_LIMIT))
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("fraction", [0.0, 0.1, 1.0])
def test_sample_pruning_preserves_top_n(skewed, fraction):
    df = skewed.union(skewed)
    pruned_df = prune_by_sample_cutoff(
        df, ["key"], MIXED_ORDER, 7, df.sample(fraction, seed=1)
    )
    actual = top_n_per_group(pruned_df, ["key"], MIXED_ORDER, 7)
    assert bag(actual, "id", POSITION) == bag(
        top_n_per_group(df, ["key"], MIXED_ORDER, 7), "id", POSITION
    )
