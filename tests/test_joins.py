from __future__ import annotations

from pyspark.sql.functions import col, spark_partition_id

from lakeferry import tuning
from lakeferry.operators.joins import join_summary, prefilter_by_keys
from lakeferry.operators.lanes import fan_out_join, fan_out_scan_join
from lakeferry.session import configured
from lakeferry.storage import write_table
from tests.support import bag, explain_plan, collect_tuples


def test_fan_out_join_splits_skewed_key_and_matches_plain_join(spark, either_join):
    df = spark.range(60).selectExpr("id % 10 AS key", "id div 20 AS value")
    requests = spark.range(900).selectExpr(
        "id AS request", "if(id < 800, 0, id - 800) AS key"
    )
    joined = fan_out_join(df, requests, ["key"], "value")
    assert bag(joined) == bag(df.join(requests, "key"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_sizes = [
            n for _, n in collect_tuples(joined.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_fan_out_scan_join_splits_skewed_key_and_matches_plain_join(spark, large_scale):
    df = spark.range(900).selectExpr("id", "if(id < 600, 0, id % 50) AS key")
    requests = spark.range(100).selectExpr("id AS request", "id % 50 AS key")
    joined = fan_out_scan_join(df, requests, "key", "id")
    assert bag(joined) == bag(df.join(requests, "key"))
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        partition_sizes = [
            n for _, n in collect_tuples(joined.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_fan_out_scan_join_shuffles_only_skewed_keys_for_few_requests(
    spark, large_scale, tmp_path
):
    df = write_table(
        spark.range(90).selectExpr("id", "id % 9 AS key"), str(tmp_path / "rows")
    )
    key_expr = "CASE WHEN id < 40 THEN 0 WHEN id >= 80 THEN id - 80 END AS key"
    requests = spark.range(85).selectExpr("id AS request", key_expr)
    with configured(spark, {tuning.BROADCAST_ROWS.key: 100}):
        joined = fan_out_scan_join(df, requests, "key", "id")
    assert bag(joined) == bag(df.join(requests, "key"))
    unskewed_plan, skewed_plan = explain_plan(joined).split("REPARTITION_BY_NUM")
    assert "FileScan" in unskewed_plan
    assert "EqualTo(key,0)" in skewed_plan


def test_join_summary_supports_aqe_skew_join(spark, large_scale):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    summary = spark.range(3_000).groupBy((col("id") % 1_000).alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with configured(spark, low_skew_thresholds):
        joined = join_summary(df, summary, ["key"], "left")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in explain_plan(joined)


def test_prefilter_pushes_small_side_keys_down_to_large_scan(spark, tmp_path):
    large_df = write_table(spark.range(200_000), str(tmp_path / "large"))
    with configured(spark, {tuning.SMALL_INPUT_BYTES.key: 100_000}):
        few_keys_df, many_keys_df = (
            prefilter_by_keys(large_df, spark.range(n_keys), "id")
            for n_keys in (3, 5_000)
        )
        assert prefilter_by_keys(large_df, large_df, "id") is large_df
        assert prefilter_by_keys(large_df, spark.range(0), "id").isEmpty()
    assert "PushedFilters: [In(id" in explain_plan(few_keys_df)
    assert (few_keys_df.count(), many_keys_df.count()) == (3, 5_000)
