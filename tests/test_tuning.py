"""Tests that plan selection depends on row count, regardless of how the rows are stored."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from lakeferry import tuning
from lakeferry.operators.skew import detect_skew
from lakeferry.session import configured
from lakeferry.storage import Folder, write_table


def test_millions_of_highly_compressed_rows_are_not_small_or_broadcastable(
    spark, tmp_path
):
    df = write_table(
        spark.range(5_000_000).select(lit("a").alias("tenant")), f"{tmp_path}/t"
    )
    assert Folder(spark, f"{tmp_path}/t").size_in_bytes() < 100_000
    assert not (tuning.is_tiny(df) or tuning.is_small(df) or tuning.fits_broadcast(df))
    assert len(detect_skew(df, ["tenant"]).groups) == 1
    assert tuning.fits_broadcast(df.distinct())


def test_detects_skew_for_tenant_with_ten_percent_of_wide_rows(spark, tmp_path):
    notes_expr = (
        "array_join(transform(sequence(1, 32), n -> sha2(concat(id, '-', n), 256)), '')"
    )
    wide_df = spark.range(10_000).selectExpr(
        "if(id % 10 = 0, -1, id) AS tenant", f"{notes_expr} AS notes"
    )
    with configured(spark, {tuning.HOT_GROUP_MIN_ROWS.key: 200}):
        skew = detect_skew(write_table(wide_df, f"{tmp_path}/t"), ["tenant"])
    assert list(map(skew.estimated_rows, skew.groups)) == pytest.approx(
        [1_000], rel=0.2
    )
