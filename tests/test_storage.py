from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakeferry import tuning
from lakeferry.sinks.batch_tables import AppendedTable, CompactedTable, MergedTable
from lakeferry.storage import (
    Folder,
    materialize,
    materialize_by_label,
    scratch_folder,
    scratch_scope,
)
from tests.support import bag, collect_tuples


def totals(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_unit_counts(spark, start, end):
    return spark.range(start, end, numPartitions=1).withColumn("n", lit(1).cast("long"))


def simulate_interrupted_write(output_dir: Path) -> None:
    """Create the partial output of an interrupted write, using dummy file content."""
    output_dir.mkdir()
    (output_dir / "part-0.parquet").write_text("cut off")


def test_scratch_folders_use_shared_storage_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = Folder(spark, scratch_folder(spark, "lasting"))
    with scratch_scope():
        scoped_dir = Folder(spark, scratch_folder(spark, "scoped"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_dir.path.startswith(checkpoint_dir)


def test_many_materialized_duplicates_are_not_classified_as_small(spark):
    duplicates_df = materialize(
        spark.range(200_000).selectExpr("repeat('x', 50) AS text"), "copies"
    )
    assert not tuning.is_small(duplicates_df)


def test_scratch_folder_raises_on_cluster_without_shared_storage():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "work")


def test_appended_table_writes_are_idempotent_per_batch(spark, tmp_path):
    table = AppendedTable(Folder(spark, str(tmp_path)))
    table.append(spark.range(2), 0)
    failing_df = spark.range(1).selectExpr("bigint(raise_error('replayed')) AS id")
    assert bag(table.append(failing_df, 0)) == bag([(0,), (1,)])
    simulate_interrupted_write(tmp_path / "batch-0000000001")
    assert table.read().count() == 2
    table.append(spark.range(1), 1)
    assert bag(table.read()) == bag([(0,), (0,), (1,)])


def test_small_merged_table_stores_one_row_per_key(spark, tmp_path):
    table = MergedTable(Folder(spark, str(tmp_path)), totals)
    table.merge(make_unit_counts(spark, 0, 2), 0)
    simulate_interrupted_write(tmp_path / "segment-0000000000-0000000001")
    assert table.last_batch_id() == 0
    for batch_id in (1, 1, 0):
        table.merge(make_unit_counts(spark, 1, 3), batch_id)
    stored_df = spark.read.parquet(*table.read().inputFiles())
    assert sorted(collect_tuples(stored_df)) == [(0, 1), (1, 2), (2, 1)]
    assert table.superseded_paths() == [f"{tmp_path}/segment-0000000000-0000000000"]


def test_merged_table_expires_only_superseded_segments_it_wrote(spark, tmp_path):
    MergedTable(Folder(spark, str(tmp_path)), totals).merge(
        make_unit_counts(spark, 0, 1), 0
    )
    restarted_table = MergedTable(Folder(spark, str(tmp_path)), totals, grace_batches=1)
    for batch_id in range(1, 5):
        restarted_table.merge(make_unit_counts(spark, 0, 1), batch_id)
    assert sorted(int(path.name.split("-")[2]) for path in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]
    assert collect_tuples(restarted_table.read()) == [(0, 5)]


def test_large_merged_table_is_not_rewritten_for_small_batches(
    spark, large_scale, tmp_path
):
    table = MergedTable(Folder(spark, str(tmp_path)), totals)
    table.merge(make_unit_counts(spark, 0, 50_000), 0)
    for batch_id in range(1, 8):
        table.merge(make_unit_counts(spark, 0, 3), batch_id)
    segments = {Path(file).parent.name for file in table.read().inputFiles()}
    assert "segment-0000000000-0000000000" in segments and len(segments) <= 4
    assert sorted(collect_tuples(table.read().groupBy("n").count())) == [
        (1, 49_997),
        (8, 3),
    ]


def test_compacted_table_limits_segments_and_preserves_all_rows(spark, tmp_path):
    table = CompactedTable(
        Folder(spark, str(tmp_path)), lambda rows: rows, max_segments=3
    )
    segment_counts = []
    for batch_id in range(5):
        table.merge(make_unit_counts(spark, 0, 2), batch_id)
        segment_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert segment_counts == [1, 2, 3, 1, 2]
    assert bag(table.read()) == bag([(0, 1), (1, 1)] * 5)


def test_materialize_by_label_reads_each_partition_separately(spark, large_scale):
    df = spark.range(5).selectExpr(
        "nullif(id div 2, 2) AS n", "if(id < 2, 'a', 'b') AS pile"
    )
    partition_dfs = materialize_by_label(df, "piles", "pile", ["a", "b", "c"]).values()
    assert list(map(bag, partition_dfs)) == [
        bag([(0,), (0,)]),
        bag([(1,), (1,), (None,)]),
        bag([]),
    ]
    assert list(map(tuning.source_rows, partition_dfs)) == [2, 3, 0]
