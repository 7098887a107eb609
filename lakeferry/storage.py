"""Parquet tables and scratch directories on any file system that Spark can access."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import Context, ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeferry import tuning
from lakeferry.session import configured

# Payloads can be megabytes each, so dictionary encoding and statistics do not help. Small pages and
# row groups keep a reader's column batches small. This requires Snappy: row groups are split by
# compressed size, and a stronger codec would fit gigabytes of repeated rows into one.
_PAYLOAD_TABLE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#payload": "false",
    "parquet.column.statistics.enabled#payload": "false",
}

# Every JSON row repeats its field names, which zstd compresses much better than Snappy.
JSON_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#row_json": "false",
}

# Parquet's default row group size, which is the most that a task buffers per output file.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

_COMMIT_MARKER = "_SUCCESS"

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scoped_folders")


@dataclass(frozen=True)
class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        file_system, hadoop_path = self._resolve()
        return file_system.exists(hadoop_path)

    def is_committed(self) -> bool:
        """Return whether `write_table` finished writing to this directory."""
        return self.child(_COMMIT_MARKER).exists()

    def mark_committed(self) -> None:
        """Write the commit marker if it is missing. Spark only writes it when configured to."""
        if not self.is_committed():
            self.add_file(_COMMIT_MARKER, b"")

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its path. The file must not already exist."""
        file_system, hadoop_path = self.child(name)._resolve()
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(content)
        return self.child(name).path

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        file_system, hadoop_path = self._resolve()
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(hadoop_path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def move_to(self, target: Folder) -> None:
        """Move the directory to `target`. The target must not exist, but its parent must."""
        file_system, hadoop_path = self._resolve()
        if target.exists() or not file_system.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"Cannot move {self.path} to {target.path}.")

    def size_in_bytes(self) -> int:
        file_system, hadoop_path = self._resolve()
        return file_system.getContentSummary(hadoop_path).getLength()

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


@dataclass(frozen=True)
class ManagedFolder(Folder):
    """A directory created by this process. Only managed directories are ever deleted."""

    def remove(self) -> None:
        file_system, hadoop_path = self._resolve()
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that all executors can access and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = ManagedFolder(
        spark, f"{_shared_root(spark)}/lakeferry-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = folder._resolve()
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within the block when it exits."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def run_outside_scratch_scope[T](func: Callable[[], T]) -> T:
    """Call `func` outside any `scratch_scope`, keeping its directories until application exit."""
    return Context().run(func)


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write `df` to `path` as Parquet and return a DataFrame that reads it back.

    Raises:
        FileExistsError: If `path` exists and `replace` is false. Raised before any computation.
    """
    if not replace and Folder(df.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists already.")
    writer = df.write.options(**_table_options(df.columns))
    writer.parquet(path, mode="overwrite" if replace else "error")
    Folder(df.sparkSession, path).mark_committed()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str, compressed: bool = False) -> DataFrame:
    """Compute `df` once and write it to shared storage so that it survives executor loss.

    The data is uncompressed by default. Spark chooses broadcast joins by on-disk size, and heavily
    duplicated data looks small once compressed. Only set `compressed` when downstream joins do not
    rely on Spark's automatic broadcast selection.
    """
    path = f"{scratch_folder(df.sparkSession, purpose)}/rows"
    writer = df.write.option("parquet.enable.dictionary", compressed)
    writer.parquet(path, compression="zstd" if compressed else "none")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_needed(
    df: DataFrame, purpose: str, compressed: bool = False
) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if tuning.is_small(df) else materialize(df, purpose, compressed)


def materialize_by_label(
    df: DataFrame, purpose: str, label_col: str, labels: Sequence[str]
) -> dict[str, DataFrame]:
    """Split `df` on `label_col` into one DataFrame for each value in `labels`.

    As in `materialize_if_needed`, small inputs are not materialized. Others are written in one
    pass, compressed and partitioned by `label_col`, so each result scans only its own partition.
    """
    if tuning.is_small(df):
        return {
            label: df.where(df[label_col] == label).drop(label_col) for label in labels
        }
    spark = df.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES // len(labels))
    # Allow one concurrent writer per label so that tasks do not have to sort their rows.
    with configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": len(labels) + 1}
    ):
        writer.parquet(path, partitionBy=label_col, compression="zstd")

    def read_partition(label: str) -> DataFrame:
        # Spark does not create a directory for an empty partition.
        folder = Folder(spark, f"{path}/{label_col}={label}")
        file_system, hadoop_path = folder._resolve()
        file_system.mkdirs(hadoop_path)
        return spark.read.schema(df.drop(label_col).schema).parquet(folder.path)

    return {label: read_partition(label) for label in labels}


def _table_options(columns: list[str]) -> dict[str, str]:
    if "payload" in columns:
        return _PAYLOAD_TABLE_OPTIONS
    return JSON_ROW_OPTIONS if {"row_no", "row_json"} <= set(columns) else {}


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
    return sc.getCheckpointDir()
