"""Shared Spark helpers for corpus operators: input selection, materialization and Arrow UDFs."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lakeferry
from lakeferry import tuning
from lakeferry.functions.columns import column
from lakeferry.llm.arrays import run_starts, slices_by_weight
from lakeferry.session import configured
from lakeferry.storage import (
    Folder,
    run_outside_scratch_scope,
    scratch_folder,
    scratch_scope,
)

# The DDL type of `document_key`.
DOCUMENT_KEY = "struct<doc_id: long, digest: long>"

# One output batch of a UDF: an array for each column in its schema.
Columns = list[pa.Array | np.ndarray | list]

# Shuffle files are no longer needed once an intermediate result has been written.
_STORE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def text_or_empty(text_column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(column(text_column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with internal columns."""
    return docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID."""
    doc_id = column(id_column).cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty(text_column)).alias("digest"))


def select_key_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Like `select_id_and_text`, but select the `document_key` as `doc` instead of the ID."""
    key = document_key(id_column, text_column)
    return docs.select(key.alias("doc"), text_or_empty(text_column).alias("text"))


def unused_column_name(frame: DataFrame, candidate: str) -> str:
    """Return a column name that does not collide with any column in `frame`."""
    existing_names = {name.lower() for name in frame.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def filter_by_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Semi-join `docs` on `key` with the single-column DataFrame `keys`."""
    key_name = unused_column_name(docs, "key")
    # Use a shuffle hash join to avoid sorting the documents.
    return docs.join(
        keys.toDF(key_name).hint("shuffle_hash"), key == col(key_name), "left_semi"
    )


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize `frame` to shared storage so it is computed once and survives executor loss."""
    return materialize_with_cleanup(frame.sparkSession, purpose, lambda: frame)


def materialize_with_cleanup(
    spark: SparkSession, purpose: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `steps`, then delete the intermediate tables it stored."""
    path = f"{scratch_folder(spark, purpose)}/rows"
    with scratch_scope():
        frame = steps()
        with configured(spark, _STORE_SETTINGS):
            frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def repartition_round_robin(frame: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Assign `key` values from 0 to `n_keys` to partitions round-robin to avoid hash skew."""
    spark = frame.sparkSession
    max_partitions = max(
        tuning.shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    n_partitions = max(1, min(n_keys, max_partitions))
    return frame.repartitionById(n_partitions, (col(key) % n_partitions).cast("int"))


def map_texts(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = 2 << 20,
) -> DataFrame:
    """Apply `func` to each partition, split into chunks of about `chunk_bytes` of `text`."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, end in slices_by_weight(sizes, chunk_bytes):
                yield batch.slice(start, end - start)

    return map_batches(frame, lambda batches: func(iter_chunks(batches)), schema)


def map_groups(
    partitioned: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply `func` to each group of a DataFrame already partitioned by the integer column `key`.

    Group sizes must be bounded. Set `min_rows` to batch adjacent small groups into one call.
    """

    def rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        n_buffered, last_key = 0, None
        for batch in filter(len, batches):
            keys, offset = batch[key].to_numpy(), 0
            for boundary in run_starts(keys)[int(keys[0] == last_key) :].tolist():
                if n_buffered + boundary - offset >= min_rows:
                    yield pa.concat_batches(
                        [*buffer, batch.slice(offset, boundary - offset)]
                    )
                    buffer, n_buffered, offset = [], 0, boundary
            buffer.append(batch.slice(offset))
            n_buffered = n_buffered + len(batch) - offset
            last_key = keys[-1]
        if buffer:
            yield pa.concat_batches(buffer)

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group_batch in rebatch_by_key(batches):
            yield from func(group_batch)

    return map_batches(partitioned.sortWithinPartitions(key), apply_to_groups, schema)


def map_batches(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns."""
    _ship_library(frame.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _as_array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return frame.mapInArrow(process_partition, spark_schema)


def _as_array(values: pa.Array | np.ndarray | list, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package = Path(lakeferry.__file__).parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    folder = Folder(
        spark, run_outside_scratch_scope(lambda: scratch_folder(spark, "library"))
    )
    spark.sparkContext.addPyFile(
        folder.add_file("lakeferry-sources.zip", archive.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)
