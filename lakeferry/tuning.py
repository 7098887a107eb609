"""Thresholds for choosing between execution plans. They never affect results.

Each is read from the Spark session config and can be set with `--conf` like any other option.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_KIB = 1024
_MIB = 1024 * _KIB


@dataclass(frozen=True)
class Threshold:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size are not sampled for skew: sampling would cost more than it can save.
SMALL_INPUT_BYTES = Threshold("spark.lakeferry.smallInputBytes", 8 * _MIB)

# Small inputs also have a row limit, since any number of duplicates can compress to a small file.
SMALL_INPUT_ROWS = Threshold("spark.lakeferry.smallInputRows", 250_000)

# Groups below roughly this row count stay in one task, regardless of their share of the input.
HOT_GROUP_MIN_ROWS = Threshold("spark.lakeferry.hotGroupMinRows", 50_000)

# Maximum row count for broadcasting a narrow table, such as requests without their bodies.
BROADCAST_ROWS = Threshold("spark.lakeferry.broadcastRows", 1_000_000)

# Approximate number of requests served by each replica of a table row within a join task.
REQUESTS_PER_BUCKET = Threshold("spark.lakeferry.requestsPerLane", 256)

# The equivalent for exports, where each lookup's result is also posted.
LOOKUPS_PER_BUCKET = Threshold("spark.lakeferry.lookupsPerLane", 32)

# Merged tables below this size are fully rewritten, which avoids merge-on-read.
REWRITE_BYTES = Threshold("spark.lakeferry.rewriteBytes", 16 * _MIB)

# Token count tables with up to this many cells are raked in memory; larger ones use Spark.
LOCAL_RAKING_CELLS = Threshold("spark.lakeferry.localRakingCells", 250_000)

# A row group is read by one task, so an input with less than this per core may leave cores idle.
_BYTES_PER_CORE = 16 * _MIB

# Below these limits, a single task is fast enough.
_TINY_BYTES = 256 * _KIB
_TINY_ROWS = 8_000

_MAX_BROADCAST_BYTES = 64 * _MIB

# The sizeInBytes that Spark's statistics report for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


@dataclass(frozen=True)
class _Source:
    """A leaf relation of a logical plan. Compares equal across plans that read the same files."""

    identity: int
    n_bytes: int
    spark: SparkSession = field(compare=False)
    plan: JavaObject = field(compare=False)


def is_small(frame: DataFrame) -> bool:
    """Return whether every source of `frame` is known to be within the small-input limits."""
    spark = frame.sparkSession
    return _is_within_size_limits(
        frame, SMALL_INPUT_BYTES.get(spark), SMALL_INPUT_ROWS.get(spark)
    )


def is_tiny(frame: DataFrame) -> bool:
    """Return whether every source of `frame` is known to have at most a few thousand rows."""
    max_bytes = min(_TINY_BYTES, SMALL_INPUT_BYTES.get(frame.sparkSession))
    return _is_within_size_limits(frame, max_bytes, _TINY_ROWS)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether `frame` is small enough to broadcast.

    Assumes that it is narrow and has no more rows than its source.
    """
    if _largest_source_bytes(frame) > _MAX_BROADCAST_BYTES:
        return False
    max_rows = BROADCAST_ROWS.get(frame.sparkSession)
    return source_rows(frame) <= max_rows or frame.count() <= max_rows


def source_rows(frame: DataFrame) -> int:
    """Return the total row count of all sources, or of `frame` if any source size is unknown."""
    sources = _sources(frame)
    if any(source.n_bytes >= _UNKNOWN_BYTES for source in sources):
        return frame.count()
    return sum(map(_count_rows, sources))


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition `frame` for expensive per-row work, but only if its scan leaves cores idle."""
    if frame.isStreaming:
        return frame
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_bytes = _largest_source_bytes(frame)
    if _TINY_BYTES < n_bytes < n_cores * _BYTES_PER_CORE:
        return frame.repartition(min(n_cores, 2 * n_bytes // _TINY_BYTES))
    return frame


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(frame: DataFrame) -> int:
    """Return the task count for work on `frame` whose cost Spark cannot estimate from its size."""
    spark = frame.sparkSession
    tasks_by_size = _largest_source_bytes(frame) // max(1, SMALL_INPUT_BYTES.get(spark))
    return min(
        max(tasks_by_size, spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )


def _is_within_size_limits(frame: DataFrame, max_bytes: int, max_rows: int) -> bool:
    sources = _sources(frame)
    if any(source.n_bytes > max_bytes for source in sources):
        return False
    return all(_count_rows(source) <= max_rows for source in sources)


def _largest_source_bytes(frame: DataFrame) -> int:
    return max(source.n_bytes for source in _sources(frame))


def _sources(frame: DataFrame) -> set[_Source]:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return {
        _Source(
            leaf.semanticHash(),
            int(str(leaf.stats().sizeInBytes())),
            frame.sparkSession,
            leaf,
        )
        for leaf in map(leaves.apply, range(leaves.size()))
    }


@lru_cache(maxsize=64)
def _count_rows(source: _Source) -> int:
    """Count rows without shuffling or reading columns. For Parquet, only footers are read."""
    dataset_cls = source.spark._jvm.org.apache.spark.sql.classic.Dataset
    source_df = DataFrame(
        dataset_cls.ofRows(source.spark._jsparkSession, source.plan), source.spark
    )
    return source_df.select()._jdf.queryExecution().toRdd().count()
