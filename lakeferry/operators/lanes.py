"""One-to-many joins that handle key skew on either side.

A key with many requests multiplies its rows within one task, which shuffle statistics do not show.
Requests for such a hot key are hashed into buckets, and its rows are replicated to each bucket. A
key with many rows is handled the opposite way: its rows are salted and its requests replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from lakeferry import tuning
from lakeferry.functions.columns import column
from lakeferry.operators.skew import detect_skew

BUCKET = "_lane"
N_BUCKETS = "_lanes"
N_REQUESTS = "_n_requests"

_SALT = "_salt"
_MAX_SALTS = 1_024
_MAX_HOT_KEYS = 10_000
_BUCKETS_PER_PARTITION = 16


def fan_out_join(
    rows: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    is_hot: Column | None = None,
) -> DataFrame:
    """Join each request to all rows with matching keys.

    `rows` is computed once and may be fully shuffled. For a table scan, use `fan_out_scan_join`.

    Args:
        salt_by: A column of `rows` that varies within a key, used to compute the salt.
        is_hot: A predicate on `keys` that identifies keys with very many rows.
    """
    if tuning.is_small(requests) and tuning.is_small(rows):
        return rows.join(requests, list(keys))
    if not tuning.fits_broadcast(requests):
        is_hot = lit(False) if is_hot is None else is_hot
        return _shuffled_join(rows, requests, keys, salt_by, is_hot)
    if _find_hot_request_keys(requests, keys).isEmpty():
        return rows.join(broadcast(requests), list(keys))
    return _broadcast_join(rows, requests, keys, salt_by)


def fan_out_scan_join(
    rows: DataFrame, requests: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join like `fan_out_join`, for rows that are cheap to scan twice and may have few matches.

    If the requests can be broadcast, only rows with hot request keys are shuffled.
    """
    if tuning.is_small(requests) and tuning.is_small(rows):
        return rows.join(requests, key)
    if not tuning.fits_broadcast(requests):
        return _shuffled_join(
            rows, requests, [key], salt_by, detect_skew(rows, [key]).is_hot
        )
    hot_keys = [
        value
        for value, _ in _find_hot_request_keys(requests, [key]).collect()
        if value is not None
    ]
    is_hot_key = column(key).isin(hot_keys)
    regular_matches = rows.join(broadcast(requests.where(~is_hot_key)), key)
    if not hot_keys:
        return regular_matches
    hot_matches = _broadcast_join(
        rows.where(is_hot_key), requests.where(is_hot_key), [key], salt_by
    )
    return regular_matches.unionByName(hot_matches)


def assign_buckets(
    requests: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each request a `BUCKET` within its key, and return the requests and the hot keys."""
    hot_keys = _find_hot_request_keys(requests, keys)
    bucket = pmod(F.hash(*map(column, requests.columns)), col(N_BUCKETS))
    return (
        _with_bucket_count(requests, hot_keys, keys)
        .withColumn(BUCKET, bucket)
        .drop(N_BUCKETS),
        hot_keys,
    )


def count_requests(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the requests per key as `N_REQUESTS`."""
    return requests.groupBy(*map(column, keys)).agg(expr(f"count(*) AS {N_REQUESTS}"))


def find_hot_keys(
    counts: DataFrame, keys: Sequence[str], requests_per_bucket: int
) -> DataFrame:
    """Return the keys from `count_requests` that need multiple buckets, with their `N_BUCKETS`.

    Keys outside the top `_MAX_HOT_KEYS` get a single bucket, as their share of requests is
    negligible. Ties are broken by key so that every evaluation returns the same keys.
    """
    max_buckets = _BUCKETS_PER_PARTITION * tuning.shuffle_partitions(
        counts.sparkSession
    )
    n_buckets = expr(
        f"int(least(ceil({N_REQUESTS} / {requests_per_bucket}), {max_buckets})) AS {N_BUCKETS}"
    )
    return broadcast(
        counts.where(f"{N_REQUESTS} > {requests_per_bucket}")
        .orderBy(desc(N_REQUESTS), *map(column, keys))
        .limit(_MAX_HOT_KEYS)
        .select(*map(column, keys), n_buckets)
    )


def replicate_across_buckets(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row to every bucket of its key, adding `BUCKET` and `N_BUCKETS`."""
    bucket_ids = expr(f"explode(sequence(0, {N_BUCKETS} - 1))")
    return _with_bucket_count(rows, hot_keys, keys).withColumn(BUCKET, bucket_ids)


def _find_hot_request_keys(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    requests_per_bucket = tuning.REQUESTS_PER_BUCKET.get(requests.sparkSession)
    return find_hot_keys(count_requests(requests, keys), keys, requests_per_bucket)


def _broadcast_join(
    rows: DataFrame, requests: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Broadcast-join the requests, repartitioning rows first to spread replicas across tasks."""
    requests, hot_keys = assign_buckets(requests, keys)
    rows = replicate_across_buckets(rows, hot_keys, keys).drop(N_BUCKETS)
    join_keys = [*keys, BUCKET]
    rows = rows.repartition(
        tuning.task_count(rows), *map(column, join_keys), _salt_hash(salt_by)
    )
    return rows.join(broadcast(requests), join_keys).drop(BUCKET)


def _shuffled_join(
    rows: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    is_hot: Column,
) -> DataFrame:
    requests, hot_request_keys = assign_buckets(requests, keys)
    max_salts = min(
        _BUCKETS_PER_PARTITION * tuning.shuffle_partitions(rows.sparkSession),
        _MAX_SALTS,
    )
    n_salts = when(is_hot, max_salts).otherwise(1)
    requests = requests.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    rows = replicate_across_buckets(rows, hot_request_keys, keys).withColumn(
        _SALT, pmod(_salt_hash(salt_by), n_salts)
    )
    # Output is now proportional to partition size, which AQE uses to split skewed partitions.
    return rows.join(requests.hint("merge"), [*keys, BUCKET, _SALT]).drop(
        BUCKET, N_BUCKETS, _SALT
    )


def _salt_hash(column_name: str) -> Column:
    """The input partition spreads even copies of one row, and is the same after a task retry."""
    return F.hash(column(column_name), spark_partition_id())


def _with_bucket_count(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.join(hot_keys, list(keys), "left").withColumn(
        N_BUCKETS, expr(f"coalesce({N_BUCKETS}, 1)")
    )
