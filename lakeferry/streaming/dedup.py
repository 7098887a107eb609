"""Stream deduplication with no limit on how late or how often duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears. Requires update output mode.

    `dropDuplicates` would keep an arbitrary row within a micro-batch and shuffle all duplicates to
    one task. Here `aggregates` select the values to keep, with partial aggregation on each input
    partition. There is no watermark, so state is retained indefinitely.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("_is_new"), *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )
