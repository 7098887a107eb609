"""The request queue as a replayable stream.

A queue that deletes messages on receipt loses them if the job then fails. Requests are therefore
read from replayable sources: files landed by a consumer, or a Kafka topic. A message counts as
consumed only after its micro-batch has committed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    shiftleft,
    unix_micros,
)

from lakeferry.functions.arithmetic import epoch, add_micros
from lakeferry.functions.json_forms import JSON_OPTIONS

REQUEST_SCHEMA = (
    "request_id long, message_id string, sent_at timestamp_ntz, received_at timestamp_ntz, "
    "body string"
)
FILES_PER_TRIGGER = 1_000
MESSAGES_PER_TRIGGER = 100_000

_KAFKA_PARTITION_BITS = 16


def read_requests(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all requests stored at `location`."""
    return (
        spark.read.schema(REQUEST_SCHEMA)
        .format(file_format)
        .load(_require_location(location))
    )


def read_request_stream(
    spark: SparkSession,
    location: str,
    file_format: str = "json",
    files_per_portion: int | None = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream request files, oldest first, with at most `files_per_portion` per micro-batch."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).format(file_format)
    if files_per_portion is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_portion)
    return reader.load(_require_location(location))


def append_requests(requests: DataFrame, location: str) -> None:
    """Append `requests` to `location` as JSON Lines files."""
    request_writer(requests).mode("append").save(_require_location(location))


def request_writer(requests: DataFrame) -> DataFrameWriter:
    return requests.write.format("json").options(**JSON_OPTIONS)


def _as_text(value: Column) -> Column:
    return value.cast("string")


def read_kafka_stream(
    spark: SparkSession,
    options: Mapping[str, str],
    messages_per_trigger: int = MESSAGES_PER_TRIGGER,
    decode: Callable[[Column], Column] = _as_text,
) -> DataFrame:
    """Stream requests from a Kafka topic. Requires Spark's Kafka connector and its `options`."""
    reader = spark.readStream.format("kafka").option(
        "maxOffsetsPerTrigger", messages_per_trigger
    )
    return requests_from_records(reader.options(**options).load(), decode)


def requests_from_records(
    records: DataFrame, decode: Callable[[Column], Column] = _as_text
) -> DataFrame:
    """Convert Kafka records to requests. `decode` deserializes a record's value into the body."""
    request_id = shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")

    def to_naive_utc(timestamp: Column) -> Column:
        return add_micros(epoch(), unix_micros(timestamp))

    return records.select(
        request_id.alias("request_id"),
        coalesce(col("key").cast("string"), request_id.cast("string")).alias(
            "message_id"
        ),
        to_naive_utc(col("timestamp")).alias("sent_at"),
        to_naive_utc(current_timestamp()).alias("received_at"),
        decode(col("value")).alias("body"),
    )


def _require_location(location: str) -> str:
    if not location:
        raise ValueError("The location of the requests is required.")
    return location
