"""Queries that serialize the lake tables to each supported JSON format."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array

from lakeferry.functions import json_forms
from lakeferry.operators.batching import tenant_payloads
from lakeferry.plans.scheduled import dump_payloads
from lakeferry.queries.shared_sql import (
    BUSINESS_COLUMNS,
    ROW_JSON,
    STRINGIFIED_JSON,
    batches_sql,
    json_value_sql,
)
from lakeferry.sinks.payload_files import read_payload_files, write_payload_files
from lakeferry.sources.dataset import Dataset
from lakeferry.storage import scratch_folder

_log = logging.getLogger(__name__)


def _sparse_rows_sql(json_keys: list[str]) -> str:
    field_exprs = (
        f"""'"{key}":' || to_json({json_value_sql(column)})"""
        for key, column in zip(json_keys, BUSINESS_COLUMNS)
    )
    row_json = f"'{{' || concat_ws(',', {', '.join(field_exprs)}) || '}}'"
    return f"SELECT record_id, {row_json} AS row_json FROM businesses b"


def json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each row as a JSON object keyed by column name, including null fields."""
    table = Dataset(spark, folder).table()
    return table.rows.select("record_id", table.row_json().alias("row_json"))


JSON_ROWS_SQL = f"SELECT record_id, {ROW_JSON} AS row_json FROM businesses b"


def json_rows_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each row as a JSON object keyed by column name, omitting null fields."""
    df = Dataset(spark, folder).table().rows
    return df.select(
        "record_id", json_forms.to_sparse_json(df.columns).alias("row_json")
    )


JSON_ROWS_SPARSE_SQL = _sparse_rows_sql(BUSINESS_COLUMNS)


def json_rows_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each row as a JSON object keyed by column position, omitting null fields."""
    df = Dataset(spark, folder).table().rows
    return df.select(
        "record_id", json_forms.to_positional_json(df.columns).alias("row_json")
    )


JSON_ROWS_POSITIONAL_SQL = _sparse_rows_sql(
    [f"col{n}" for n in range(len(BUSINESS_COLUMNS))]
)


def json_rows_stringified(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each row in the single-row POST format, with all non-numeric values quoted."""
    df = Dataset(spark, folder).table().rows
    return df.select(
        "record_id", json_forms.to_stringified_json(df.schema).alias("row_json")
    )


JSON_ROWS_STRINGIFIED_SQL = (
    f"SELECT record_id, {STRINGIFIED_JSON} AS row_json FROM businesses b"
)


def json_batch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole table to a directory as single-tenant JSON arrays and read them back."""
    return dump_payloads(Dataset(spark, folder).table(), scratch_folder(spark, "dump"))


JSON_BATCH_PAYLOADS_SQL = (
    f"WITH {batches_sql('businesses b', 'record_id')} SELECT * FROM batches"
)


def payload_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the nested legacy rows through payload files to show that no data is lost."""
    table = Dataset(spark, folder).table("legacy_businesses")
    path = f"{scratch_folder(spark, 'read-back')}/payloads"
    write_payload_files(tenant_payloads(table), path)
    read_result = read_payload_files(spark, path, table.rows.schema)
    if n_malformed := read_result.misfits.count():
        _log.error("%d lines in %s do not fit the table's schema.", n_malformed, path)
    return read_result.rows.withColumn("prefs", sort_array(map_entries("prefs")))


PAYLOAD_READ_BACK_SQL = """
SELECT * REPLACE (list_sort(map_entries(prefs)) AS prefs)
FROM legacy_businesses WHERE tenant_id IS NOT NULL"""
