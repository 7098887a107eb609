"""Shared test helpers."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.sources.lake import LakeTable
from lakeferry.sources.queue import REQUEST_SCHEMA

START_TIME = datetime(2025, 6, 1)
ITEM_SCHEMA = "record_id long, tenant_id string, price int, loaded_at timestamp_ntz"


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_items_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = ITEM_SCHEMA
) -> LakeTable:
    return LakeTable(make_dataframe(spark, rows, schema), "shop.items")


def body(query: str) -> str:
    return json.dumps({"query": query})


def make_lookup_body(tenant: str, select_list: str = "*", tail: str = "") -> str:
    return body(
        f"SELECT {select_list} FROM shop.items WHERE tenant_id = '{tenant}' {tail}"
    )


def make_requests(
    spark: SparkSession, bodies: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    """Build one request per body. Request n is sent and received n seconds after `START_TIME`."""
    rows = [
        (n, f"m{n}", timestamp_at(n), timestamp_at(n), text)
        for n, text in enumerate(bodies, first_id)
    ]
    return make_dataframe(spark, rows, REQUEST_SCHEMA)


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = (
        result
        if isinstance(result, pa.Table)
        else result.select(*columns or "*").toArrow()
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def bag(result: DataFrame | pa.Table | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as an unordered multiset, keyed by `repr` so that NaN equals NaN."""
    rows = (
        collect_tuples(result, *columns)
        if isinstance(result, (DataFrame, pa.Table))
        else result
    )
    return Counter(map(repr, rows))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def explain_plan(result: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain(mode)
    return buffer.getvalue()
