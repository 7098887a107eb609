"""Lake tables with arbitrary schemas and configurable key and timestamp columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, StringType

from lakeferry.functions.columns import column
from lakeferry.functions.json_forms import to_named_json
from lakeferry.functions.request_text import RequestPatterns
from lakeferry.functions.vocabulary import Vocabulary


class TableError(ValueError):
    """Raised when a table or a required column does not exist."""


@dataclass(frozen=True)
class LakeTable:
    """A table's DataFrame and the metadata that jobs need to process it.

    Only the tenant column is required; the other columns are validated by the jobs that use them.
    Column names that start with an underscore are reserved for intermediate results.

    Attributes:
        rows: A snapshot of the table, or a stream of its rows.
        name: The table name used in requests.
        tenant: The tenant ID column, either string or numeric.
        record_id: The sort key within a tenant and the final tie-breaker. Rows with the same
            value must be exact duplicates.
        updated_at: The column holding the time the source entity was updated.
        loaded_at: The column holding the time the row was ingested into the lake.
    """

    rows: DataFrame
    name: str
    tenant: str = "tenant_id"
    record_id: str = "record_id"
    updated_at: str = "updated_at"
    loaded_at: str = "loaded_at"

    def __post_init__(self) -> None:
        self.type_of(self.tenant)

    @property
    def columns(self) -> list[str]:
        return self.rows.columns

    @property
    def forms(self) -> RequestPatterns:
        return RequestPatterns(self.name, self.tenant, self.updated_at)

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.of(self.rows.schema)

    def type_of(self, name: str) -> DataType:
        if name not in self.columns:
            raise TableError(
                f"Table {self.name} has no column {name!r}, only {self.columns}."
            )
        return self.rows.schema[name].dataType

    def with_rows(self, rows: DataFrame) -> LakeTable:
        return replace(self, rows=rows)

    def owned_rows(self) -> DataFrame:
        """Return the rows with a non-null tenant ID. Empty and blank IDs are valid."""
        return self.rows.where(column(self.tenant).isNotNull())

    def tenant_key(self, tenant_id: Column) -> Column:
        """Cast `tenant_id` to the tenant column's type, or return null if it does not round-trip.

        Casting the ID instead of the column preserves predicate pushdown on the column.
        With numeric keys, `007` matches no tenant because 7 casts back to `7`.
        """
        key_type = self.type_of(self.tenant)
        if isinstance(key_type, StringType):
            return tenant_id
        key = tenant_id.try_cast(key_type)
        return when(key.cast("string") == tenant_id, key)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Convert the string `tenant_id` to a join key with the tenant column's name and type."""
        join_key = self.tenant_key(col("tenant_id"))
        return df.withColumn("tenant_id", join_key).withColumnRenamed(
            "tenant_id", self.tenant
        )

    def tenant_text(self) -> Column:
        """Return the tenant column as a string named `tenant_id`, as in requests and receipts."""
        return column(self.tenant).cast("string").alias("tenant_id")

    def row_json(self) -> Column:
        return to_named_json(self.columns)


def open_table(
    spark: SparkSession,
    name: str,
    *,
    catalog: str | None = None,
    path: str | None = None,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    refresh: bool = False,
    **roles: str,
) -> LakeTable:
    """Read a snapshot of a table and infer its schema.

    Args:
        name: The table name, usually `database.table`.
        catalog: The Spark catalog containing `name`. Defaults to the session's current catalog.
        path: If set, read `table_format` files from this path and bypass the catalog.
        options: Spark reader options. Plain files are listed once, during this call. Versioned
            formats need an option such as `versionAsOf` to pin a snapshot under concurrent writes.
        refresh: Whether to invalidate the catalog's cached file listing before reading.
        roles: Overrides for the default column names in `LakeTable`.

    Raises:
        TableError: If the table or its tenant column is missing.
    """
    full_name = _qualified_name(catalog, name)
    reader = spark.read.options(**options or {})
    try:
        if refresh and not path:
            spark.catalog.refreshTable(full_name)
        df = reader.format(table_format).load(path) if path else reader.table(full_name)
    except AnalysisException as error:
        raise TableError(
            f"Cannot open table {path or full_name}: {error.getMessage()}"
        ) from error
    return LakeTable(df, name, **roles)


def follow_table(
    spark: SparkSession,
    name: str,
    *,
    catalog: str | None = None,
    path: str | None = None,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    **roles: str,
) -> LakeTable:
    """Like `open_table`, but stream the existing rows followed by each subsequent append.

    `options` are passed to the stream reader, e.g. `maxBytesPerTrigger` to limit micro-batch size.
    """
    table = open_table(
        spark, name, catalog=catalog, path=path, table_format=table_format, **roles
    )
    reader = spark.readStream.options(**options or {})
    if path:
        return table.with_rows(
            reader.schema(table.rows.schema).format(table_format).load(path)
        )
    return table.with_rows(reader.table(_qualified_name(catalog, name)))


def _qualified_name(catalog: str | None, name: str) -> str:
    return f"{catalog}.{name}" if catalog else name
