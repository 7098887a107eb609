"""Write payloads as UTF-8 text with one JSON array per line, and read them back as typed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, forall, from_json, inline, isnotnull, lit
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeferry.functions.columns import evaluate_once
from lakeferry.functions.json_forms import JSON_OPTIONS


@dataclass(frozen=True)
class PayloadFiles:
    """Parsed payload files, split into valid rows and corrupt records.

    Attributes:
        rows: One typed row per array element, from lines that match the schema.
        misfits: The source `file` and raw `line` of each corrupt record. These lines contribute
            nothing to `rows`.
    """

    rows: DataFrame
    misfits: DataFrame


def write_payload_files(payloads: DataFrame, path: str) -> None:
    payloads.select("payload").write.text(path)


def read_payload_files(
    spark: SparkSession, path: str, schema: StructType
) -> PayloadFiles:
    # Spark reports type mismatches only for JSON objects, so wrap each line in one.
    wrapped_json = concat(lit('{"rows":'), col("value"), lit("}"))
    wrapper_schema = (
        StructType().add("rows", ArrayType(schema)).add("misfit", StringType())
    )
    options = {
        **JSON_OPTIONS,
        "columnNameOfCorruptRecord": "misfit",
        "allowSingleQuotes": "false",
    }
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("value").alias("line"),
        evaluate_once(from_json(wrapped_json, wrapper_schema, options)).alias("parsed"),
    )
    rows = col("parsed.rows")
    is_valid = col("parsed.misfit").isNull() & forall(rows, isnotnull).eqNullSafe(True)
    return PayloadFiles(
        rows=lines.where(is_valid).select(inline(rows)),
        misfits=lines.where(~is_valid).select("file", "line"),
    )
