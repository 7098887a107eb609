"""Filter, format and replace annotated text spans. Offsets are in code points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakeferry.functions.columns import column
from lakeferry.llm import frames


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def replace_spans(
    docs: DataFrame, matches: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Replace the text of each span, preserving all rows and columns of `docs`.

    Args:
        matches: Rows of `doc` (a `document_key`) and `spans` with `start`, `end` and `replacement`.
            Overlapping spans are merged and use the first span's replacement.
    """
    spans = matches.select("doc", inline("spans")).select(
        "doc", "start", "end", "replacement"
    )
    window = Window.partitionBy("doc").orderBy("start", desc("end"), "replacement")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.distinct().withColumn("covered", coalesce(max_previous_end, lit(0)))
    edit_list = sort_array(
        collect_list(struct("start", "covered", "end", "replacement"))
    )

    key_col, edits_col, chars_col = (
        frames.unused_column_name(docs, name) for name in ("doc", "edits", "letters")
    )
    edits_by_doc = (
        spans.groupBy("doc")
        .agg(edit_list)
        .toDF(key_col, edits_col)
        .hint("shuffle_hash")
    )
    is_same_document = frames.document_key(id_column, text_column) == col(key_col)
    joined = docs.join(edits_by_doc, is_same_document, "left")
    has_edits = col(edits_col).isNotNull()

    # Slice a character array because substring would rescan the text from the start for every span.
    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(chars_col, start + 1, end - start), "")

    def render_edit(edit: Column) -> Column:
        text = concat(slice_text(edit["covered"], edit["start"]), edit["replacement"])
        return when(edit["start"] >= edit["covered"], text)

    trailing_text = slice_text(array_max(col(edits_col)["end"]), size(chars_col))
    edited_text = concat(
        array_join(transform(edits_col, render_edit), ""), trailing_text
    )
    return (
        joined.withColumn(chars_col, when(has_edits, split(column(text_column), "")))
        .withColumn(
            text_column, when(has_edits, edited_text).otherwise(column(text_column))
        )
        .drop(key_col, edits_col, chars_col)
    )
