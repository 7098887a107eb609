"""Predefined queries that each run a corpus operator over a full table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from lakeferry.llm import spans
from lakeferry.llm.credentials import DETECTORS, SecretScanner
from lakeferry.llm.jaccard.join import JaccardJoin
from lakeferry.llm.licenses.scan import LicenseScanner
from lakeferry.llm.mixing import balanced_mixture
from lakeferry.llm.neighbours.index import build_index
from lakeferry.llm.packing.packer import RetrievalPacker
from lakeferry.llm.pages.extraction import extract_main_text, fit_scores
from lakeferry.llm.privacy.entities import PII_PATTERNS
from lakeferry.llm.privacy.sanitiser import Sanitiser
from lakeferry.llm.quality import QualityFilter
from lakeferry.llm.repeats.dedup import SubstringDeduplicator


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(shingle_words=3, similarity=0.9).components(
        read_table(spark, data_dir)
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each piece's token ids."""
    return (
        RetrievalPacker(group_by=["lang"])
        .pieces(read_table(spark, data_dir))
        .drop("ids")
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling probabilities and draw a balanced sample of half the corpus."""
    return balanced_mixture().calibrate(read_table(spark, data_dir))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, using scores learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_scores(pages))
    return extracted.select(
        "page_id", "url", "text", _as_long(length("text"), "n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 400 bytes and report what remains per document.

    A repeated passage of over 50 words may fall below the byte threshold and be retained. The last
    two columns count all repeated passages of over 50 words, whether or not they are removed.
    """
    passage_bytes = aggregate(
        "passages", lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return (
        SubstringDeduplicator(min_bytes=400, passage_words=51)
        .apply(read_table(spark, data_dir))
        .select(
            "doc_id",
            "n_bytes",
            _as_long(col("n_bytes") - length("kept"), "n_removed"),
            _as_long(size("spans"), "n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
            _as_long(passage_bytes, "n_passage_bytes"),
            _as_long(size("passages"), "n_passages"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using the weighted votes of the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = QualityFilter().judge(read_table(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or contains a notice for."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return (
        LicenseScanner()
        .find(read_table(spark, data_dir))
        .select(
            "doc_id",
            "n_words",
            _as_long(size("mentions"), "n_base"),
            array_min("mentions.start").alias("first_word"),
            array_max("mentions.start").alias("last_word"),
            format_labels(col("mentions.label")).alias("base_labels"),
            format_labels(concat("mentions.label", "notices.label")).alias("labels"),
            coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in each document, including weak matches that complete a credential."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.is_strong]
    return _build_span_report(
        SecretScanner().find(read_table(spark, data_dir)), strong_kinds
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with `vec_id % 50 = 0`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.where("vec_id % 50 = 0"), k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII in each document, along with the terms that would disclose it."""
    kinds = [pattern.kind for pattern in PII_PATTERNS]
    return _build_span_report(Sanitiser().find(read_table(spark, data_dir)), kinds)


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report counts and a hash of the spans detected by patterns alone, and list all spans."""
    all_spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            _as_long(size(spans.filter_by_kind(all_spans, [kind])), f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_by_kind(all_spans, base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )


def _as_long(value: Column, name: str) -> Column:
    return value.cast("long").alias(name)
