"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. All but
the last return rows with the columns of the `documents` table.

Every stage accepts empty tables, texts of any length, nulls in any column, and extra columns, which
all but the last pass through. Null text is treated as empty: the first stage drops it, the next
three treat it as a clean, unique document, and the last packs only its end-of-document token.
Duplicate rows are removed by the second stage and processed identically by the others.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakeferry.llm.credentials import SecretScanner
from lakeferry.llm.frames import materialize_with_cleanup
from lakeferry.llm.jaccard.join import JaccardJoin
from lakeferry.llm.mixing import balanced_mixture
from lakeferry.llm.packing.packer import RetrievalPacker
from lakeferry.llm.quality import QualityFilter
from lakeferry.llm.queries import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by a weighted vote of the quality rules."""
    return QualityFilter().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(shingle_words=5, similarity=0.8).drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`, without dropping any documents."""
    return (
        SecretScanner().redact(docs).withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced across sources, languages and topics."""
    return balanced_mixture().sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, packed into sequences by similarity."""
    return RetrievalPacker(group_by=["lang"]).pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
