"""Exact detection of near-duplicate document pairs and clusters.

Random pivots partition a whole corpus poorly because unrelated texts are all equidistant, so the
initial pivots come from prefix filtering. A document's prefix consists of its rarest shingles. The
pivot of a shingle is the smallest document ID with that shingle in its prefix, and each document
is assigned to the regions of its prefix's pivots. Similar documents share a prefix shingle and
therefore a region, while most other documents are assigned to none. The `regions` module then
recursively partitions each region with further pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
)

from lakeferry.functions.columns import column
from lakeferry.llm import arrays, frames
from lakeferry.llm.components import connected_components
from lakeferry.llm.frames import Columns, map_texts, store, materialize_with_cleanup
from lakeferry.llm.jaccard.metric import Threshold
from lakeferry.llm.jaccard.regions import RegionJoin
from lakeferry.llm.jaccard.shingles import compute_shingle_order, shingle_sets


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus. Identical shingle sets are represented by their smallest ID.

    Attributes:
        links: One row per similar pair of representatives: `doc_id` < `other_id`, and `similarity`.
        copies: Maps each duplicate `doc_id` to its `original`, whose pairs also apply to it.
    """

    links: DataFrame
    copies: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose word shingle sets meet a Jaccard similarity threshold.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle produces a single shingle of all its words. Shingles are compared by 56-bit hashes.

    Attributes:
        task_weight: Approximate limit on shingles a task joins at once. Does not affect results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    id_column: str = "doc_id"
    text_column: str = "text"
    task_weight: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word, and the similarity must be in (0, 1]."
            )

    @property
    def threshold(self) -> Threshold:
        return Threshold(Fraction(self.similarity).limit_denominator(1_000_000))

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum ID).

        Null or blank texts have no shingles and never match. The threshold is inclusive. Rows with
        the same ID are treated as one document, which can match on any of its texts. Rows with a
        null ID are excluded from matching and get a null component. Other columns are ignored.
        """
        texts = frames.select_id_and_text(docs, self.id_column, self.text_column)
        return materialize_with_cleanup(
            docs.sparkSession, "components", lambda: self._components(texts)
        )

    def pairs(self, docs: DataFrame) -> SimilarPairs:
        """Return all similar pairs of distinct sets. Edge cases are handled as in `components`.

        For rows with the same ID, the highest similarity is used. The number of pairs is quadratic
        in cluster size, so prefer `components` when only cluster membership is needed.
        """
        texts = frames.select_id_and_text(docs, self.id_column, self.text_column)
        duplicates, matches = self._join(
            texts, store(self._profiles(texts), "profiles"), lists_all=True
        )
        matches = matches.toDF("doc_id", "other_id", "similarity").where(
            "doc_id < other_id"
        )
        pairs = matches.groupBy("doc_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )
        return SimilarPairs(store(pairs, "pairs"), duplicates.distinct())

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one full row with the smallest ID in each component, and all rows with a null ID."""
        roots = self.components(docs).where(
            col("doc_id").eqNullSafe(col("component_id"))
        )
        root_ids = store(roots.groupBy("doc_id").count(), "keepers")
        doc_id = column(self.id_column).cast("long").alias("doc_id")

        def filter_by_ids(ids: DataFrame) -> DataFrame:
            return frames.filter_by_keys(
                docs, struct(doc_id), ids.select(struct("doc_id"))
            )

        is_duplicate_id = (col("count") > 1) & col("doc_id").isNotNull()
        if root_ids.where(is_duplicate_id).isEmpty():
            return filter_by_ids(root_ids)
        deduped = filter_by_ids(root_ids.where(is_duplicate_id)).dropDuplicates(
            [self.id_column]
        )
        return filter_by_ids(root_ids.where(~is_duplicate_id)).union(deduped)

    def _components(self, texts: DataFrame) -> DataFrame:
        profiles = store(self._profiles(texts), "profiles")
        duplicates, matches = self._join(texts, profiles, lists_all=False)
        roots = connected_components(matches.union(duplicates))
        return profiles.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )

    def _join(
        self, texts: DataFrame, profiles: DataFrame, lists_all: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the duplicate-to-original mapping and the `RegionJoin.links` between originals."""
        eligible = profiles.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        originals = eligible.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original")
        )
        duplicates = eligible.join(store(originals, "originals"), "fingerprint")
        duplicates = duplicates.where(col("doc_id") != col("original"))
        duplicates = store(
            duplicates.select("doc_id", "fingerprint", "original"), "copies"
        )
        distinct = eligible.join(
            duplicates.hint("shuffle_hash"), ["doc_id", "fingerprint"], "anti"
        )
        assignments = materialize_with_cleanup(
            texts.sparkSession, "entries", lambda: _select_pivots(distinct)
        )
        region_join = RegionJoin(self.threshold, self.task_weight, lists_all)
        return duplicates.select("doc_id", "original"), region_join.links(
            self._members(texts, assignments)
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Summarize each row's shingle set: size, 128-bit `fingerprint` and `rarest` shingles."""
        width = self.shingle_words
        threshold = self.threshold
        order_bc = texts.sparkSession.sparkContext.broadcast(
            compute_shingle_order(texts, width)
        )

        def compute_profiles(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in chunks:
                sets = shingle_sets(chunk["text"], width)
                prefixes = [
                    order_bc.value.rarest(s, threshold.prefix_length(len(s)))
                    for s in sets
                ]
                fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                sizes = list(map(len, sets))
                slack = list(map(threshold.spare, sizes))
                yield [
                    chunk["doc_id"],
                    sizes,
                    fingerprints,
                    arrays.to_list_array(prefixes),
                    slack,
                ]

        schema = "doc_id long, n_shingles long, fingerprint binary, rarest array<long>, spare int"
        return map_texts(texts, compute_profiles, schema)

    def _members(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return each document's full shingle set once per assigned region."""
        width = self.shingle_words

        def compute_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in chunks:
                sets = shingle_sets(chunk["text"], width)
                nonempty = np.flatnonzero([len(shingles) for shingles in sets])
                rows = chunk.take(nonempty)
                yield [
                    rows["regions"],
                    rows["doc_id"],
                    arrays.to_list_array([sets[i] for i in nonempty]),
                ]

        assigned = texts.join(assignments.hint("shuffle_hash"), "doc_id")
        sets = map_texts(
            assigned,
            compute_shingles,
            "regions array<long>, doc_id long, shingles array<long>",
        )
        return sets.select(explode("regions").alias("region"), "doc_id", "shingles")


def _select_pivots(profiles: DataFrame) -> DataFrame:
    """Return each candidate `doc_id` with its assigned `regions`, identified by pivot ID.

    A long text shares a few rare shingles with many others by chance. Its pivots with the fewest
    shingle hits are pruned while their cumulative count stays within its prefix slack (`spare`).
    """
    postings = profiles.select("doc_id", explode("rarest").alias("shingle"))
    shingle_pivots = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("pivot"), count(lit(1)).alias("n_holders")
    )
    shared = store(
        shingle_pivots.where(col("n_holders") > 1).drop("n_holders"), "pivots"
    )
    hits = (
        postings.join(shared.hint("shuffle_hash"), "shingle")
        .groupBy("doc_id", "pivot")
        .count()
    )
    doc_window = Window.partitionBy("doc_id").orderBy("count", "pivot")
    cumulative_hits = hits.withColumn("passed_over", F.sum("count").over(doc_window))
    slack = profiles.groupBy("doc_id").agg(F.min("spare").alias("spare"))
    assignments = cumulative_hits.join(slack, "doc_id").where(
        col("passed_over") > col("spare")
    )
    return assignments.groupBy("doc_id").agg(collect_list("pivot").alias("regions"))
