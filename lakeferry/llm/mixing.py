"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

These attributes are correlated, so reweighting one shifts the others. Iterative proportional
fitting (raking) finds one factor per category such that their product, a document's sampling
probability, satisfies all margins. Documents are processed with built-in Spark functions only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeferry.functions.columns import column, nested_literal
from lakeferry.llm import frames
from lakeferry.llm.raking import rake, with_probability


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target distribution of sampled tokens over its categories.

    Attributes:
        category: The category expression. Defaults to the column given by `name`. Null is treated
            as the empty string.
        weights: Relative targets by category; unlisted categories get zero. If omitted, a
            category's target is its token count raised to `exponent`, which upweights small ones.
    """

    name: str
    category: Column | None = None
    weights: Mapping[str, float] | None = None
    exponent: float = 0.5


@dataclass(frozen=True)
class Mixture:
    """Samples documents without replacement to get about `token_share` of all tokens.

    Every category has its own target and factor, regardless of its size or the category count.
    A category too small for its target is included in full, and the shortfall is redistributed.
    A document with no tokens still gets the probability of its categories. The random draw depends
    only on the seed, id and text, so it is deterministic and duplicate rows are kept or dropped
    together. Null ids are allowed. Texts are not truncated, other columns are ignored, and empty
    input produces empty output.

    Attributes:
        tokens: The expression for a document's token count. Defaults to its word count.
    """

    margins: Sequence[Margin]
    token_share: float = 0.5
    tokens: Column | None = None
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def calibrate(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, margin columns, `n_tokens`, `probability` and `sampled`."""
        categories = [
            F.col("categories")[i].alias(m.name) for i, m in enumerate(self.margins)
        ]
        flagged = self._draw(docs)
        return flagged.select(
            "doc.doc_id", *categories, "n_tokens", "probability", "sampled"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all their original columns."""
        sampled_keys = self._draw(docs).where("sampled").select("doc")
        return frames.filter_by_keys(docs, self._key(), sampled_keys)

    def _key(self) -> Column:
        return frames.document_key(self.id_column, self.text_column)

    def _draw(self, docs: DataFrame) -> DataFrame:
        profiles = frames.store(self._profiles(docs), "mixture")
        cells = profiles.groupBy("categories").agg(F.sum("n_tokens").alias("n_tokens"))
        cells = frames.store(cells, "cells")
        weighted = with_probability(profiles, rake(cells, self._targets(cells)))
        uniform_hash = shiftrightunsigned(xxhash64(lit(self.seed), "doc"), 11) / 2.0**53
        return weighted.withColumn("sampled", uniform_hash < F.col("probability"))

    def _profiles(self, docs: DataFrame) -> DataFrame:
        n_words = regexp_count(frames.text_or_empty(self.text_column), lit(r"\S+"))
        n_tokens = n_words if self.tokens is None else coalesce(self.tokens, lit(0))
        values = (
            column(m.name) if m.category is None else m.category for m in self.margins
        )
        categories = (coalesce(value.cast("string"), lit("")) for value in values)
        return docs.select(
            self._key().alias("doc"),
            array(*categories).alias("categories"),
            n_tokens.cast("long").alias("n_tokens"),
        )

    def _targets(self, cells: DataFrame) -> list[DataFrame]:
        """Return one DataFrame per margin with each category's `name` and `target` token count."""
        exploded = cells.select(
            "n_tokens", posexplode("categories").alias("margin", "name")
        )
        token_counts = exploded.groupBy("margin", "name").agg(
            F.sum("n_tokens").alias("supply")
        )
        weight = array(*map(_target_weight, self.margins))[F.col("margin")]
        categories = frames.store(
            token_counts.withColumn("weight", weight), "categories"
        )
        eligible_tokens = when(F.col("weight") > 0, F.col("supply")).otherwise(0)
        totals = (
            categories.groupBy("margin")
            .agg(F.sum("supply"), F.sum(eligible_tokens))
            .collect()
        )
        budgets = [
            min(self.token_share * total, eligible) for _, total, eligible in totals
        ]
        return [
            _allocate_budget(
                min(budgets, default=0), categories.where(F.col("margin") == i)
            )
            for i in range(len(self.margins))
        ]


def balanced_mixture(token_share: float = 0.5) -> Mixture:
    """Return a mixture that balances the `source` and `lang` columns and keyword-based topics."""
    topic = Margin("topic", keyword_topic(F.col("text")))
    return Mixture([topic, Margin("lang"), Margin("source")], token_share)


def keyword_topic(text: Column, n_topics: int = 8) -> Column:
    """Return a proxy topic label: the hash bucket of the text's most frequent long word.

    Texts with the same keyword share a topic. Ties go to the first word in code point order, and
    a text with no long words uses the empty string as its keyword.
    """

    def make_state(
        word: Column, run_length: Column, keyword: Column, max_count: Column
    ) -> Column:
        names = ("word", "run", "keyword", "most")
        return struct(
            *(
                col.alias(n)
                for col, n in zip((word, run_length, keyword, max_count), names)
            )
        )

    def update_state(acc: Column, word: Column) -> Column:
        run_length = when(word == acc["word"], acc["run"] + 1).otherwise(1)
        keyword = when(run_length > acc["most"], word).otherwise(acc["keyword"])
        return make_state(word, run_length, keyword, greatest(run_length, acc["most"]))

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}{8,}+"), 0)
    initial_state = make_state(lit(""), lit(0), lit(""), lit(0))
    keyword = aggregate(sort_array(words), initial_state, update_state)["keyword"]
    return concat(lit("topic-"), pmod(xxhash64(keyword), lit(n_topics)))


def _target_weight(margin: Margin) -> Column:
    """Compute a category's relative target from its `name` and `supply` (available tokens)."""
    if not margin.weights:
        return when(
            F.col("supply") > 0, F.pow("supply", float(margin.exponent))
        ).otherwise(0.0)
    position = array_position(
        nested_literal(list(margin.weights), "array<string>"), F.col("name")
    )
    return nested_literal([0.0, *margin.weights.values()], "array<double>")[
        position.cast("int")
    ]


def _allocate_budget(budget: float, categories: DataFrame) -> DataFrame:
    """Allocate the token budget by weight, capping each category at its available tokens.

    Uses water-filling: budget left over from capped categories is redistributed to the rest until
    no further category reaches its cap.
    """
    available = F.col("supply")
    weight = F.col("weight")
    scale, prev_capped_tokens = 0.0, -1
    while True:
        is_capped = available <= scale * weight
        sums = F.sum(when(is_capped, available).otherwise(0)), F.sum(
            when(~is_capped, weight)
        )
        capped_tokens, uncapped_weight = categories.where(weight > 0).agg(*sums).first()
        if not uncapped_weight or capped_tokens <= prev_capped_tokens:
            break
        scale = (budget - capped_tokens) / uncapped_weight
        prev_capped_tokens = capped_tokens
    target = when(weight > 0, least(available, scale * weight)).otherwise(0.0)
    return categories.select("name", target.alias("target"))
