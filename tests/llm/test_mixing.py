"""Tests that raked sampling probabilities and the resulting sample match all target margins."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, sqrt, when

from lakeferry import tuning
from lakeferry.llm import queries
from lakeferry.llm.mixing import Margin, Mixture, keyword_topic
from lakeferry.session import configured
from tests.llm.corpus import (
    create_documents_df,
    write_documents_table,
    numbered,
    edge_case_docs,
    read_documents,
)
from tests.support import bag, make_dataframe, collect_tuples

SCHEMA = "doc_id long, text string, source string, lang string, topic string"
TARGETS = {
    "source": {"web": 0.4, "books": 0.3, "": 0.3},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"law": 0.2, "art": 0.8},
}


def generate_correlated_rows():
    rng = random.Random(0)
    for doc_id in range(6_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [8, 2] if source == "web" else [1, 1])[0]
        topic = rng.choices(["law", "art"], [2, 1] if lang == "de" else [1, 2])[0]
        text = "word " * rng.randint(0, 40 if source == "books" else 20)
        yield doc_id, text, source, lang, topic


def sum_tokens_by(rows, margin, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[margin]] += row.n_tokens * weight_fn(row)
    return totals


def token_shares(totals):
    return {name: tokens / totals.total() for name, tokens in totals.items() if tokens}


def test_expected_and_sampled_shares_match_explicit_targets(spark):
    docs_df = make_dataframe(spark, generate_correlated_rows(), SCHEMA)
    mixture = Mixture(
        [Margin(name, weights=weights) for name, weights in TARGETS.items()],
        token_share=0.2,
    )
    rows = mixture.calibrate(docs_df).collect()
    for margin, targets in TARGETS.items():
        expected = sum_tokens_by(rows, margin, lambda row: row.probability)
        assert token_shares(expected) == pytest.approx(targets, abs=1e-4)
        assert expected.total() == pytest.approx(
            0.2 * sum(row.n_tokens for row in rows), rel=1e-4
        )
        sampled_tokens = sum_tokens_by(rows, margin, lambda row: row.sampled)
        assert token_shares(sampled_tokens) == pytest.approx(targets, abs=0.05)
    sampled_ids = {row.doc_id for row in rows if row.sampled}
    expected = docs_df.where(col("doc_id").isin(sampled_ids))
    assert bag(mixture.sample(docs_df.repartition(5))) == bag(expected)


def test_category_smaller_than_target_is_fully_sampled(spark):
    docs_df = make_dataframe(
        spark,
        [(n, "a", "rare" if n < 5 else "web", "", "") for n in range(100)],
        SCHEMA,
    )
    calibrated_df = Mixture(
        [Margin("source", weights={"rare": 1, "web": 1})]
    ).calibrate(docs_df)
    probabilities = dict(collect_tuples(calibrated_df, "source", "probability"))
    assert probabilities == pytest.approx({"rare": 1, "web": 45 / 95})


@pytest.mark.parametrize("n_small", [2_000, 300_000])
def test_skewed_high_cardinality_sources_meet_targets(spark, n_small):
    sizes = [10 * n_small, *(10 + 10 * (n % 3) for n in range(1, n_small + 1))]
    size_col = when(col("id") == 0, sizes[0]).otherwise(10 + 10 * (col("id") % 3))
    docs_df = spark.range(len(sizes)).withColumns(
        {"source": col("id"), "text": lit("")}
    )
    mixture = Mixture([Margin("source")], tokens=size_col, id_column="id")
    # Sources with 10 tokens are smaller than their target, so their probability is capped at 1.
    scale = (0.5 * sum(sizes) - 10 * sizes.count(10)) / sum(
        n**0.5 for n in sizes if n > 10
    )
    expected = least(scale / sqrt("n_tokens"), lit(1.0))
    meets_target = F.abs(col("probability") / expected - 1) < 1e-6
    assert mixture.calibrate(docs_df).where(meets_target).count() == len(sizes)


def test_distributed_raking_matches_in_memory_raking(spark):
    docs_df = make_dataframe(spark, generate_correlated_rows(), SCHEMA)
    margins = [
        Margin("source", weights=TARGETS["source"]),
        Margin("lang"),
        Margin("topic"),
    ]
    mixture = Mixture(margins, token_share=0.2)
    in_memory = dict(
        collect_tuples(mixture.calibrate(docs_df), "doc_id", "probability")
    )
    with configured(spark, {tuning.LOCAL_RAKING_CELLS.key: 0}):
        distributed = dict(
            collect_tuples(mixture.calibrate(docs_df), "doc_id", "probability")
        )
    assert distributed == pytest.approx(in_memory, rel=1e-9)


def test_raked_mixture_rebalances_all_margins(spark, sample_folder):
    rows = queries.raked_mixture(spark, sample_folder).collect()
    word_counts = [
        (doc_id, len(text.encode().split()))
        for doc_id, text in read_documents(sample_folder)
    ]
    assert bag((row.doc_id, row.n_tokens) for row in rows) == bag(word_counts)
    for margin in TARGETS:
        available = sum_tokens_by(rows, margin, lambda row: 1)
        expected = sum_tokens_by(rows, margin, lambda row: row.probability)
        ratios = [
            expected[key] / n**0.5
            for key, n in available.items()
            if expected[key] < 0.99 * n
        ]
        assert ratios == pytest.approx([ratios[0]] * len(ratios), rel=0.01)


def test_edge_case_rows_get_valid_probabilities_and_are_kept_at_full_share(
    spark, tmp_path
):
    result = queries.raked_mixture(
        spark, write_documents_table(spark, edge_case_docs(), tmp_path)
    )
    assert bag(result, "doc_id") == bag((doc_id,) for doc_id, _ in edge_case_docs())
    assert result.where("probability BETWEEN 0 AND 1").count() == len(edge_case_docs())
    docs_df = create_documents_df(spark, edge_case_docs())
    assert bag(Mixture([Margin("key")], token_share=1).sample(docs_df)) == bag(docs_df)
    assert Mixture([Margin("key")]).sample(create_documents_df(spark, [])).isEmpty()


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = [
        "Lighthouse, a lighthouse in moonlight",
        "lighthouse",
        "moonlight",
        None,
        "a",
    ]
    topics_df = create_documents_df(spark, numbered(texts)).select(
        "doc_id", keyword_topic(col("text"), 999)
    )
    first, second, third, null, short = (
        topic for _, topic in sorted(collect_tuples(topics_df))
    )
    assert first == second != third and null == short
