"""Tests that quality statistics are exact and weighted votes agree with held-out labels."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

from lakeferry.llm import queries
from lakeferry.llm.quality import ABSTAIN, BAD, GOOD, QualityFilter, fit_vote_model
from tests.llm.corpus import (
    create_documents_df,
    write_documents_table,
    numbered,
    edge_case_docs,
    generate_text,
    read_documents,
    read_stored_rows,
)
from tests.support import bag, collect_tuples


def expected_quality_stats(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + m for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for m in range(5)
    }
    return (
        *(len(words), sum(map(len, words)), sum(char in "#*$%&|<>" for char in text)),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_stats_match_reference_implementation(spark, sample_folder, tmp_path):
    at_repeat_threshold = f"a b c d e {generate_text(1, 40)} a b c d\ne"
    edge_cases = [
        at_repeat_threshold,
        f"{at_repeat_threshold} f",
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx \n\n<#>",
    ]
    docs = (
        read_documents(sample_folder) + edge_case_docs() + numbered(edge_cases, 2_000)
    )
    result = queries.quality_verdicts(
        spark, write_documents_table(spark, docs, tmp_path)
    )
    expected = [(doc_id, *expected_quality_stats(text or "")) for doc_id, text in docs]
    assert bag(result.drop("kept", "quality")) == bag(expected)
    assert result.where("kept AND base_failed OR kept IS NULL").isEmpty()


def test_predictions_agree_with_held_out_labels(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.01"))
    scored_df = queries.quality_verdicts(spark, folder).where("NOT base_failed")
    predictions = dict(collect_tuples(scored_df, "doc_id", "kept"))
    labels = read_stored_rows(folder, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality in labels
        if doc_id in predictions
    )
    assert confusion_matrix[1, True] >= 0.99 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.9 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.6)

    def simulate_votes(label):
        for accuracy in accuracies:
            yield (
                ABSTAIN
                if rng.random() < 0.3
                else label if rng.random() < accuracy else -label
            )

    true_labels = rng.choices([GOOD, BAD], [7, 3], k=20_000)
    model = fit_vote_model(
        Counter(tuple(simulate_votes(label)) for label in true_labels), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.07)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.05)
    assert list(model.accuracy_on_bad) == sorted(model.accuracy_on_bad, reverse=True)


def test_tolerates_one_rule_violation_but_rejects_multiple(spark):
    clean_docs = numbered(generate_text(seed, 20 + 5 * seed) for seed in range(40))
    unpunctuated_doc = (100, generate_text(100, 120).replace(".", ""))
    low_quality_docs = numbered(
        (generate_text(seed, 90).upper().replace(" ", "$$$ ") for seed in range(6)), 200
    )
    docs_df = create_documents_df(
        spark,
        [
            *clean_docs,
            unpunctuated_doc,
            unpunctuated_doc,
            *low_quality_docs,
            (None, None),
        ],
    )
    assert BAD in QualityFilter().judge(docs_df).where("doc_id = 100").first().votes
    assert bag(QualityFilter().keep(docs_df)) == bag(
        create_documents_df(spark, [*clean_docs, unpunctuated_doc, unpunctuated_doc])
    )


def test_keeps_all_clean_documents_and_handles_empty_input(spark):
    clean_df = create_documents_df(
        spark, numbered(generate_text(seed, 10 + seed) for seed in range(80))
    )
    assert QualityFilter().keep(clean_df).count() == 80
    assert QualityFilter().keep(create_documents_df(spark, [])).isEmpty()
