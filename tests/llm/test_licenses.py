"""Tests for license scanning: exact name mentions and fuzzy notice matching."""

from __future__ import annotations

import re

from lakeferry.llm import queries
from lakeferry.llm.licenses.scan import LicenseScanner
from lakeferry.llm.licenses.templates import LICENSE_NAME_PHRASES, TEMPLATES
from tests.llm.corpus import (
    create_documents_df,
    write_documents_table,
    numbered,
    edge_case_docs,
    generate_text,
    read_documents,
)
from tests.support import bag, collect_tuples


def expected_license_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    mentions = {
        start: label
        for phrase, label in LICENSE_NAME_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(mentions.values())))
    return (
        len(words),
        len(mentions),
        min(mentions, default=None),
        max(mentions, default=None),
        labels,
    )


def notices(spark, texts):
    scanned_df = LicenseScanner().find(create_documents_df(spark, numbered(texts)))
    rows = sorted(collect_tuples(scanned_df, "doc_id", "notices"))
    return [
        {notice["label"]: notice["score"] for notice in doc_notices}
        for _, doc_notices in rows
    ]


def test_mentions_match_naive_search(spark, sample_folder, tmp_path):
    edge_cases = [
        "MIT",
        "license",
        "cc_by CC-BY cc\nby",
        "émit license",
        "mit license",
        "Apache",
    ]
    docs = (
        read_documents(sample_folder)
        + edge_case_docs()
        + numbered(edge_cases * 9, 2_000)
    )
    result = queries.license_labels(spark, write_documents_table(spark, docs, tmp_path))
    expected = [
        (doc_id, *expected_license_mentions(text or "")) for doc_id, text in docs
    ]
    assert bag(result.drop("labels", "score")) == bag(expected)
    for base_labels, labels, score in collect_tuples(
        result, "base_labels", "labels", "score"
    ):
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_detects_embedded_templates_individually_and_combined(spark):
    texts = [
        f"{generate_text(n, 50)} {t.text} {generate_text(n + 100, 50)}"
        for n, t in enumerate(TEMPLATES)
    ]
    *individual, combined = notices(spark, [*texts, "\n".join(texts)])
    assert [scores.get(t.label) for scores, t in zip(individual, TEMPLATES)] == [
        1
    ] * len(TEMPLATES)
    assert set(combined) == {template.label for template in TEMPLATES}


def test_notice_match_requires_word_order_and_key_phrases(spark):
    bsd = next(template.text for template in TEMPLATES if template.label == "bsd")
    reworded = "// " + bsd.replace("modification,", "any changes,\n//").upper()
    fragmented = bsd.replace(",", f" {generate_text(1, 40)} ")
    scores = notices(
        spark, [reworded, fragmented, bsd.replace("are permitted", "are not permitted")]
    )
    assert 0.8 < scores[0].pop("bsd") < 1
    assert scores == [{}, {}, {}]


def test_distinguishes_related_licenses(spark):
    texts = [
        "Licensed under the GNU Lesser General Public License.",
        "Under CC BY-NC 4.0.",
    ]
    assert [set(scores) for scores in notices(spark, texts)] == [{"lgpl"}, {"cc-by-nc"}]


def test_empty_input_returns_no_notices(spark):
    assert notices(spark, []) == []
