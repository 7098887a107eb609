"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

from lakeferry.llm import queries
from lakeferry.llm.privacy.entities import build_terms_pattern
from lakeferry.llm.privacy.sanitiser import Sanitiser
from tests.llm.corpus import (
    create_documents_df,
    write_documents_table,
    numbered,
    edge_case_docs,
    read_documents,
)
from tests.support import bag, collect_tuples

FRAGMENTS = [
    *"..@@+ -()_😀é٣",
    "0",
    "1",
    "25",
    "256",
    "0255",
    "4242",
    "4242 4242",
    "ab",
    "c.d",
]


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(text):
    odd_digits = extract_digits(text)[::-2]
    even_digits = extract_digits(text)[-2::-2]
    return (
        sum(odd_digits) + sum(2 * digit - 9 * (digit > 4) for digit in even_digits)
    ) % 10 == 0


BASELINE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda s: 12 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def expected_baseline_report(text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, is_valid) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(BASELINE_RULES))
    )
    return *counts, hashlib.sha256(serialised_spans.encode()).hexdigest()


def sanitise_texts(spark, sanitiser, texts):
    background = [
        f"write to us in france, area 69{n:03}, note {n}" for n in range(100, 300)
    ]
    result = sanitiser.sanitise(
        create_documents_df(spark, numbered([*texts, *background]))
    )
    sanitised = [text for _, text in sorted(collect_tuples(result, "doc_id", "text"))]
    assert sanitised[len(texts) :] == background
    return sanitised[: len(texts)]


def test_detected_entities_match_regex_baseline(spark, sample_folder, tmp_path):
    rng = random.Random(0)
    fuzzed_texts = ["".join(rng.choices(FRAGMENTS, k=200)) for _ in range(200)]
    edge_cases = [
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.2.3.4.5.6.7.8",
        "😀 a@b.example " * 2_000,
    ]
    docs = (
        read_documents(sample_folder)
        + edge_case_docs()
        + numbered(fuzzed_texts + edge_cases, 2_000)
    )
    result = queries.personal_data_spans(
        spark, write_documents_table(spark, docs, tmp_path)
    )
    expected = [
        (doc_id, *expected_baseline_report(text or "")) for doc_id, text in docs
    ]
    assert bag(result.drop("spans")) == bag(expected)
    assert result.where(
        "n_email + n_ip + n_card + n_phone = 0 AND spans != ''"
    ).isEmpty()


def test_generalises_or_redacts_quasi_identifiers_and_keeps_common_terms(spark):
    texts = [
        "write to Zorblat in Lyon 69007 zb@mail.example",
        "ZB@mail.example is zorblat, in lyon, area 69007",
        "Quenby is at +33 1 23 45 67 89",
        "Quenby is at +33 1 23 45 67 89",
        "Zorblat in Lyon",
    ]
    assert sanitise_texts(
        spark, Sanitiser(broader={"lyon": "rhone", "rhone": "france"}), texts
    ) == [
        "write to [REMOVED] in france 69*** [EMAIL]",
        "[EMAIL] is [REMOVED], in france, area 69***",
        *["Quenby is at [PHONE]"] * 2,
        "Zorblat in Lyon",
    ]


def test_redacts_quasi_identifiers_anywhere_in_document(spark):
    # Long enough that a task processes its documents in multiple chunks.
    body = "write to us in france " * 20_000
    templates = [
        f"NAME {body} FIRST",
        f"FIRST {body} 😀 NAME {body} NAME",
        f"OTHER SECOND {body} OTHER",
        f"SECOND OTHER {body}",
        *(f"SECOND {body * n} OTHER" for n in range(1, 7)),
    ]

    def render(**values):
        return [
            re.sub("|".join(values), lambda match: values[match[0]], text)
            for text in templates
        ]

    texts = render(
        NAME="Zorblat", OTHER="Quenby", FIRST="zb@mail.example", SECOND="q@mail.example"
    )
    expected = render(
        NAME="[REMOVED]", OTHER="[REMOVED]", FIRST="[EMAIL]", SECOND="[EMAIL]"
    )
    assert sanitise_texts(spark, Sanitiser(), texts) == expected


def test_disclosure_matches_brute_force_document_cooccurrence(spark, large_scale):
    rng, docs = random.Random(0), []
    for _ in range(150):
        person_ids = rng.sample(range(25), rng.randint(0, 2))
        words = [f"word{int(rng.paretovariate(0.5))}" for _ in range(40)]
        words += [
            f"name{n}@{host}.example" for n in person_ids for host in ("home", "work")
        ]
        words += [
            f"name{n}" for n in [*person_ids, rng.randrange(50)] if rng.random() < 0.4
        ]
        words += ["desk@work.example"] * (rng.random() < 0.4)
        docs += [rng.sample(words, len(words))] * rng.choice([1, 1, 3])
    postings = {}
    for n, words in enumerate(docs):
        for term in {*words, *re.findall(r"\w+", " ".join(words))}:
            postings.setdefault(term, set()).add(n)

    def discloses_entity(term, entity):
        shared_doc_ids = postings[term] & postings[entity]
        information_content = math.log(len(docs) / len(postings[entity]))
        pmi = information_content + math.log(len(shared_doc_ids) / len(postings[term]))
        return (
            len({tuple(docs[n]) for n in shared_doc_ids}) >= 2
            and pmi > 0.8 * information_content
        )

    def redact_word(word, words):
        if "@" in word:
            return "[EMAIL]"
        return (
            "[REMOVED]"
            if any("@" in other and discloses_entity(word, other) for other in words)
            else word
        )

    expected = [" ".join(redact_word(word, words) for word in words) for words in docs]
    result = Sanitiser().sanitise(
        create_documents_df(spark, numbered(map(" ".join, docs)))
    )
    assert sorted(collect_tuples(result, "doc_id", "text")) == numbered(expected)
    assert any("[REMOVED]" in text for text in expected)


def test_redacts_custom_protected_terms(spark):
    texts = ["Blue fever needs zorbanol", "note: zorbanol, for blue fever"]
    assert sanitise_texts(
        spark, Sanitiser([build_terms_pattern(["blue fever"])]), texts
    ) == [
        "[PROTECTED] needs [REMOVED]",
        "note: [REMOVED], for [PROTECTED]",
    ]


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    docs_df = create_documents_df(spark, edge_case_docs())
    assert bag(Sanitiser().sanitise(docs_df)) == bag(docs_df)
    assert Sanitiser().find(create_documents_df(spark, [])).isEmpty()
