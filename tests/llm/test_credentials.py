"""Tests for secret scanning. All keys, passwords and accounts here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from lakeferry.llm import queries
from lakeferry.llm.credentials import SecretScanner
from tests.llm.corpus import (
    create_documents_df,
    write_documents_table,
    numbered,
    edge_case_docs,
    generate_text,
    read_documents,
)
from tests.support import bag, collect_tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0ForTheTest1MadeUp2ForTheTest3Made"
ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
FRAGMENTS = [
    *"=: \"'\n😀é",
    "token",
    "API_KEY",
    "paſſwd",
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
    "xyz",
]


def expected_baseline_report(text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, min_length) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(BASELINE_RULES))
    )
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_strong_matches_agree_with_regex_baseline(spark, sample_folder, tmp_path):
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=300)) for _ in range(150)]
    edge_cases = [
        "token: token: abcdef",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        "a" * 23,
        f"😀 {'f' * 24} " * 3_000,
    ]
    docs = (
        read_documents(sample_folder)
        + edge_case_docs()
        + numbered(fuzz_texts + edge_cases, 2_000)
    )
    result = queries.secret_spans(spark, write_documents_table(spark, docs, tmp_path))
    expected = [
        (doc_id, *expected_baseline_report(text or "")) for doc_id, text in docs
    ]
    assert bag(result.drop("spans")) == bag(expected)
    clean_df = result.where("doc_id < 2000 AND n_assign + n_access + n_hex = 0")
    assert clean_df.where("spans != ''").isEmpty()


def test_weak_matches_require_a_related_credential_part(spark):
    cases = {
        FAKE_SECRET: [],
        "user = alice": [],
        "see https://docs.example/start, user: alice": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_SECRET}": ["access", "random"],
        f"{FAKE_SECRET}{' ' * 256}{FAKE_ACCESS_KEY}": ["random", "access"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": ["access"],
        "user=alice\n[other]\npwd=abcd": [],
        "DB_USER=alice\nDB_PASS=ab!d": ["account", "passcode"],
        "host: db.example:5432\nuser: alice\npassword: abcd": [
            "endpoint",
            "account",
            "passcode",
        ],
        "curl https://api.example/v1 key=abcd": ["passcode"],
        "login=alice password=abcdefg": ["account", "assign"],
        f"https://files.example/{FAKE_SECRET}": [],
    }
    actual = sorted(
        collect_tuples(
            SecretScanner().find(create_documents_df(spark, numbered(cases)))
        )
    )
    assert {
        text: [s["kind"] for s in spans] for text, (_, spans) in zip(cases, actual)
    } == cases


def test_credential_parts_link_within_but_not_across_scopes(spark):
    # The settings, account and password are fake test data.
    settings = "RETRIES=3\n" * 2_000
    cases = {
        f"DB_USER=alice\n{settings}DB_PASS=ab!d": f"DB_[IDENTIFIER]\n{settings}DB_[SECRET]",
        f"pwd=abcd\n{settings}host=db.example\n{settings}user=alice": (
            f"[SECRET]\n{settings}[ENDPOINT]\n{settings}[IDENTIFIER]"
        ),
    }
    cross_scope_text = f"DB_USER=alice\n{settings}[other]\nDB_PASS=ab!d"
    redacted_df = SecretScanner().redact(
        create_documents_df(spark, numbered([*cases, cross_scope_text]))
    )
    assert sorted(collect_tuples(redacted_df, "doc_id", "text")) == numbered(
        [*cases.values(), cross_scope_text]
    )


def test_redaction_replaces_only_matched_spans(spark):
    cases = {
        f'😀 token = "{"ab12" * 8}" é\n{FAKE_ACCESS_KEY}': '😀 [SECRET]" é\n[IDENTIFIER]',
        "user=alice pwd=abcd": "[IDENTIFIER] [SECRET]",
        generate_text(1, 30): generate_text(1, 30),
    }
    input_df, expected_df = (
        create_documents_df(
            spark, [*numbered(texts) * 2, (None, next(iter(texts))), *edge_case_docs()]
        )
        for texts in (cases, cases.values())
    )
    assert bag(SecretScanner().redact(input_df)) == bag(expected_df)


def test_redaction_handles_empty_input(spark):
    assert SecretScanner().redact(create_documents_df(spark, [])).isEmpty()
