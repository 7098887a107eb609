"""Tests that substring deduplication matches a brute-force sliding-window count byte for byte."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import compress, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import arrays, queries
from lakeferry.llm.repeats.dedup import SubstringDeduplicator
from lakeferry.llm.repeats.suffixes import bucket_runs, group_equal_prefixes
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    write_documents_table,
    numbered,
    edge_case_docs,
    generate_text,
    read_documents,
)
from tests.support import bag, collect_tuples

TEXTS = st.lists(st.text("ab", max_size=70).map(str.encode), min_size=1, max_size=6)


def brute_force_deduplicate(docs, width):
    """Yield (doc_id, byte length, removed span count, retained bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[n : n + width] for text in texts for n in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for n in range(len(text) - width + 1):
            if counts[text[n : n + width]] > 1:
                keep_mask[n : n + width] = bytes(width)
        n_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield doc_id, len(text), n_spans, bytes(compress(text, keep_mask))


def brute_force_repeated_spans(docs, width):
    """Yield the maximal byte spans covered by repeated word n-grams for each document."""
    doc_matches = [
        list(re.finditer(rb"\S+", (text or "").encode().lower())) for _, text in docs
    ]
    doc_words = [[match[0] for match in matches] for matches in doc_matches]
    doc_ngrams = [list(zip(*(words[n:] for n in range(width)))) for words in doc_words]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for matches, ngrams in zip(doc_matches, doc_ngrams):
        repeat_mask = bytearray(len(matches))
        for n, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeat_mask[n : n + width] = b"\1" * width
        runs = re.finditer(b"\1+", repeat_mask)
        yield [
            (matches[run.start()].start(), matches[run.end() - 1].end()) for run in runs
        ]


def test_repeated_passages_matches_brute_force_on_sample_and_edge_cases(
    spark, sample_folder, tmp_path
):
    passage = "".join(filter(str.isascii, generate_text(1, 200)))
    edge_cases = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        passage[500:899],
        passage[500:899],
    ]
    cross_doc_cases = [passage[-600:], passage[-600:-300], passage[-300:]]
    docs = (
        read_documents(sample_folder)
        + edge_case_docs()
        + numbered(edge_cases + cross_doc_cases, 2_000)
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in brute_force_deduplicate(docs, 400)
    ]
    expected = [
        (*row, sum(end - start for start, end in spans), len(spans))
        for row, spans in zip(expected, brute_force_repeated_spans(docs, 51))
    ]
    assert bag(
        queries.repeated_passages(spark, write_documents_table(spark, docs, tmp_path))
    ) == bag(expected)


def test_reports_passages_over_fifty_words_even_below_removal_threshold(
    spark, tmp_path
):
    over_limit = " ".join(f"a{n}" for n in range(51))
    at_limit = " ".join(f"b{n}" for n in range(50))
    docs = numbered(
        [
            f"one {over_limit} two",
            f"three {over_limit}",
            f"four {at_limit} five",
            f"six {at_limit}",
        ]
    )
    result = queries.repeated_passages(
        spark, write_documents_table(spark, docs, tmp_path)
    )
    expected = [
        (0, 0, len(over_limit), 1),
        (1, 0, len(over_limit), 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert bag(result, "doc_id", "n_removed", "n_passage_bytes", "n_passages") == bag(
        expected
    )


def test_passage_spans_match_brute_force_with_oversized_buckets(spark):
    prefix = generate_text(3, 8)
    suffix = generate_text(4, 8)
    templated_texts = [f"{prefix} näme{n} {suffix}" for n in range(300)]
    format_variants = [
        "é ONE\ttwo  3 4 5 6 7\n8 ",
        "one two 3 4 5 6 7 8",
        "one two 3 4",
        "5 6 7 8",
    ]
    docs = numbered(
        [*templated_texts, *format_variants, "la " * 9, "lo " * 8, " ", None]
    )
    result = SubstringDeduplicator(task_pieces=40, passage_words=8).apply(
        create_documents_df(spark, docs)
    )
    expected = [
        (doc_id, [{"start": start, "end": end} for start, end in spans])
        for (doc_id, _), spans in zip(docs, brute_force_repeated_spans(docs, 8))
    ]
    assert bag(result, "doc_id", "passages") == bag(expected)


def test_blank_texts_have_no_passages(spark):
    result = SubstringDeduplicator(passage_words=1).apply(
        create_documents_df(spark, numbered([None, "", " ", " "]))
    )
    assert collect_tuples(result, "passages") == [([],)] * 4


def test_deduplication_matches_brute_force_with_oversized_buckets(spark):
    text = generate_text(2, 60)
    docs = numbered(
        [text] * 25
        + [replace_words(text, seed // 2 * (seed % 3), 3) for seed in range(40)]
    )
    result = SubstringDeduplicator(min_bytes=50, task_pieces=6).apply(
        create_documents_df(spark, docs)
    )
    expected = [
        (doc_id, kept_bytes)
        for doc_id, _, _, kept_bytes in brute_force_deduplicate(docs, 50)
    ]
    assert bag(result, "doc_id", "kept") == bag(expected)


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    docs_df = create_documents_df(
        spark, numbered(["ä shared words é", "Ť shared words è"])
    )
    result = SubstringDeduplicator(min_bytes=8, whole_characters=True).apply(docs_df)
    assert sorted(
        kept_bytes.decode() for (kept_bytes,) in collect_tuples(result, "kept")
    ) == ["äé", "Ťè"]


def test_empty_input_returns_no_rows(spark):
    assert SubstringDeduplicator().apply(create_documents_df(spark, [])).isEmpty()


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20), st.integers(1, 20))
def test_duplicate_windows_share_bucket_with_multiple_anchors(
    texts, width, anchor_bytes
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = arrays.lengths_to_offsets([*map(len, texts)])
    runs = bucket_runs(data, offsets, width, min(width, anchor_bytes))
    anchor_counts, windows = Counter(), []
    for row, start, count, bucket, n_anchors in zip(*vars(runs).values()):
        anchor_counts[bucket] += n_anchors
        starts = range(start, start + count)
        windows += [(row, n, texts[row][n : n + width], bucket) for n in starts]
    expected_positions = [
        (row, n) for row, text in enumerate(texts) for n in range(len(text) - width + 1)
    ]
    assert [window[:2] for window in windows] == expected_positions
    counts = Counter(window[2:] for window in windows)
    assert len(counts) == len({content for content, _ in counts})
    assert all(
        anchor_counts[bucket] > 1 for (_, bucket), count in counts.items() if count > 1
    )


@settings(deadline=None)
@given(TEXTS.map(b"".join), st.integers(1, 20))
def test_radix_sort_returns_repeated_windows_in_order(text, depth):
    suffixes = np.arange(max(0, len(text) - depth + 1))
    positions, is_group_start = group_equal_prefixes(
        np.frombuffer(text, np.uint8), suffixes, 0 * suffixes, depth
    )
    counts = Counter(text[n : n + depth] for n in suffixes)
    repeated = Counter({window: count for window, count in counts.items() if count > 1})
    assert [text[n : n + depth] for n in positions] == sorted(repeated.elements())
    assert [text[n : n + depth] for n in positions[is_group_start]] == sorted(repeated)
