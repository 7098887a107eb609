"""Main-text extraction: words score positive, tags negative, and the top span is the article.

A word's score is the probability that words in the same context are article text. A tag's score is
the log probability that it occurs inside the article, so paragraph tags carry almost no penalty
while each layout tag offsets a few words. Both are estimated from labelled pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from lakeferry.functions.columns import column
from lakeferry.llm.frames import Columns, map_texts, text_or_empty
from lakeferry.llm.pages import markup
from lakeferry.llm.pages.markup import Token, read_page

_BLOCK_BREAK = "\n\n"

# Tags used in body text. Tags not listed in `_SCORED_NAMES` share a single score.
_TEXT_TAGS = markup.HEADINGS | frozenset(
    "abbr b blockquote br cite code em i mark p pre q s small span strong sub sup time u".split()
)
_LIST_TAGS = frozenset("dd dl dt li ol td th tr ul".split())
_WORD_NAMES = (markup.WORDS, markup.LINKED_WORDS, markup.TITLE_WORDS)
_SCORED_NAMES = (
    _TEXT_TAGS | markup.BLOCKS | {"a", "img", markup.FURNITURE, *_WORD_NAMES}
)

# Pseudo-count for the prior. Tokens unseen in the labelled pages are scored by the prior alone.
_PRIOR_TOKENS = 20


@dataclass(frozen=True)
class TokenScores:
    """Token scores based on (article count, total count) per (name, zone) in labelled pages."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def of(self, name: str, zone: str) -> float:
        """Return the score of a single word (positive) or tag (negative) in the given zone."""
        n_article, n_seen = self.counts.get((_scored_name(name), zone), (0, 0))
        probability = (n_article + _PRIOR_TOKENS * _prior(name, zone)) / (
            n_seen + _PRIOR_TOKENS
        )
        return probability if name in _WORD_NAMES else math.log(probability)


def fit_scores(
    pages: DataFrame,
    html_column: str = "html",
    label_column: str | None = None,
    max_pages: int = 5_000,
) -> TokenScores:
    """Fit token scores on a hash-based sample of about `max_pages` distinct pages.

    Args:
        label_column: Column with the ground-truth main text, with blocks separated by a blank line.
            If omitted, labels are derived from semantic markup such as `<article>`.
            Unlabelled pages are ignored.
    """
    label = column(label_column) if label_column else lit(None)
    labelled = pages.select(
        text_or_empty(html_column).alias("text"), label.cast("string").alias("label")
    )
    if label_column:
        labelled = labelled.where(col("label").isNotNull())
    hash_bucket = pmod(xxhash64("text"), lit(max(1, labelled.count())))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts, article_counts = Counter(), Counter()
        for batch in batches:
            for page, main_text in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                for token, is_article in _label_tokens(page, main_text):
                    key = (_scored_name(token.name), token.zone)
                    counts[key] += _token_weight(token)
                    article_counts[key] += _token_weight(token) * is_article
        if counts:
            yield [
                *zip(*counts),
                [article_counts[key] for key in counts],
                list(counts.values()),
            ]

    schema = "name string, zone string, n_article long, n_seen long"
    counts_df = map_texts(
        labelled.where(hash_bucket < max_pages).distinct(), count_tokens, schema
    )
    totals = counts_df.groupBy("name", "zone").sum("n_article", "n_seen").collect()
    return TokenScores({(name, zone): tuple(counts) for name, zone, *counts in totals})


def extract_main_text(
    pages: DataFrame,
    scores: TokenScores,
    html_column: str = "html",
    keep: Iterable[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns, the extracted main `text` and its `score` for each page.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. HTML that is null or has no words produces empty text. Ties
    are broken by earliest span. Each row is parsed in full and independently, so nulls and
    duplicates in other columns have no effect. Empty input produces empty output.
    """
    passthrough = struct(*map(column, keep)).alias("kept")
    df = pages.select(passthrough, text_or_empty(html_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_score = cache(scores.of)
        for batch in batches:
            texts, totals = [], []
            for tokens in map(read_page, batch["text"].to_pylist()):
                token_scores = (
                    get_score(t.name, t.zone) * _token_weight(t) for t in tokens
                )
                start, end, total = max_sum_subarray(token_scores)
                texts.append(
                    _BLOCK_BREAK.join(
                        text for text, _ in _iter_blocks(tokens, start, end)
                    )
                )
                totals.append(total)
            yield [batch["kept"], texts, totals]

    schema = f"{df.select('kept').schema.toDDL()}, text string, score double"
    return map_texts(df, extract, schema).select("kept.*", "text", "score")


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return the start, end and sum of the maximum-sum subarray, using Kadane's algorithm."""
    best, start, total = (0, 0, 0.0), 0, 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best[2]:
            best = (start, position + 1, total)
    return best


def _iter_blocks(
    tokens: list[Token], start: int, end: int
) -> Iterator[tuple[str, range]]:
    """Yield the full text and token positions of each block that overlaps `[start, end)`."""
    breaks = [position for position, token in enumerate(tokens) if token.text is None]
    for prev_break, next_break in zip([-1, *breaks], [*breaks, len(tokens)]):
        if start < next_break and prev_break + 1 < min(end, next_break):
            words = "".join(
                token.text for token in tokens[prev_break + 1 : next_break]
            ).split()
            if words:
                yield " ".join(words), range(prev_break + 1, next_break)


def _label_tokens(page: str, main_text: str | None) -> Iterator[tuple[Token, bool]]:
    """Yield (token, is_article) training pairs for a page.

    Words inherit their block's label. Tags are positive if they lie between article words. A page
    with article markup is also parsed ignoring that markup, to generalize to pages without it.
    """
    tokens = read_page(page)
    unmarked = read_page(page, heed_marks=False)
    if main_text is None:
        article_indices = {
            i for i, token in enumerate(tokens) if token.zone == markup.INSIDE
        }
    else:
        label_texts = {
            " ".join(block.split()) for block in main_text.split(_BLOCK_BREAK)
        }
        blocks = _iter_blocks(tokens, 0, len(tokens))
        article_indices = {
            i for text, positions in blocks if text in label_texts for i in positions
        }
    word_indices = {i for i in article_indices if tokens[i].n_words}
    if word_indices:
        first, last = min(word_indices), max(word_indices)
        for variant in [tokens] if tokens == unmarked else [tokens, unmarked]:
            for i, token in enumerate(variant):
                yield token, i in word_indices if token.n_words else first < i < last


def _token_weight(token: Token) -> int:
    return token.n_words if token.name in _WORD_NAMES else 1


def _scored_name(name: str) -> str:
    return name if name in _SCORED_NAMES else "#other"


def _prior(name: str, zone: str) -> float:
    """Return the prior probability that a token with this name and zone is in the article."""
    if name == markup.TITLE_WORDS or zone == markup.INSIDE:
        return 0.98
    if zone == markup.OUTSIDE:
        return 0.02
    is_core = zone == markup.CORE
    if name in _WORD_NAMES:
        return (0.9 if is_core else 0.06) * (1 if name == markup.WORDS else 0.1)
    if name in _TEXT_TAGS:
        return 0.9
    if name in _LIST_TAGS or name in ("a", "img", markup.FURNITURE):
        return 0.6 if is_core else 0.3
    return 0.1
