"""Document quality filtering with weak supervision, using weighted votes from heuristic rules.

Each rule labels a document good or bad, or abstains. No ground truth is needed:
expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement between
rules, and Bayes' rule converts a document's votes into the probability that it is good. This keeps
good prose from being rejected for failing a single rule. All document processing uses built-in
Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
)

from lakeferry.llm import frames

GOOD, BAD, ABSTAIN = 1, -1, 0

_WINDOW_WORDS = 5

# Priors for the fraction of good documents and for rule accuracy on good and on bad documents.
# Accuracy on bad documents is lower because each typically fails only a few rules.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5

# Weight the priors relative to corpus size so EM does not split a clean corpus, however large.
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates over `text_statistics`. Abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("punctuation", "n_marks > 0.12 * word_chars", "n_marks < 0.07 * word_chars"),
    Rule("mark_runs", "n_mark_runs > 0.1 * n_words", "n_mark_runs < 0.02 * n_words"),
    Rule("bare_marks", "n_bare_marks > 0.2 * n_words", "n_bare_marks < 0.05 * n_words"),
    Rule("shouting", "n_shouted > 0.4 * n_words", "n_shouted < 0.1 * n_words"),
    Rule(
        "line_endings",
        "n_closed_lines < 0.3 * n_lines",
        "n_closed_lines > 0.8 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.25 * n_words", "n_stutters < 0.05 * n_words"),
    Rule(
        "vocabulary",
        "n_distinct < 2.2 * sqrt(n_words)",
        "n_distinct > 4 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """A label model defined by the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio of good to bad, clamped so it never opposes the vote."""
        good_accuracy = self.accuracy_on_good[rule_index]
        bad_accuracy = self.accuracy_on_bad[rule_index]
        if vote == GOOD:
            return max(0.0, math.log(good_accuracy / (1 - bad_accuracy)))
        return (
            min(0.0, math.log((1 - good_accuracy) / bad_accuracy))
            if vote == BAD
            else 0.0
        )

    def probability(self, votes: Sequence[int]) -> float:
        log_odds = self._prior_log_odds + sum(
            self.evidence(*pair) for pair in enumerate(votes)
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2)

    def probability_column(self, votes: Column) -> Column:
        log_odds = lit(self._prior_log_odds)
        for i in range(len(self.accuracy_on_good)):
            weights = array(
                *(lit(self.evidence(i, vote)) for vote in (BAD, ABSTAIN, GOOD))
            )
            log_odds += weights[votes[i] - BAD]
        return 0.5 + 0.5 * tanh(log_odds / 2)

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit_vote_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_iterations: int = 200,
) -> VoteModel:
    """Fit the label model with EM, given the document count for each vote pattern."""
    model = VoteModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    total = sum(pattern_counts.values())
    shares = {votes: count / total for votes, count in sorted(pattern_counts.items())}

    def estimate_accuracies(
        weights: Mapping[tuple[int, ...], float], label: int, prior: float
    ) -> tuple:
        return tuple(
            (
                sum(w for votes, w in weights.items() if votes[i] == label)
                + _PRIOR_WEIGHT * prior
            )
            / (
                sum(w for votes, w in weights.items() if votes[i] != ABSTAIN)
                + _PRIOR_WEIGHT
            )
            for i in range(n_rules)
        )

    for _ in range(max_iterations if shares else 0):
        good_weights = {
            votes: share * model.probability(votes) for votes, share in shares.items()
        }
        bad_weights = {
            votes: share - good_weights[votes] for votes, share in shares.items()
        }
        previous_share = model.good_share
        model = VoteModel(
            (sum(good_weights.values()) + _PRIOR_WEIGHT * _PRIOR_GOOD_SHARE)
            / (1 + _PRIOR_WEIGHT),
            estimate_accuracies(good_weights, GOOD, _PRIOR_ON_GOOD),
            estimate_accuracies(bad_weights, BAD, _PRIOR_ON_BAD),
        )
        if abs(model.good_share - previous_share) < 1e-9:
            break
    return model


@dataclass(frozen=True)
class QualityFilter:
    """Filters documents by their probability of being good, estimated from weighted rule votes.

    A text with fewer than ten words, or with over 20% of its words in repeated 5-grams, is flagged
    `base_failed` and always dropped. This includes null and empty texts. The `min_probability`
    threshold is inclusive. Every row is scored and counted, even if its id is null or duplicated.
    Texts are read in full, other columns are ignored, and empty input produces empty output.
    """

    rules: Sequence[Rule] = RULES
    min_probability: float = 0.5
    id_column: str = "doc_id"
    text_column: str = "text"

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, statistics, `votes`, `base_failed`, `quality` and `kept`."""
        return self._verdicts(docs).select("doc.doc_id", "*").drop("doc")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with all their columns."""
        passing_keys = self._verdicts(docs).where("kept").select("doc")
        key = frames.document_key(self.id_column, self.text_column)
        return frames.filter_by_keys(docs, key, passing_keys)

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        texts = frames.select_key_and_text(docs, self.id_column, self.text_column)
        statistics = frames.store(text_statistics(texts), "text-statistics")
        votes_df = statistics.withColumn(
            "votes", array(*(rule.vote() for rule in self.rules))
        )
        # Safe to collect: there are at most 3 ** len(rules) patterns, regardless of corpus size.
        pattern_counts = {
            tuple(votes): n for votes, n in votes_df.groupBy("votes").count().collect()
        }
        model = fit_vote_model(pattern_counts, len(self.rules))
        scored = votes_df.select(
            "*",
            expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias(
                "base_failed"
            ),
            model.probability_column(col("votes")).alias("quality"),
        )
        is_likely_good = col("quality") >= self.min_probability
        return scored.withColumn("kept", ~col("base_failed") & is_likely_good)


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with count features. Words are split on ASCII whitespace."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_closed_lines": count_matches(r"[.!?…。][\"'”)]?[\x20\t\r]*+(?:\n|\z)"),
        "n_distinct": size(array_distinct(words)),
        "n_marks": count_matches(r"\p{Punct}"),
        "n_mark_runs": count_matches(r"([\p{Punct}&&[^./-]])\1++"),
        "n_bare_marks": count_matches(r"\p{Punct}(?<!\S.)\p{Punct}*+(?!\S)"),
        "n_shouted": count_matches(r"[A-ZÀ-Þ]{2,}+"),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i + 1))),
    }
    tokenized = texts.select(
        "*",
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    statistics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return statistics.drop("text", "words", "lines")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated n-grams. Strings are built and sorted only if two hashes match."""
    n_windows = size(words) - (_WINDOW_WORDS - 1)
    starts = sequence(lit(1), n_windows)

    def get_window(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_entries, i + step)["spelling"] for step in (-1, 1)
            )
            return (prev_ngram == entry["spelling"]) | (next_ngram == entry["spelling"])

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(position: Column, i: Column) -> Column:
            return least(get(positions, i + 1) - position, lit(_WINDOW_WORDS))

        return aggregate(
            transform(positions, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_window(start)).alias("spelling"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(get_window(start)))
    exact_count = _let(
        _let(sort_array(transform(starts, build_entry)), find_duplicate_starts),
        count_covered_words,
    )
    all_distinct = size(array_distinct(hashes)) == n_windows
    return when(n_windows < 2, 0).when(all_distinct, 0).otherwise(exact_count)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]
