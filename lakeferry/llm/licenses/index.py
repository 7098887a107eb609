"""A positional inverted index of the templates' rarest words, used to match notices in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.licenses.templates import Template
from lakeferry.llm.words import NOT_ALPHANUMERIC, Words, split_words

OOV_WORD_ID = -1

# Number of rarest words to index per template, in addition to those from its key phrases.
_INDEXED_WORDS = 6

# How far insertions and deletions may shift a word from its position in the template.
_MAX_POSITION_DRIFT = 6


class Vocabulary:
    """Maps license words to integer ids. Out-of-vocabulary words map to `OOV_WORD_ID`."""

    def __init__(self, texts: Iterable[str]) -> None:
        words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        self._spellings = pc.unique(words.spellings())

    def __len__(self) -> int:
        return len(self._spellings)

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_ids = pc.index_in(words.spellings(), self._spellings).fill_null(
            OOV_WORD_ID
        )
        return words, word_ids.to_numpy()

    def numbers(self, text: str) -> np.ndarray:
        return self.read(pa.array([text]))[1]


class NoticeMatch(NamedTuple):
    """A template match at word offset `start`, scored by IDF-weighted fraction of matched words."""

    label: str
    start: int
    score: float


@dataclass(frozen=True)
class _TemplateEntry:
    label: str
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[np.ndarray]
    keys: list[int]


class TemplateIndex:
    """An inverted index from each rare word to its (template, position) postings.

    The two rarest words of each template's key phrases are always indexed, so a text containing
    those phrases is always a candidate, no matter how many other license words it has.
    """

    def __init__(
        self, templates: Sequence[Template], vocabulary: Vocabulary, idf: np.ndarray
    ) -> None:
        self._entries: list[_TemplateEntry] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # Both masks have an extra trailing element for `OOV_WORD_ID`.
        self._is_indexed, self.is_essential = np.zeros((2, len(vocabulary) + 1), bool)

        def get_rarest_words(word_ids: np.ndarray, count: int) -> list[int]:
            return sorted(
                set(word_ids.tolist()), key=lambda word_id: (-idf[word_id], word_id)
            )[:count]

        for template_id, template in enumerate(templates):
            word_ids = vocabulary.numbers(template.text)
            phrases = [vocabulary.numbers(phrase) for phrase in template.key_phrases]
            keyword_ids = get_rarest_words(np.concatenate(phrases), 2)
            indexed_ids = [*keyword_ids, *get_rarest_words(word_ids, _INDEXED_WORDS)]
            self._is_indexed[indexed_ids] = self.is_essential[keyword_ids[0]] = True
            for position in np.flatnonzero(np.isin(word_ids, indexed_ids)).tolist():
                self._postings[int(word_ids[position])].append((template_id, position))
            weights = idf[word_ids] / idf[word_ids].sum()
            self._entries.append(
                _TemplateEntry(template.label, word_ids, weights, phrases, keyword_ids)
            )

    def notices(self, word_ids: np.ndarray, min_score: float) -> list[NoticeMatch]:
        """Return a text's highest-scoring notice per label, breaking ties by earliest start."""
        hits = np.flatnonzero(self._is_indexed[word_ids])
        # Template id -> rare word id -> template start offsets implied by that word's positions.
        candidates: dict[int, dict[int, list[np.ndarray]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for word_id in np.unique(word_ids[hits]).tolist():
            positions = hits[word_ids[hits] == word_id]
            for template_id, offset in self._postings[word_id]:
                candidates[template_id][word_id].append(positions - offset)
        matches = []
        for template_id, starts in candidates.items():
            entry = self._entries[template_id]
            if all(key in starts for key in entry.keys):
                matches.append(
                    _find_best_notice(
                        entry, word_ids, _find_candidate_starts(entry, starts)
                    )
                )
        accepted = (
            notice for notice in matches if notice and notice.score >= min_score
        )
        best_by_label = {
            n.label: n for n in sorted(accepted, key=lambda n: (n.score, -n.start))
        }
        return sorted(best_by_label.values())


def _find_candidate_starts(
    entry: _TemplateEntry, starts_by_word: dict[int, list[np.ndarray]]
) -> np.ndarray:
    """Intersect postings to find the rarest keyword's start offsets that the other one supports.

    Offsets supported by the most rare words come first.
    """
    starts = {
        word_id: np.unique(np.concatenate(offsets))
        for word_id, offsets in starts_by_word.items()
    }
    candidates = starts[entry.keys[0]]
    support_masks = {
        word_id: np.searchsorted(offsets, candidates - _MAX_POSITION_DRIFT)
        < np.searchsorted(offsets, candidates + _MAX_POSITION_DRIFT + 1)
        for word_id, offsets in starts.items()
    }
    order = np.argsort(-np.sum(list(support_masks.values()), axis=0), kind="stable")
    return candidates[order[support_masks[entry.keys[-1]][order]]]


def _find_best_notice(
    entry: _TemplateEntry, word_ids: np.ndarray, starts: np.ndarray
) -> NoticeMatch | None:
    """Return the highest-scoring match among `starts` that contains all key phrases, if any."""
    best = None
    for start in starts.tolist():
        positions = np.arange(
            start - _MAX_POSITION_DRIFT, start + len(entry.words) + _MAX_POSITION_DRIFT
        )
        in_bounds = (positions >= 0) & (positions < len(word_ids))
        window = np.where(in_bounds, word_ids.take(positions, mode="clip"), OOV_WORD_ID)
        if all(len(find_phrase_starts(window, phrase)) for phrase in entry.key_phrases):
            drift_windows = np.lib.stride_tricks.sliding_window_view(
                window, 2 * _MAX_POSITION_DRIFT + 1
            )
            is_matched = (drift_windows == entry.words[:, None]).any(axis=1)
            score = round(float(entry.weights[is_matched].sum()), 9)
            if best is None or score > best.score:
                best = NoticeMatch(entry.label, max(start, 0), score)
            if score == 1:
                break
    return best


def find_phrase_starts(word_ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Return the start offset of every exact occurrence of `phrase` in `word_ids`."""
    starts = np.flatnonzero(
        word_ids[: max(0, len(word_ids) - len(phrase) + 1)] == phrase[0]
    )
    for offset in range(1, len(phrase)):
        starts = starts[word_ids[starts + offset] == phrase[offset]]
    return starts
