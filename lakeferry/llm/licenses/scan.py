"""Scan a corpus for licenses in two passes, without shuffling documents.

The first pass computes the document frequency of each license word. The second looks up each
document's rarest license words in the template index, keeps the templates whose postings agree
on a start offset, and verifies their key phrases at that offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeferry.llm import arrays
from lakeferry.llm.frames import Columns, select_id_and_text, map_texts
from lakeferry.llm.licenses.index import (
    OOV_WORD_ID,
    TemplateIndex,
    Vocabulary,
    find_phrase_starts,
)
from lakeferry.llm.licenses.templates import LICENSE_NAME_PHRASES, TEMPLATES, Template

_SCAN_SCHEMA = (
    "doc_id long, n_words long, mentions array<struct<start: long, label: string>>, "
    "notices array<struct<label: string, start: long, score: double>>"
)


@dataclass(frozen=True)
class LicenseScanner:
    """Finds license mentions and notices in documents.

    Words are sequences of digits, case-insensitive ASCII letters and non-ASCII characters.

    Attributes:
        phrases: Maps license name phrases to labels. Each occurrence is reported as a mention.
        min_score: Minimum IDF-weighted fraction of template words that a notice must match.
    """

    templates: Sequence[Template] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=LICENSE_NAME_PHRASES.copy)
    min_score: float = 0.5
    id_column: str = "doc_id"
    text_column: str = "text"

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_words`, sorted `mentions` and best `notices` per label.

        Positions are zero-based word offsets. Null text is treated as empty. Every row is scanned
        in full and counted, even if its id is null or duplicated. Other columns are ignored, and
        empty input produces empty output.
        """
        texts = select_id_and_text(docs, self.id_column, self.text_column)
        template_texts = (
            text for t in self.templates for text in (t.text, *t.key_phrases)
        )
        vocabulary = Vocabulary([*self.phrases, *template_texts])
        index = TemplateIndex(self.templates, vocabulary, _idf(texts, vocabulary))
        phrases = [
            (vocabulary.numbers(phrase), label)
            for phrase, label in self.phrases.items()
        ]
        min_score = self.min_score

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                words, word_ids = vocabulary.read(batch["text"])
                offsets = words.offsets.tolist()
                mentions, notices = ([[] for _ in range(len(batch))] for _ in range(2))
                for phrase, label in phrases:
                    starts = find_phrase_starts(word_ids, phrase)
                    for start, row in zip(
                        starts.tolist(), words.text_numbers(starts).tolist()
                    ):
                        if start + len(phrase) <= offsets[row + 1]:
                            mentions[row].append((start - offsets[row], label))
                keyword_positions = np.flatnonzero(index.is_essential[word_ids])
                for row in np.unique(words.text_numbers(keyword_positions)).tolist():
                    notices[row] = index.notices(
                        word_ids[offsets[row] : offsets[row + 1]], min_score
                    )
                yield [
                    batch["doc_id"],
                    words.counts,
                    list(map(sorted, mentions)),
                    notices,
                ]

        return map_texts(texts, scan_batches, _SCAN_SCHEMA)


def _idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute the inverse document frequency of each vocabulary word across all texts."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The last element holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            words, word_ids = vocabulary.read(batch["text"])
            doc_word_keys = words.text_numbers() * vocab_size + word_ids
            unique_keys, _ = arrays.unique_counts(
                doc_word_keys[word_ids != OOV_WORD_ID]
            )
            counts += np.append(
                np.bincount(unique_keys % vocab_size, minlength=vocab_size), len(batch)
            )
        yield [np.arange(vocab_size + 1), counts]

    partial_counts = map_texts(
        texts.select("text"), count_doc_freqs, "word int, n_texts long"
    )
    totals = dict(partial_counts.groupBy("word").sum("n_texts").collect())
    counts = np.array([totals.get(word_id, 0) for word_id in range(vocab_size + 1)])
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))
