"""Information-theoretic text sanitisation.

Masking an address is not enough if a rare name in the same text can re-identify the person. An
entity c has information content IC(c) = -log p(c). The amount disclosed by a term t is their
pointwise mutual information, PMI(c; t) = log p(c, t) / (p(c) p(t)). Probabilities are estimated
from document frequencies in the corpus. A term above the disclosure threshold is replaced by its
most specific safe generalisation, or redacted if there is none.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    log,
    sort_array,
    struct,
)

from lakeferry.llm import arrays, frames
from lakeferry.llm.frames import DOCUMENT_KEY, Columns, map_texts, store
from lakeferry.llm.privacy.entities import PII_PATTERNS, EntityPattern
from lakeferry.llm.spans import replace_spans
from lakeferry.llm.words import NOT_ALPHANUMERIC, split_words

# The span kind for revealing terms, and the placeholder for redacted ones.
TERM, REMOVED = "term", "[REMOVED]"

# Matches the same tokens as `split_words` with non-alphanumeric bytes as delimiters.
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Years, postal codes and similar numbers, which are generalised by masking trailing digits.
_SHORT_NUMBER = r"[0-9]{3,6}"

_SPAN_TYPE = (
    "struct<start: int, detector: int, end: int, kind: string, replacement: string>"
)
_SCAN_SCHEMA = f"doc {DOCUMENT_KEY}, entities array<{_SPAN_TYPE}>, identities array<string>, text string"
_TERM_LIST_SCHEMA = (
    "digest long, copies long, circles array<struct<circle: long, n_entity: long>>, "
    "terms array<string>"
)


@dataclass(frozen=True)
class Sanitiser:
    """Detects protected entities and any terms in the same document that disclose them.

    Documents without protected entities are unchanged, and null text is treated as empty. Every
    row is scanned in full and counted, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces empty output.

    Attributes:
        max_disclosure: A term is flagged if it discloses more than this fraction of an entity's
            information content.
        min_texts: Minimum number of distinct texts in which a term and an entity must co-occur.
            A single co-occurrence may be chance, and duplicate texts add no evidence.
        broader: Maps lowercase terms to their direct generalisations, e.g. {"lyon": "france"}.
    """

    patterns: Sequence[EntityPattern] = PII_PATTERNS
    max_disclosure: float = 0.8
    min_texts: int = 2
    broader: Mapping[str, str] = field(default_factory=dict)
    id_column: str = "doc_id"
    text_column: str = "text"

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `spans`, with spans sorted by start, then pattern order."""
        return self._found(docs).select("doc.doc_id", "spans")

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Mask entities and generalise or redact revealing terms, keeping all rows and columns."""
        return replace_spans(docs, self._found(docs), self.id_column, self.text_column)

    def _found(self, docs: DataFrame) -> DataFrame:
        texts = frames.select_key_and_text(docs, self.id_column, self.text_column)
        scanned = store(map_texts(texts, self._scan, _SCAN_SCHEMA), "entities")
        scanned = scanned.withColumn("digest", col("doc.digest"))
        candidates = store(self._exposed(scanned), "exposed-texts")
        term_lists = map_texts(
            candidates.drop("entities"), self._list_terms, _TERM_LIST_SCHEMA
        )
        occurrences = term_lists.select(
            "digest", "copies", "circles", explode("terms").alias("term")
        )
        occurrences = occurrences.select("digest", "copies", "term", inline("circles"))
        revealing = store(
            self._revealing(occurrences, texts, scanned.count()), "revealing-terms"
        )
        per_text = occurrences.join(revealing, ["circle", "term"], "left_semi").groupBy(
            "digest"
        )
        flagged = candidates.join(
            per_text.agg(collect_set("term").alias("revealing")), "digest"
        )
        term_spans = map_texts(
            flagged, self._mark, f"digest long, terms array<{_SPAN_TYPE}>"
        )
        spans = sort_array(concat("entities", coalesce("terms", array()))).alias(
            "spans"
        )
        return scanned.join(store(term_spans, "term-spans"), "digest", "left").select(
            "doc", spans
        )

    def _exposed(self, scanned: DataFrame) -> DataFrame:
        """Return distinct texts containing a recurring entity, with their `copies` and `circles`.

        `circle` is a fingerprint of the set of texts containing an entity. Entities with the same
        fingerprint are disclosed by the same terms, so a repeated list of addresses costs no more
        to process than a single address.
        """
        text_entities = scanned.select("digest", explode("identities").alias("entity"))
        text_entities = text_entities.groupBy("digest", "entity").agg(
            count(lit(1)).alias("copies")
        )
        text_entities = store(text_entities, "held-entities")
        entity_stats = text_entities.groupBy("entity").agg(
            bit_xor("digest").alias("circle"),
            F.sum("copies").alias("n_entity"),
            count(lit(1)).alias("n_texts"),
        )
        # Materialize both join sides so Spark can split partitions skewed by a very common entity.
        recurring = store(
            entity_stats.where(col("n_texts") >= self.min_texts), "recurring-entities"
        )
        entity_groups = collect_set(struct("circle", "n_entity")).alias("circles")
        per_text = (
            text_entities.join(recurring, "entity")
            .groupBy("digest", "copies")
            .agg(entity_groups)
        )
        matched_texts = scanned.where(col("text").isNotNull()).select(
            "digest", "entities", "text"
        )
        return matched_texts.dropDuplicates(["digest"]).join(per_text, "digest")

    def _revealing(
        self, occurrences: DataFrame, texts: DataFrame, n_docs: int
    ) -> DataFrame:
        """Return the (`circle`, `term`) pairs that exceed the disclosure threshold."""
        # Map-side aggregation and grouping by term keep frequent entities from causing skew.
        pairs = occurrences.groupBy("circle", "n_entity", "term").agg(
            F.sum("copies").alias("n_both"), count(lit(1)).alias("n_texts")
        )
        pairs = store(pairs.where(col("n_texts") >= self.min_texts), "co-occurrences")
        partial_counts = map_texts(
            texts.select("text"), self._count, "term string, n long", 8 << 20
        )
        totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))
        # Materialize the counts so Spark can split partitions skewed by a very common term.
        candidate_terms = pairs.select("term").distinct().hint("shuffle_hash")
        term_counts = store(totals.join(candidate_terms, "term"), "term-counts")
        information_content = log(n_docs / col("n_entity"))
        pmi = information_content + log(col("n_both") / col("n_term"))
        is_revealing = pmi > self.max_disclosure * information_content
        return (
            pairs.join(term_counts, "term").where(is_revealing).select("circle", "term")
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Detect entities in each row, keeping the text only for rows with a match."""
        for batch in batches:
            texts = batch["text"]
            hint_mask = np.array(
                [pc.match_substring_regex(texts, p.hint) for p in self.patterns]
            )
            entities = [[]] * len(batch)
            entity_keys = [[]] * len(batch)
            matched_texts = [None] * len(batch)
            for row in np.flatnonzero(hint_mask.any(axis=0)).tolist():
                text = texts[row].as_py()
                pattern_ids = np.flatnonzero(hint_mask[:, row]).tolist()
                entities[row], entity_keys[row] = self._scan_text(text, pattern_ids)
                matched_texts[row] = text if entities[row] else None
            yield [batch["doc"], entities, entity_keys, matched_texts]

    def _scan_text(
        self, text: str, pattern_ids: list[int]
    ) -> tuple[list[tuple], list[str]]:
        spans, entity_keys = [], set()
        for pattern_id in pattern_ids:
            pattern = self.patterns[pattern_id]
            for start, end, entity_key in pattern.find(text):
                spans.append(
                    (start, pattern_id, end, pattern.kind, f"[{pattern.kind.upper()}]")
                )
                entity_keys.add(entity_key)
        return spans, sorted(entity_keys)

    def _list_terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extract each full text's distinct terms and generalisations, consistent with `_count`."""
        for batch in batches:
            word_sets = [
                set(_TERM.findall(_ascii_lower(text)))
                for text in batch["text"].to_pylist()
            ]
            forms = {word: self._forms(word) for word in set().union(*word_sets)}
            terms = [
                sorted({form for word in words for form in forms[word]})
                for words in word_sets
            ]
            yield [batch["digest"], batch["copies"], batch["circles"], terms]

    def _mark(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(
                *(batch[name].to_pylist() for name in ("text", "entities", "revealing"))
            )
            spans = [
                self._term_spans(text, entities, set(terms))
                for text, entities, terms in rows
            ]
            yield [batch["digest"], spans]

    def _term_spans(
        self, text: str, entities: list[dict], revealing: set[str]
    ) -> list[tuple]:
        """Return spans for revealing words outside entities, each with its first safe replacement."""
        words = [
            word for word in _TERM.finditer(_ascii_lower(text)) if word[0] in revealing
        ]
        starts = [word.start() for word in words]
        ends = [word.end() for word in words]
        masked_indices, spans = set(), []
        for entity in entities:
            first = bisect_right(ends, entity["start"])
            stop = bisect_left(starts, entity["end"])
            masked_indices.update(range(first, stop))
        for i, word in enumerate(words):
            if i not in masked_indices:
                safe_forms = (
                    form for form in self._forms(word[0]) if form not in revealing
                )
                spans.append(
                    (
                        starts[i],
                        len(self.patterns),
                        ends[i],
                        TERM,
                        next(safe_forms, REMOVED),
                    )
                )
        return spans

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield per-batch document frequencies. Terms also count toward their generalisations."""
        taxonomy_terms = pa.array(
            sorted({*self.broader, *self.broader.values()}), pa.large_binary()
        )
        for batch in batches:
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            encoded = pc.dictionary_encode(words.spellings())
            vocab = encoded.dictionary
            vocab_size = max(1, len(encoded.dictionary))
            pairs, _ = arrays.unique_counts(
                words.text_numbers() * vocab_size + encoded.indices.to_numpy()
            )
            doc_indices, term_ids = np.divmod(pairs, vocab_size)
            is_number = pc.match_substring_regex(vocab, f"^{_SHORT_NUMBER}$")
            needs_rollup = np.array(
                pc.or_(is_number, pc.is_in(vocab, taxonomy_terms)), bool
            )
            counts = np.bincount(term_ids, minlength=len(vocab))
            yield [vocab.filter(~needs_rollup), counts[~needs_rollup]]
            rollup_rows = np.flatnonzero(needs_rollup[term_ids])
            doc_terms = zip(
                doc_indices[rollup_rows].tolist(),
                vocab.take(term_ids[rollup_rows]).to_pylist(),
            )
            doc_forms = {
                (doc, form)
                for doc, term in doc_terms
                for form in self._forms(term.decode())
            }
            totals = Counter(form for _, form in doc_forms)
            yield [list(totals), list(totals.values())]

    def _forms(self, term: str) -> list[str]:
        """Return the term followed by its generalisations, from most to least specific."""
        if re.fullmatch(_SHORT_NUMBER, term):
            return [
                term[:n_digits].ljust(len(term), "*")
                for n_digits in range(len(term), 0, -1)
            ]
        forms = [term]
        while (parent := self.broader.get(forms[-1])) and parent not in forms:
            forms.append(parent)
        return forms


def _ascii_lower(text: str) -> str:
    """Lowercase only ASCII letters, so character offsets are preserved."""
    return text.encode().lower().decode()
