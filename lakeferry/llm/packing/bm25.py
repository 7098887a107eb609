"""Corpus-wide BM25 statistics and a per-shard inverted index.

All shards weight terms using the same global statistics. Shard-local statistics would be biased,
because the terms that distinguish a shard's related documents are common within that shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lakeferry.llm import arrays, frames
from lakeferry.llm.frames import Columns
from lakeferry.llm.words import NOT_ALPHANUMERIC, split_words

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Terms in more than this fraction of a shard's documents are faster to sum as dense weight rows.
_DENSE_SHARE = 1 / 8

# A task that aggregates one band holds roughly this many blocks' worth of terms.
_BLOCKS_PER_BAND = 3

_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class CorpusSize:
    """Total document and word counts for the corpus."""

    n_texts: int
    n_words: int


class Postings:
    """Posting lists: the `docs` that contain each term, with the term `frequencies`.

    `terms` holds 64-bit hashes, sorted in ascending unsigned order.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, NOT_ALPHANUMERIC)
        encoded = pc.dictionary_encode(pa.array(words.hashes()))
        hashes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        self.terms = hashes.view(np.int64)
        # Pack the document index into each key's low bits so one sort builds all posting lists.
        keys = ranks[encoded.indices.to_numpy()] << 32 | words.text_numbers()
        keys, self.frequencies = arrays.unique_counts(keys)
        self.term_numbers = keys >> 32
        self.docs = keys & _LOW_32_MASK
        self.doc_words = words.counts
        self.list_starts = arrays.run_starts(self.term_numbers)
        self.list_lengths = arrays.run_lengths(self.list_starts, len(keys))

    def terms_by_doc(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's term indices in ascending order, and the document offsets."""
        offsets = arrays.lengths_to_offsets(
            np.bincount(self.docs, minlength=len(self.doc_words))
        )
        return np.sort(self.docs << 32 | self.term_numbers) & _LOW_32_MASK, offsets

    def weights(self, doc_freqs: np.ndarray, corpus: CorpusSize) -> np.ndarray:
        """Return the BM25 weight of each posting, given each term's document frequency."""
        idf = np.log1p((corpus.n_texts - doc_freqs + 0.5) / (doc_freqs + 0.5))
        len_norm = _K1 * (
            1 - _B + _B * self.doc_words * (corpus.n_texts / max(corpus.n_words, 1))
        )
        saturation = self.frequencies / (self.frequencies + len_norm[self.docs])
        return np.repeat(idf * (_K1 + 1), self.list_lengths) * saturation

    def key_terms(self, doc_freqs: np.ndarray, corpus: CorpusSize) -> np.ndarray:
        """Return each document's top-weighted term shared with another document, or 0 if none."""
        is_shared = np.repeat(doc_freqs > 1, self.list_lengths)
        weights = self.weights(doc_freqs, corpus) * is_shared
        doc_max = np.zeros(len(self.doc_words))
        np.maximum.at(doc_max, self.docs, weights)
        top_postings = np.flatnonzero(is_shared & (weights == doc_max[self.docs]))
        term_indices = np.full(len(self.doc_words), -1)
        np.maximum.at(
            term_indices, self.docs[top_postings], self.term_numbers[top_postings]
        )
        return np.append(self.terms, 0)[term_indices]


def measure_corpus(texts: DataFrame, n_blocks: int) -> tuple[CorpusSize, DataFrame]:
    """Return the corpus size and a DataFrame of per-document term statistics.

    The columns are `doc_id`, `text`, `group`, `key_term` and `holders`. `holders` contains the
    corpus-wide document frequency of each of the document's terms, in ascending term order, encoded
    with `arrays.encode_varints`. Documents are hash-partitioned into blocks so that a term is
    shuffled once per block rather than once per document. Each block must fit in a task's memory.
    """
    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    blocks = texts.select("doc_id", "text", "group", block.alias("block"))
    counts = frames.materialize_with_cleanup(
        texts.sparkSession, "holders", lambda: _counts(blocks, n_blocks)
    )
    totals = counts.agg(F.sum("n_texts"), F.sum("n_words")).first()
    corpus = CorpusSize(*(total or 0 for total in totals))

    def attach_term_stats(batch: pa.RecordBatch) -> Iterator[Columns]:
        bands = batch.select(["band", "holders"]).drop_null().sort_by("band")
        batch = batch.filter(batch["text"].is_valid())
        doc_freqs = arrays.decode_varints(bands["holders"])
        postings = Postings(batch["text"])
        terms, offsets = postings.terms_by_doc()
        encoded_freqs = arrays.encode_varints(doc_freqs[terms], offsets)
        key_terms = postings.key_terms(doc_freqs, corpus)
        yield [batch["doc_id"], batch["text"], batch["group"], key_terms, encoded_freqs]

    combined = blocks.unionByName(
        counts.select("block", "band", "holders"), allowMissingColumns=True
    )
    schema = "doc_id long, text string, group long, key_term long, holders binary"
    partitioned = frames.repartition_round_robin(combined, "block", n_blocks)
    return corpus, frames.map_groups(partitioned, "block", attach_term_stats, schema)


def _counts(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Compute corpus-wide document frequencies (`holders`) per `block` and `band`.

    Separate rows hold each block's `n_texts` and `n_words`. A band is a range of term hashes. Even
    the most frequent term appears in its band only once per block, so bands are roughly equal in
    size and do not grow with the corpus.
    """
    n_bands = -(-n_blocks // _BLOCKS_PER_BAND)

    def count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        postings = Postings(batch["text"])
        block = batch["block"][0].as_py()
        yield [[block], [len(batch)], [postings.doc_words.sum()], *[pa.nulls(1)] * 3]
        bands = (postings.terms >> 32 & _LOW_32_MASK) * n_bands >> 32
        starts = arrays.run_starts(bands)
        offsets = np.append(starts, len(bands))
        yield [
            *(np.full(len(starts), block), *[pa.nulls(len(starts))] * 2, bands[starts]),
            arrays.to_binary_array(
                postings.terms.tobytes(), postings.terms.itemsize * offsets
            ),
            arrays.encode_varints(postings.list_lengths, offsets),
        ]

    def sum_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = arrays.flatten_bytes(batch["terms"])
        terms = data.view(np.int64)
        codes = pc.dictionary_encode(pa.array(terms)).indices.to_numpy()
        doc_freqs = np.bincount(codes, arrays.decode_varints(batch["n"])).astype(
            np.int64
        )
        encoded_freqs = arrays.encode_varints(
            doc_freqs[codes], offsets // terms.itemsize
        )
        yield [batch["block"], batch["band"], encoded_freqs]

    schema = "block int, n_texts long, n_words long, band int, terms binary, n binary"
    partitioned = frames.repartition_round_robin(
        blocks.select("block", "text"), "block", n_blocks
    )
    counts = frames.store(
        frames.map_groups(partitioned, "block", count_terms, schema), "vocabularies"
    )
    band_counts = counts.where("band IS NOT NULL").select("block", "band", "terms", "n")
    partitioned = frames.repartition_round_robin(band_counts, "band", n_bands)
    totals = frames.map_groups(
        partitioned, "band", sum_counts, "block int, band int, holders binary"
    )
    block_sizes = counts.where("band IS NULL").select("block", "n_texts", "n_words")
    return totals.unionByName(block_sizes, allowMissingColumns=True)


class Bm25Index:
    """An inverted index that uses all of a document's terms as the query.

    `encoded_freqs` is the `holders` column returned by `measure_corpus`.
    """

    def __init__(
        self, texts: pa.Array, encoded_freqs: pa.Array, corpus: CorpusSize
    ) -> None:
        postings = Postings(texts)
        self._terms_by_doc, self._doc_offsets = postings.terms_by_doc()
        doc_freqs = np.zeros(len(postings.terms), np.int64)
        doc_freqs[self._terms_by_doc] = arrays.decode_varints(encoded_freqs)
        weights = postings.weights(doc_freqs, corpus)
        self._is_dense = postings.list_lengths > _DENSE_SHARE * len(texts)
        self._dense_rows = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._is_dense.sum(), len(texts)))
        dense_mask = self._is_dense[postings.term_numbers]
        rows = self._dense_rows[postings.term_numbers[dense_mask]]
        self._dense[rows, postings.docs[dense_mask]] = weights[dense_mask]
        self._docs = postings.docs[~dense_mask]
        self._weights = weights[~dense_mask]
        self._list_offsets = arrays.lengths_to_offsets(
            postings.list_lengths * ~self._is_dense
        )

    def scores(self, doc: int) -> np.ndarray:
        """Score every candidate using `doc` as the query. All documents start as candidates."""
        query = self._terms_by_doc[self._doc_offsets[doc] : self._doc_offsets[doc + 1]]
        is_dense = self._is_dense[query]
        dense_terms = query[is_dense]
        sparse_terms = query[~is_dense]
        starts = self._list_offsets[sparse_terms]
        hits = arrays.ranges(starts, self._list_offsets[sparse_terms + 1] - starts)
        scores = np.bincount(
            self._docs.take(hits), self._weights.take(hits), self._dense.shape[1]
        )
        return scores + self._dense[self._dense_rows[dense_terms]].sum(axis=0)

    def keep_candidates(self, mask: np.ndarray) -> None:
        """Keep only the candidates selected by `mask`. Any document can still be the query."""
        posting_mask = mask.take(self._docs)
        hits = np.flatnonzero(posting_mask)
        self._docs, self._weights = (np.cumsum(mask) - 1)[
            self._docs[hits]
        ], self._weights[hits]
        self._list_offsets = arrays.lengths_to_offsets(posting_mask)[self._list_offsets]
        self._dense = self._dense.compress(mask, axis=1)
