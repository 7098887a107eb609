"""Suffix-array deduplication using a depth-limited radix sort.

A full suffix array is several times larger than its corpus and orders suffixes far beyond the
minimum match length. This module sorts them only up to that length, most significant digit first.
The groups that remain tied are exactly the duplicate windows.

The first digit is a hash bucket shared by equal windows, and is sorted by Spark's shuffle. Only
positions are shuffled at first. Bytes are then fetched for buckets with more than one anchor
occurrence, and tasks sort on the actual bytes, so hash collisions cannot cause false matches.

Word-level passage detection uses the same sort over a 48-bit hash of each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakeferry.llm import arrays, frames
from lakeferry.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    map_groups,
    map_texts,
    store,
    materialize_with_cleanup,
)
from lakeferry.llm.repeats import word_codes
from lakeferry.llm.repeats.suffixes import bucket_runs, group_equal_prefixes

# A piece holds the bytes of a run of consecutive windows. Rows with null bytes are duplicate spans.
_PIECE_SCHEMA = (
    f"doc {DOCUMENT_KEY}, start int, end int, bucket long, n_parts int, bytes binary"
)
_PIECE_COLUMNS = ["doc", "start", "end", "bucket", "n_parts", "bytes"]

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a substring of length `min_bytes` that occurs more than once.

    Attributes:
        whole_characters: Keep characters that a span only partially covers, so the output
            remains valid UTF-8.
        task_pieces: Approximate maximum pieces per bucket in one task. Does not affect results.
        passage_words: Also report duplicate passages of at least this many words, which may be
            shorter than `min_bytes`. Requires a second sort and removes no additional text.
    """

    min_bytes: int = 400
    whole_characters: bool = False
    id_column: str = "doc_id"
    text_column: str = "text"
    task_pieces: int = 1_000
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.task_pieces < 2:
            raise ValueError("A window needs a byte, and a task two pieces.")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("A passage needs a word.")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes per row.

        Text is encoded as UTF-8, with null treated as empty. All occurrences are removed, including
        overlapping ones and those within a single document. Matches never cross documents.
        Duplicate rows count as copies, null IDs are passed through, and other columns are ignored.

        If `passage_words` is set, a `passages` column is appended with the input byte spans of the
        maximal word runs covered by duplicate passages, whether removed or not. Words are split on
        ASCII whitespace and compared after ASCII lowercasing.
        """
        texts = frames.select_key_and_text(docs, self.id_column, self.text_column)
        texts = texts.withColumn("text", col("text").cast("binary"))
        spans = materialize_with_cleanup(
            docs.sparkSession, "repeats", lambda: self._repeated_spans(texts)
        )
        annotated = texts.join(spans.hint("shuffle_hash"), "doc", "left")
        schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
        if self.passage_words:
            code_spans = materialize_with_cleanup(
                docs.sparkSession, "passages", lambda: self._code_spans(texts)
            )
            annotated = annotated.join(code_spans.hint("shuffle_hash"), "doc", "left")
            schema += f", passages {_SPANS_TYPE}"
        return map_texts(annotated, self._cut, schema)

    def _code_spans(self, texts: DataFrame) -> DataFrame:
        """Return each `doc` with duplicate passages and their `code_spans` in the encoded text."""

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield [batch["doc"], word_codes.encode(batch["text"])]

        encoded = map_texts(texts, encode_batches, f"doc {DOCUMENT_KEY}, text binary")
        word_deduplicator = replace(
            self, min_bytes=self.passage_words * word_codes.CODE_BYTES
        )
        return word_deduplicator._repeated_spans(encoded).withColumnRenamed(
            "spans", "code_spans"
        )

    def _repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return each `doc` with duplicate windows and the `spans` that cover them.

        Buckets too large for one task are salted and sorted in parts. Each part forwards one copy
        of every distinct window to the next round, where longer anchors yield more buckets.
        """
        slack = self.min_bytes * 3 // 4
        runs = materialize_with_cleanup(
            texts.sparkSession, "runs", lambda: self._shared_runs(texts, slack)
        )
        pieces = map_texts(
            texts.join(runs.hint("shuffle_hash"), "doc"), self._fetch, _PIECE_SCHEMA
        )
        span_dfs = []
        while True:
            slack //= 8
            salt = pmod(xxhash64("doc", "start", lit(len(span_dfs))), col("n_parts"))
            task_key = xxhash64("bucket", salt, when(isnull("bucket"), col("doc")))
            partitioned = pieces.withColumn("task", task_key).repartition("task")
            sort_fn = partial(self._sort, anchor_bytes=self.min_bytes - slack)
            result = store(
                map_groups(partitioned, "task", sort_fn, _PIECE_SCHEMA, min_rows=1_000),
                "sorted",
            )
            span_dfs.append(
                result.where(col("bucket").isNull()).select("doc", "start", "end")
            )
            pending = result.where(col("bucket").isNotNull()).drop("n_parts")
            if pending.isEmpty():
                break
            part_counts = pending.groupBy("bucket").agg(self._n_parts())
            skewed_buckets = store(
                part_counts.where(col("n_parts") > 1), "crowded-buckets"
            )
            pieces = pending.join(skewed_buckets, "bucket", "left").fillna(
                {"n_parts": 1}
            )
        spans = collect_list(struct("start", "end")).alias("spans")
        return reduce(DataFrame.union, span_dfs).distinct().groupBy("doc").agg(spans)

    def _shared_runs(self, texts: DataFrame, slack: int) -> DataFrame:
        """Return each `doc` with its `runs` in buckets that may contain duplicate windows."""

        def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                data, offsets = arrays.flatten_bytes(batch["text"])
                runs = bucket_runs(
                    data, offsets, self.min_bytes, self.min_bytes - slack
                )
                doc_keys = batch["doc"].take(runs.rows)
                yield [doc_keys, runs.starts, runs.counts, runs.buckets, runs.n_anchors]

        schema = (
            f"doc {DOCUMENT_KEY}, start int, n_windows int, bucket long, n_anchors int"
        )
        runs = store(map_texts(texts, find_runs, schema), "all-runs")
        buckets = runs.groupBy("bucket").agg(
            F.sum("n_anchors").alias("places"), self._n_parts()
        )
        shared_buckets = store(
            buckets.where(col("places") > 1).drop("places"), "shared-buckets"
        )
        run = struct("start", "n_windows", "bucket", "n_parts")
        candidate_runs = runs.join(shared_buckets.hint("shuffle_hash"), "bucket")
        return candidate_runs.groupBy("doc").agg(collect_set(run).alias("runs"))

    def _n_parts(self) -> Column:
        return ceil(count(lit(1)) / self.task_pieces).cast("int").alias("n_parts")

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extract the pieces and deduplicate them within each batch before the shuffle."""
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["text"])
            runs = batch["runs"].flatten()
            rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["runs"]))
            starts = runs.field("start").to_numpy()
            lengths = runs.field("n_windows").to_numpy() + self.min_bytes - 1
            columns = {
                "doc": batch["doc"].take(rows),
                "start": starts,
                "end": starts + lengths,
            }
            columns |= {name: runs.field(name) for name in ("bucket", "n_parts")}
            columns["bytes"] = _substrings(data, offsets[rows] + starts, lengths)
            duplicate_spans, distinct_pieces = _deduplicate_pieces(
                pa.record_batch(columns)
            )
            yield from (duplicate_spans, distinct_pieces.columns)

    def _sort(self, pieces: pa.RecordBatch, anchor_bytes: int) -> Iterator[Columns]:
        """Yield duplicate spans per bucket or part, plus next-round pieces for split buckets."""
        is_span = pc.is_null(pieces["bucket"])
        yield pieces.filter(is_span).select(_PIECE_COLUMNS).columns
        duplicate_spans, pieces = _deduplicate_pieces(pieces.filter(pc.invert(is_span)))
        yield duplicate_spans

        data, offsets = arrays.flatten_bytes(pieces["bytes"])
        shifts = pieces["start"].to_numpy() - offsets[:-1]
        n_windows = np.diff(offsets) - self.min_bytes + 1
        suffixes = arrays.ranges(offsets[:-1], n_windows)
        task_keys = np.repeat(pieces["task"].to_numpy(), n_windows)
        duplicates, is_group_start = group_equal_prefixes(
            data, suffixes, task_keys, self.min_bytes
        )

        sorted_starts = np.sort(duplicates)
        rows = np.repeat(
            np.arange(len(pieces)), np.diff(np.searchsorted(sorted_starts, offsets))
        )
        run_starts = arrays.run_starts(
            rows, sorted_starts - np.arange(len(sorted_starts))
        )
        starts = sorted_starts[run_starts] + shifts[rows[run_starts]]
        ends = (
            starts
            + arrays.run_lengths(run_starts, len(sorted_starts))
            + self.min_bytes
            - 1
        )
        yield _span_rows(pieces["doc"].take(rows[run_starts]), starts, ends)

        is_split = pieces["n_parts"].to_numpy() > 1
        if is_split.any():
            is_pending = np.zeros(len(data), bool)
            is_pending[suffixes] = np.repeat(is_split, n_windows)
            is_pending[duplicates[~is_group_start]] = False
            runs = bucket_runs(data, offsets, self.min_bytes, anchor_bytes)
            positions = offsets[runs.rows] + runs.starts
            cum_pending = arrays.lengths_to_offsets(is_pending)
            pending_runs = np.flatnonzero(
                cum_pending[positions + runs.counts] > cum_pending[positions]
            )
            rows = runs.rows[pending_runs]
            positions = positions[pending_runs]
            starts = positions + shifts[rows]
            lengths = runs.counts[pending_runs] + self.min_bytes - 1
            yield [
                *(pieces["doc"].take(rows), starts, starts + lengths),
                *(runs.buckets[pending_runs], pa.nulls(len(pending_runs))),
                _substrings(data, positions, lengths),
            ]

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            sizes, removed = list(map(len, texts)), [[] for _ in texts]
            for row, spans in enumerate(batch["spans"].to_pylist()):
                if spans:
                    removed[row] = self._maximal(texts[row], spans)
                    bounds = [
                        0,
                        *(bound for span in removed[row] for bound in span),
                        sizes[row],
                    ]
                    gaps = zip(bounds[::2], bounds[1::2])
                    texts[row] = b"".join(texts[row][start:end] for start, end in gaps)
            passages = [self._passages(batch)] if self.passage_words else []
            yield [batch["doc"].field("doc_id"), sizes, removed, texts, *passages]

    def _passages(self, batch: pa.RecordBatch) -> list[list[tuple[int, int]]]:
        code_spans = batch["code_spans"].to_pylist()
        word_spans = [
            _merge_spans(word_codes.to_word_spans(spans or [], self.passage_words))
            for spans in code_spans
        ]
        return word_codes.to_byte_spans(batch["text"], word_spans)

    def _maximal(self, text: bytes, spans: list[dict]) -> list[tuple[int, int]]:
        merged = _merge_spans((span["start"], span["end"]) for span in spans)
        if not self.whole_characters:
            return merged
        aligned = (
            (_find_char_boundary(text, start, 1), _find_char_boundary(text, end, -1))
            for start, end in merged
        )
        return [(start, end) for start, end in aligned if start < end]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _deduplicate_pieces(pieces: pa.RecordBatch) -> tuple[Columns, pa.RecordBatch]:
    """Return the spans of all exact duplicate pieces and one copy of each distinct piece."""
    codes = pc.dictionary_encode(pieces["bytes"]).indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicates = pieces.filter(counts[codes] > 1)
    return _span_rows(
        duplicates["doc"], duplicates["start"], duplicates["end"]
    ), pieces.take(first_indices)


def _substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start : start + n] for start, n in zip(starts.tolist(), lengths.tolist())
    ]


def _span_rows(
    doc_keys: pa.Array, starts: pa.Array | np.ndarray, ends: pa.Array | np.ndarray
) -> Columns:
    return [doc_keys, starts, ends, *[pa.nulls(len(doc_keys))] * 3]


def _find_char_boundary(text: bytes, position: int, step: int) -> int:
    """Return the nearest UTF-8 character boundary in the direction of `step`."""
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position
