"""Convert documents to sets of hashed word shingles and order the shingles rarest first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from lakeferry.llm import arrays
from lakeferry.llm.frames import Columns, map_texts, store
from lakeferry.llm.words import split_words

# Caps the size of `ShingleOrder`, which is broadcast at 9 bytes per shingle.
MAX_COMMON_SHINGLES = 1_000_000

# A task reports a shingle as common if it occurs in at least `_MIN_COMMON_DOC_FREQ` texts
# within a buffer of about `_POOL_SHINGLES` shingles.
_MIN_COMMON_DOC_FREQ = 3
_POOL_SHINGLES = 4_000_000

_LONGEST = 127


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted integer ids.

    A text with fewer words yields one shingle containing all of them. Each id stores the inverted
    shingle length above a 56-bit hash, so shingles of long words, which tend to be rare, sort
    first.
    """
    words = split_words(texts)
    # Pad each text with empty words so that short texts still form a complete shingle.
    offsets = words.offsets + (width - 1) * np.arange(len(words.offsets))
    positions = arrays.ranges(offsets[:-1], words.counts)
    hashes = np.zeros(offsets[-1] + width, np.uint64)
    lengths = np.zeros(len(hashes), np.int64)
    hashes[positions], lengths[positions] = words.hashes(), words.lengths
    shingles = np.zeros(offsets[-1], np.uint64)
    length_keys = np.full(offsets[-1], _LONGEST)
    for i in range(width):
        shingles *= arrays.GOLDEN_RATIO_64
        shingles += hashes[i : i + len(shingles)]
        length_keys -= lengths[i : i + len(shingles)]
    shingle_ids = np.maximum(length_keys, 0) << 56 | (
        arrays.mix64(shingles) >> np.uint64(8)
    ).view(np.int64)
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    spans = zip(offsets.tolist(), counts.tolist())
    return [
        _sorted_unique(shingle_ids[start : start + count]) for start, count in spans
    ]


@dataclass(frozen=True)
class ShingleOrder:
    """A global shingle order. Any order finds the same pairs, but this one yields few candidates.

    Attributes:
        common: The most frequent shingles in the corpus, sorted. They rank after all others.
        levels: The floored log2 frequency of each shingle in `common`.
    """

    common: np.ndarray
    levels: np.ndarray

    def rarest(self, shingles: np.ndarray, count: int) -> np.ndarray:
        if not self._levels_of(shingles[:count]).any():
            return shingles[:count]
        return shingles[np.argsort(self._levels_of(shingles), kind="stable")[:count]]

    def _levels_of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.zeros(len(shingles), np.int8)
        indices = np.minimum(
            np.searchsorted(self.common, shingles), len(self.common) - 1
        )
        return self.levels[indices] * (self.common[indices] == shingles)


def compute_shingle_order(texts: DataFrame, width: int) -> ShingleOrder:
    """Build a `ShingleOrder` from the most frequent shingles in the `text` column."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(np.concatenate(shingle_sets(pc.unique(batch["text"]), width)))
            n_buffered += len(buffer[-1])
            if n_buffered >= _POOL_SHINGLES:
                yield _find_common_shingles(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _find_common_shingles(buffer)

    partial_counts = map_texts(
        texts.select("text"), count_shingles, "shingle long, n_texts long"
    )
    level = floor(log2(F.sum("n_texts"))).cast("byte").alias("level")
    levels = store(partial_counts.groupBy("shingle").agg(level), "common-shingles")
    remaining_capacity = MAX_COMMON_SHINGLES
    cutoff_level = 0
    for level, count in sorted(levels.groupBy("level").count().collect(), reverse=True):
        remaining_capacity -= count
        if remaining_capacity < 0:
            cutoff_level = level
            break
    common = levels.where(col("level") > cutoff_level).toArrow().sort_by("shingle")
    return ShingleOrder(common["shingle"].to_numpy(), common["level"].to_numpy())


def _find_common_shingles(shingle_arrays: list[np.ndarray]) -> Columns:
    shingles, counts = arrays.unique_counts(np.concatenate(shingle_arrays))
    is_common = counts >= _MIN_COMMON_DOC_FREQ
    return [shingles[is_common], counts[is_common]]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
