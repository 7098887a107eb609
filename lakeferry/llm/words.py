"""Tokenize a batch of texts into lowercase words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from lakeferry.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Attributes:
        data: Concatenated text bytes, ASCII-lowercased, with each separator replaced by a space.
        starts, lengths: Byte offset and length of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self, word_indices: np.ndarray | None = None) -> np.ndarray:
        """Return the text index for each of `word_indices`, or for every word by default."""
        if word_indices is None:
            return np.repeat(np.arange(len(self.offsets) - 1), self.counts)
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spellings(self) -> pa.Array:
        word_bytes = self.data.tobytes().translate(None, b" ")
        return arrays.to_binary_array(
            word_bytes, arrays.lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        uint64_windows = arrays.sliding_uint64(self.data)
        sums = (
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        sums = arrays.mix64(sums) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            n_tail_blocks = (self.lengths[long_words] - 1) // 8
            block_offsets = 8 * arrays.ranges(1, n_tail_blocks)
            sizes = np.minimum(
                np.repeat(self.lengths[long_words], n_tail_blocks) - block_offsets, 8
            )
            blocks = (
                uint64_windows[
                    np.repeat(self.starts[long_words], n_tail_blocks) + block_offsets
                ]
                & _LOW_BYTE_MASKS[sizes]
            )
            blocks = arrays.mix64(
                arrays.mix64(blocks)
                + block_offsets.view(np.uint64) * arrays.GOLDEN_RATIO_64
            )
            sums[long_words] += np.add.reduceat(
                blocks, arrays.lengths_to_offsets(n_tail_blocks)[:-1]
            )
        return arrays.mix64(sums)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on runs of ASCII `separators`, which must include the space."""
    raw, offsets = arrays.flatten_bytes(texts)
    data = np.frombuffer(
        raw.tobytes().translate(_build_translation_table(separators)), np.uint8
    )
    is_word_byte = np.concatenate([[False], data != _SPACE, [False]])
    # In both masks, index i refers to the boundary just before byte i.
    word_after = is_word_byte[1:]
    word_before = is_word_byte[:-1]
    is_boundary = word_after != word_before
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    return Words(data, starts, ends - starts, np.searchsorted(starts, offsets))


@cache
def _build_translation_table(separators: bytes) -> bytes:
    return bytes(_SPACE if code in separators else code for code in range(256)).lower()
