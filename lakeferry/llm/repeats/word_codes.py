"""Encode words as fixed-width codes so that a window's byte length maps to a word count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lakeferry.llm import arrays
from lakeferry.llm.words import split_words

# Close to the average word length, so sorting the codes costs about as much as sorting the text.
CODE_BYTES = 6

Span = tuple[int, int]


def encode(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenation of its word hashes."""
    words = split_words(texts)
    codes = words.hashes().view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
    return arrays.to_binary_array(codes.tobytes(), words.offsets * CODE_BYTES)


def to_word_spans(code_spans: list[dict], min_words: int) -> Iterator[Span]:
    """Yield the word range each code span fully covers, skipping those shorter than `min_words`."""
    for span in code_spans:
        start = -(-span["start"] // CODE_BYTES)
        end = span["end"] // CODE_BYTES
        if end - start >= min_words:
            yield start, end


def to_byte_spans(texts: pa.Array, word_spans: list[list[Span]]) -> list[list[Span]]:
    """Convert each text's `word_spans` to byte offsets within that text."""
    words = split_words(texts)
    _, offsets = arrays.flatten_bytes(texts)
    starts = words.starts - np.repeat(offsets[:-1], words.counts)
    ends = starts + words.lengths
    return [
        [
            (int(starts[first_word + start]), int(ends[first_word + end - 1]))
            for start, end in spans
        ]
        for first_word, spans in zip(words.offsets.tolist(), word_spans)
    ]
