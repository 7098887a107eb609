"""Fast batch tokenization that encodes each distinct word once per Python worker."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeferry.llm import arrays

_MAX_CACHE_BYTES = 40 << 20
_BYTES_PER_CALL = 1 << 14

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a JSON tokenizer definition, cached per process."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """A caching tokenizer wrapper that produces identical ids, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._starts_word = _word_start_mask(tokenizer)
        self._parts_between = _split_boundary_mask(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and each text's offset."""
        data, text_offsets = arrays.flatten_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        words = pc.dictionary_encode(arrays.to_binary_array(data, boundaries))
        ids, offsets = _gathered(
            *self._encode_words(words.dictionary), words.indices.to_numpy()
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words segment by segment, returning ids and offsets like `encode`.

        Most new words differ from cached ones only in punctuation or digits.
        """
        data, word_offsets = arrays.flatten_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(arrays.to_binary_array(data, boundaries))
        cache_idx = self._entries(segments.dictionary)[segments.indices.to_numpy()]
        ids, offsets = _gathered(
            self._ids, arrays.lengths_to_offsets(self._counts), cache_idx
        )
        return ids, offsets[np.searchsorted(boundaries, word_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets where the text can be split without changing its tokenization.

        Byte-level pre-tokenization attaches a leading space to the following word. Any other
        whitespace in that position becomes a separate token.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[self._starts_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        is_boundary[spaces] = is_boundary[spaces[data[spaces] != ord(" ")] + 1] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        ids, counts = [self._ids], [self._counts]
        strings = misses.cast(pa.large_string())
        sizes = pc.binary_length(misses).to_numpy()
        for start, end in arrays.slices_by_weight(sizes, _BYTES_PER_CALL):
            encoding = self._tokenizer.encode(
                strings[start:end].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, "<u4"))
            word_ids = np.array(encoding.word_ids, np.int64)
            counts.append(np.bincount(word_ids, minlength=end - start).astype(np.int32))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids, self._counts = np.concatenate(ids), np.concatenate(counts)
        return cache_idx

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._counts = np.empty(0, "<u4"), np.empty(0, np.int32)


def _gathered(
    ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of the selected rows and their new offsets."""
    counts = np.diff(offsets).take(rows)
    return ids.take(
        arrays.ranges(offsets.take(rows), counts)
    ), arrays.lengths_to_offsets(counts)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            t.content.split() == [t.content] and not (t.lstrip or t.rstrip)
            for t in added
        )
    )


def _word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a word when they follow whitespace.

    The mask is all false if text cannot be split safely for this tokenizer.
    """
    starts_word = np.zeros(256, bool)
    added = tokenizer.get_added_tokens_decoder().values()
    if _is_plain_byte_level(tokenizer):
        starts_word[ord("!") :] = True
        starts_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added),
            ]
        ] = False
    return starts_word


def _split_boundary_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the adjacent byte pairs within a word that the tokenizer always splits.

    It splits between letters, digits and punctuation, except in contractions and added tokens.
    """
    is_boundary = np.zeros((256, 256), bool)
    added = tokenizer.get_added_tokens_decoder().values()
    if _is_plain_byte_level(tokenizer) and not any(
        token.single_word for token in added
    ):
        for charsets in permutations(
            (string.ascii_letters, string.digits, string.punctuation), 2
        ):
            is_boundary[np.ix_(*(list(charset.encode()) for charset in charsets))] = (
                True
            )
        is_boundary[ord("'")] = False
        for token in added:
            for pair in pairwise(token.content.encode()):
                is_boundary[pair] = False
    return is_boundary
