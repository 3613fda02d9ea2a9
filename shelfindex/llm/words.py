"""Tokenize a batch of texts and compute 64-bit hashes of its words and word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfindex.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    sizes_to_bounds,
    sliding_uint64,
    mix,
    concat_ranges,
    to_binary_array,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Word byte classes, applied after lowercasing A-Z. All non-ASCII characters count as word characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9a-z\x80-\xFF]")

_LOOK_AHEAD_BYTES = 4096
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """Tokenized texts. Word ``j`` is ``lowered[starts[j]:ends[j]]``; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    lowered: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, alphabet: bytes) -> Words:
        """Lowercase A-Z and tokenize each text into maximal runs of the bytes in ``alphabet``."""
        lowered = texts.data.tobytes().lower()
        in_word = np.frombuffer(lowered.translate(alphabet), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        hashes = hash_spans(np.frombuffer(lowered, np.uint8), starts, ends - starts)
        return cls(lowered, starts, ends, hashes, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def ngram_hashes(self, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width from 1 to ``max_width`` with the hashes of its n-grams, which may cross text boundaries."""
        hashes = self.hashes
        for width in range(1, max_width + 1):
            yield width, hashes
            hashes = extend(hashes[:-1], self.hashes[width:])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle start indices, hashes and per-text bounds. A text under ``width`` words is one shingle."""
        counts = self.counts
        n_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        start_indices = concat_ranges(self.bounds[:-1], n_shingles)
        widths = np.repeat(np.minimum(counts, width), n_shingles)
        hashes = np.empty(len(start_indices), np.uint64)
        for n_words, ngrams in self.ngram_hashes(width):
            mask = widths == n_words
            hashes[mask] = ngrams[start_indices[mask]]
        return start_indices, hashes, sizes_to_bounds(n_shingles)

    def spellings(self) -> pa.Array:
        """Return the lowercased words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack((self.starts, self.ends)), len(self.lowered)
        )
        return to_binary_array(np.frombuffer(self.lowered, np.uint8), offsets).take(
            2 * np.arange(len(self.starts))
        )


class WordChunk(NamedTuple):
    """The words of complete texts, or of one chunk of a long text starting at ``first_byte`` and ``first_word``.

    The first ``n_repeated`` words of a chunk overlap with the end of the previous chunk.
    """

    words: Words
    first_byte: int = 0
    first_word: int = 0
    n_repeated: int = 0


def iter_word_chunks(
    texts: TextBuffer, alphabet: bytes, overlap: int, chunk_bytes: int = SLICE_BYTES
) -> Iterator[WordChunk]:
    """Tokenize a batch. A single oversized text is split into chunks of about ``chunk_bytes`` to bound memory use.

    Chunks share ``overlap`` words, so every n-gram of ``overlap + 1`` words is in exactly one. Words are never split.
    """
    if len(texts.bounds) != 2 or len(texts.data) <= chunk_bytes:
        yield WordChunk(Words.of(texts, alphabet))
        return
    start = end = first_word = n_repeated = 0
    step = chunk_bytes
    while end < len(texts.data):
        end = _find_word_end(texts.data, end + step, alphabet)
        words = Words.of(
            TextBuffer(texts.data[start:end], np.array([0, end - start])), alphabet
        )
        n_consumed = len(words.starts) - overlap
        if n_consumed > 0:
            yield WordChunk(words, start, first_word, n_repeated)
            start = start + int(words.starts[n_consumed]) if overlap else end
            first_word = first_word + n_consumed
            n_repeated = overlap
            step = chunk_bytes
        elif end == len(texts.data) and not first_word:
            yield WordChunk(words)
        else:
            step *= 2


def _find_word_end(data: np.ndarray, position: int, alphabet: bytes) -> int:
    """Return the offset of the first non-word byte at or after ``position``, or ``len(data)`` if there is none."""
    for start in range(position, len(data), _LOOK_AHEAD_BYTES):
        if (
            offset := data[start : start + _LOOK_AHEAD_BYTES]
            .tobytes()
            .translate(alphabet)
            .find(0)
        ) >= 0:
            return start + offset
    return len(data)


def extend(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each prefix's polynomial hash with the hash of the next word."""
    return prefixes * _ODD_MULTIPLIER + words


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte blocks."""
    blocks = sliding_uint64(data)
    hashes = mix(
        blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_ids] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix(mix(extra_blocks) + offsets.astype(np.uint64)),
        sizes_to_bounds(n_extra_blocks)[:-1],
    )
    return mix(hashes)
