"""Batch tokenization using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfindex.errors import MissingInput
from shelfindex.llm.arrays import (
    TextBuffer,
    sizes_to_bounds,
    from_binary_array,
    release_memory,
    split_batches_by_text_size,
    to_binary_array,
)
from shelfindex.llm.words import byte_class
from shelfindex.storage.scratch import share

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_WORD_CACHE_SIZE = 300_000
_LOOK_AHEAD_BYTES = 4096
_MAX_CACHED_WORD_BYTES = 64
_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
# UTF-8 continuation bytes that follow 0xC3 in a Latin-1 letter.
_LATIN_CONTINUATION_BYTES = byte_class(rb"[\x80-\x96\x98-\xB6\xB8-\xBF]")
# ASCII and Latin-1 letters after an optional space. These words are never split, so they can skip pre-tokenization.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORDS_PER_CALL = 64
# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_SEPARATOR = _BYTE_SYMBOLS[0]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast it. Defaults to the file in ``$TOKENIZER_DIR``."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise MissingInput(
                f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_FILE}"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    return share(spark, Path(path).read_text(encoding="utf-8"))


def encode_slices(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize a partition's ``text`` in slices, yielding each slice, its flattened token ids and per-row offsets."""
    encoder = None
    for batch in split_batches_by_text_size(batches, _SLICE_BYTES):
        encoder = encoder or Encoder(tokenizer.value)
        yield batch, *encoder.encode(batch["text"])
    del encoder
    release_memory()


class Encoder:
    """Encodes texts without adding special tokens. Special tokens in the input are treated as plain text.

    A byte-level tokenizer never merges across words, so each distinct word is encoded once and
    cached, and very long texts are encoded in slices. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._known_words = self._known_ids = pa.array([], pa.binary())
        # Disable the model's own word cache, which would outlive this encoder and grow with every task on the worker.
        if self._by_word and (
            resize_cache := getattr(self._tokenizer.model, "_resize_cache", None)
        ):
            resize_cache(0)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        if not self._by_word:
            return from_binary_array(
                self._encode_whole(column.fill_null("").to_pylist()), TOKEN_ID
            )
        texts = TextBuffer.of(column)
        if len(column) == 1 and len(texts.data) > _SLICE_BYTES:
            ids = np.concatenate(
                [
                    self._encode_words(chunk)[0]
                    for chunk in _split_at_word_boundaries(texts.data)
                ]
            )
            return ids, np.array([0, len(ids)])
        return self._encode_words(texts)

    def _encode_words(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        word_boundaries = _find_word_boundaries(texts)
        words = to_binary_array(texts.data, word_boundaries).dictionary_encode()
        ids, token_offsets = from_binary_array(
            self._encode_distinct(words.dictionary).take(words.indices), TOKEN_ID
        )
        return ids, token_offsets[np.searchsorted(word_boundaries, texts.bounds)]

    def _encode_distinct(self, distinct_words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(distinct_words, self._known_words)
        new_words = distinct_words.filter(cache_indices.is_null())
        is_latin = pc.match_substring_regex(new_words.view(pa.string()), _LATIN_WORD)
        latin_words = new_words.filter(is_latin)
        other_words = new_words.filter(pc.invert(is_latin))
        latin_ids = self._encode_unsplit(
            latin_words.to_numpy(zero_copy_only=False).tolist()
        )
        other_ids = self._encode_whole(
            [word.decode(errors="replace") for word in other_words.to_pylist()]
        )
        new_words = pa.concat_arrays([latin_words, other_words])
        new_ids = pa.concat_arrays([latin_ids, other_ids])
        encoded = pc.coalesce(
            self._known_ids.take(cache_indices),
            new_ids.take(pc.index_in(distinct_words, new_words)),
        )
        if len(self._known_words) < _WORD_CACHE_SIZE:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_cacheable)]
            )
        return encoded

    def _encode_whole(self, texts: list[str]) -> pa.Array:
        ids = [_encode_text(self._tokenizer, text) for text in texts]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID),
            sizes_to_bounds([len(text_ids) for text_ids in ids]),
        )

    def _encode_unsplit(self, words: list[bytes]) -> pa.Array:
        """Apply BPE merges to batches of words, terminating each word with a NUL byte that never merges."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (
            b"\0".join(words[start : start + _WORDS_PER_CALL]) + b"\0"
            for start in starts
        )
        ids = (
            _encode_text(
                self._merges_only,
                codecs.charmap_decode(batch, "strict", _BYTE_SYMBOLS)[0],
            )
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID)
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        return to_binary_array(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(words))),
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(tokenizer.model, models.BPE)
        and not (tokenizer.model.ignore_merges or tokenizer.model.dropout)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and [token for token in tokenizer.get_vocab() if _SEPARATOR in token]
        == [_SEPARATOR]
    )


def _split_at_word_boundaries(data: np.ndarray) -> Iterator[TextBuffer]:
    """Split a long text at word boundaries into chunks of roughly ``_SLICE_BYTES``."""
    starts = [0]
    for start in range(_SLICE_BYTES, len(data), _SLICE_BYTES):
        lookahead = data[start : start + _LOOK_AHEAD_BYTES]
        starts.extend(
            start
            + _find_word_boundaries(
                TextBuffer(lookahead, np.array([0, len(lookahead)]))
            )[1:-1][:1]
        )
    return (
        TextBuffer(data[start:end], np.array([0, end - start]))
        for start, end in zip(starts, [*starts[1:], len(data)])
    )


def _find_word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer starts a new word regardless of the wider context."""
    data = texts.data
    is_alphanumeric, is_continuation = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_ALPHANUMERIC, _LATIN_CONTINUATION_BYTES)
    )
    ends_word_char = is_alphanumeric | is_continuation & (np.roll(data, 1) == 0xC3)
    is_printable = (data > 0x20) & (data < 0x7F)
    is_newline = data == 0x0A
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word_char[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_printable[1:]
    is_boundary[2:-1] |= is_printable[:-2] & is_newline[1:-1] & is_printable[2:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
