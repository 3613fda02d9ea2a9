"""Detect benchmark contamination in training documents using a broadcast index of test n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so matching ignores
ASCII case and punctuation. A *window* is ``window_words`` consecutive words of a benchmark item;
a shorter item is one window. A document's word is a *hit* when it lies in an occurrence of any window.
Hashes only generate candidates; each one is verified by comparing the words themselves.

A null or wordless text has no windows and no hits. Each document row is checked independently, even
if it is a duplicate or has a null id. Items that share an ``item_id`` are listed once, and an item with a null id
causes hits but is not listed. An empty benchmark produces no hits. Very long texts are scanned in overlapping
one-megabyte chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    sha2,
    size,
    sort_array,
    struct,
)

from shelfindex.columns import with_columns_evaluated_once
from shelfindex.llm.arrays import (
    TextBuffer,
    hash_to_bucket,
    run_start_mask,
    distinct,
    segment_indices,
    concat_ranges,
    split_batches_by_text_size,
)
from shelfindex.llm.partitioning import spread
from shelfindex.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    build_span_lists,
    united,
    remove_spans,
)
from shelfindex.llm.words import LETTERS_AND_DIGITS, Words, iter_word_chunks
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import materialize, scratch_scope, share

WINDOW_WORDS = 10
PART_BYTES = 16 << 20

_HITS_SCHEMA = f"struct<n_words: bigint, words: {SPANS_TYPE}, spans: {SPANS_TYPE}, item_ids: array<string>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, hit byte ``spans`` and ``item_ids`` as sorted strings.

    ``benchmark`` has ``item_id`` and ``text``. At most ``part_bytes`` of it, plus one item, are
    broadcast at a time; a larger benchmark takes one pass over the documents per chunk, with the same result.
    These passes materialize only their hits.
    """
    scanned = _scan_documents(documents.select("doc_id", "text"), benchmark, **options)
    hits = col("hits")
    n_hit = total_span_length(hits["words"]).alias("n_hit")
    item_ids = sort_array(array_distinct(array_compact(hits["item_ids"]))).alias(
        "item_ids"
    )
    return scanned.select(
        "document.doc_id", "hits.n_words", n_hit, "hits.spans", item_ids
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows that have no benchmark hits, with all their columns."""
    return (
        _scan_documents(documents, benchmark, **options)
        .filter(size("hits.spans") == 0)
        .select("document.*")
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every occurrence of a benchmark window from ``text``, preserving all rows and columns."""
    return remove_spans(
        _scan_documents(documents, benchmark, **options).select(
            "document", "hits.spans"
        )
    )


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = documents.sparkSession
    text = col("document.text")
    rows = spread(documents).select(struct("*").alias("document"))
    digest = sha2(text, 256).alias("digest")

    def build_hits_column(items: list) -> Column:
        return _match_windows(
            share(spark, tuple(_WindowIndex.of(items, window_words))), text
        )

    chunks = _chunk_benchmark(benchmark, part_bytes)
    chunk_results = []
    items = next(chunks)
    for next_items in chunks:
        with scratch_scope(spark) as retain:
            matched = with_columns_evaluated_once(
                rows, more=build_hits_column(items)
            ).filter("size(more.spans) > 0")
            chunk_results.append(retain(matched.select(digest, "more").distinct()))
        items = next_items
    rows = rows.withColumn("hits", build_hits_column(items))
    if not chunk_results:
        return rows
    prior_hits = materialize(
        reduce(DataFrame.union, chunk_results)
        .groupBy("digest")
        .agg(collect_list("more").alias("more"))
    )
    rows = rows.select("*", digest).join(
        broadcast_if_small(prior_hits), "digest", "left"
    )
    all_hits = concat(array("hits"), coalesce("more", array()))
    words, spans, ids = (
        flatten(all_hits[name]) for name in ("words", "spans", "item_ids")
    )
    merged = struct("hits.n_words", united(words), united(spans), ids).cast(
        _HITS_SCHEMA
    )
    return rows.select("document", merged.alias("hits"))


def _chunk_benchmark(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in chunks, ending each once it reaches ``part_bytes``. Always yields at least one."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).filter("length(text) > 0")
    chunk, n_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if n_bytes >= part_bytes:
            yield chunk
            chunk, n_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        n_bytes += len(text) + len(item_id or "")
    yield chunk


def _match_windows(broadcast_index: Broadcast, text: Column) -> Column:
    def match_batch(texts: pa.Array) -> pa.Array:
        index = _WindowIndex(*broadcast_index.value)
        batches = split_batches_by_text_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [index.hits(TextBuffer.of(batch["text"])) for batch in batches]
        )

    return arrow_udf(match_batch, _HITS_SCHEMA)(text)


class _WindowIndex(NamedTuple):
    """Index of distinct benchmark windows, sorted by hash, with each window's first word, width and source items.

    ``occupied`` is a bitmap of the hash prefixes present, which rejects most lookups with a single probe.
    """

    occupied: np.ndarray
    hashes: np.ndarray
    first_words: np.ndarray
    widths: np.ndarray
    spellings: pa.Array
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array
    widths_in_use: frozenset[int]

    @classmethod
    def of(
        cls, items: list[tuple[str | None, bytes]], window_words: int
    ) -> _WindowIndex:
        words = Words.of(
            TextBuffer.of(pa.array([text for _, text in items], pa.large_binary())),
            LETTERS_AND_DIGITS,
        )
        starts, hashes, bounds = words.shingles(window_words)
        hash_order = np.argsort(hashes)
        tokens = words.spellings()
        starts = starts[hash_order]
        hashes = hashes[hash_order]
        item_indices = segment_indices(bounds)[hash_order]
        widths = np.minimum(words.counts, window_words)[item_indices]

        is_new = run_start_mask(hashes, widths)
        repeats = np.flatnonzero(~is_new)
        is_new[repeats] = ~_windows_equal(
            tokens, starts[repeats], tokens, starts[repeats - 1], widths[repeats]
        )
        window_item_pairs = distinct((np.cumsum(is_new) - 1) << 32 | item_indices)
        hashes = hashes[is_new]
        occupied = np.zeros(8 << len(hashes).bit_length(), bool)
        occupied[hash_to_bucket(hashes, len(occupied))] = True
        return cls(
            occupied,
            hashes,
            starts[is_new].astype(np.int32),
            widths[is_new].astype(np.min_scalar_type(window_words)),
            tokens,
            np.searchsorted(window_item_pairs >> 32, np.arange(len(hashes) + 1)).astype(
                np.int32
            ),
            window_item_pairs.astype(np.int32),
            pa.array([item_id for item_id, _ in items], pa.string()),
            frozenset(distinct(widths).tolist()),
        )

    def hits(self, texts: TextBuffer) -> pa.Array:
        """Return each text's word count, its hits as word spans and byte spans, and the matching item ids."""
        n_rows, matches = len(texts.bounds) - 1, []
        for words, byte_offset, word_offset, _ in iter_word_chunks(
            texts, LETTERS_AND_DIGITS, max([0, *self.widths_in_use])
        ):
            row, starts, window = self._occurrences(words)
            ends = starts + self.widths[window]
            n_words = word_offset + words.counts
            word_spans = np.array([starts, ends]) + word_offset - words.bounds[row]
            byte_spans = (
                np.array([words.starts[starts], words.ends[ends - 1]])
                + byte_offset
                - texts.bounds[row]
            )
            matches.append((row, window, *word_spans, *byte_spans))
        row, window, *span_bounds = np.hstack(matches)
        fields = {
            "n_words": n_words,
            "words": build_span_lists(n_rows, row, *span_bounds[:2]),
            "spans": build_span_lists(n_rows, row, *span_bounds[2:]),
            "item_ids": self._items_per_row(n_rows, row, window),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start word and window indices of every verified match."""
        candidates = [np.empty((2, 0), np.int64)]
        for width, hashes in words.ngram_hashes(max(self.widths_in_use, default=0)):
            if width in self.widths_in_use:
                starts = np.flatnonzero(
                    self.occupied[hash_to_bucket(hashes, len(self.occupied))]
                )
                low, high = (
                    np.searchsorted(self.hashes, hashes[starts], side)
                    for side in ("left", "right")
                )
                candidates.append(
                    (np.repeat(starts, high - low), concat_ranges(low, high - low))
                )
        starts, window = np.hstack(candidates)
        row = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + self.widths[window] <= words.bounds[row + 1]
        row, starts, window = row[in_bounds], starts[in_bounds], window[in_bounds]
        is_match = _windows_equal(
            words.spellings(),
            starts,
            self.spellings,
            self.first_words[window],
            self.widths[window],
        )
        return row[is_match], starts[is_match], window[is_match]

    def _items_per_row(
        self, n_rows: int, row: np.ndarray, window: np.ndarray
    ) -> pa.Array:
        pairs = distinct(row << 32 | window)
        row, window = pairs >> 32, pairs & 0xFFFFFFFF
        n_items = self.item_bounds[window + 1] - self.item_bounds[window]
        pairs = distinct(
            np.repeat(row, n_items) << 32
            | self.items[concat_ranges(self.item_bounds[window], n_items)]
        )
        bounds = np.searchsorted(pairs >> 32, np.arange(n_rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, self.item_ids.take(pairs & 0xFFFFFFFF))


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of windows, given by start indices and width, has identical words."""
    is_equal = np.ones(len(widths), bool)
    for position in range(widths.max(initial=0)):
        offsets = np.minimum(position, widths - 1)
        is_equal &= pc.equal(
            left.take(left_starts + offsets), right.take(right_starts + offsets)
        ).to_numpy(zero_copy_only=False)
    return is_equal
