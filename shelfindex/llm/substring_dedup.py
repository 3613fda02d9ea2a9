"""Cross-document exact substring deduplication using per-shard suffix arrays.

A *window* is ``min_bytes`` consecutive UTF-8 bytes of one document. A byte is removed when it lies in a
window that also occurs in a document with a smaller ``doc_id``.

1. Within each shard, group identical windows using the suffix and LCP arrays. Every occurrence
   outside the group's first document is a duplicate.
2. Compute each window's *anchor* (minimizer), the minimum hash of its shorter substrings, so identical
   windows have the same anchor. Count anchors across all shards, and shuffle only the windows whose
   anchor occurs in another shard, once per shard, as sorted runs taken from the suffix array.
3. Merge the runs of each anchor by binary search on the raw bytes. Hashes are used only to partition
   the windows, and the cost scales with corpus size rather than with the number of shard pairs.

Null, empty and short texts are left unchanged. Rows with a null ``doc_id`` are neither modified nor matched.
Repeats within a document, or between rows that share a ``doc_id``, are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from shelfindex.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    bounded_slices,
    sizes_to_bounds,
    hash_to_bucket,
    run_start_mask,
    compress_values,
    decompress_values,
    distinct,
    sliding_uint64,
    from_binary_array,
    mix,
    segment_indices,
    concat_ranges,
    run_bounds,
    to_binary_array,
    true_runs,
    merge_spans,
)
from shelfindex.llm.partitioning import apply_per_bucket, spread
from shelfindex.llm.shards import Shards
from shelfindex.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    build_span_lists,
    united,
    remove_spans,
)
from shelfindex.llm.suffix_arrays import MAX_BYTES, lcp_array, merge_runs, suffix_array
from shelfindex.llm.words import hash_spans
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import releasing_shuffles, scratch_scope

MIN_BYTES = 50
SHARDS_PER_SALT = 4096

# A document chunk within a shard. The text hash distinguishes rows that share a doc_id.
_CHUNK_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("offset", "<i8"), ("start", "<i8")]
)
# Nearby windows with the same shuffle key, serialized as a text excerpt and one-byte offsets into it.
_RUN_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("start", "<u4"),
        ("doc_id", "<i8"),
        ("n_windows", "<u2"),
        ("last_offset", "u1"),
    ]
)
# Consecutive windows that are known duplicates, or inherit the status of the identical windows starting at ``source``.
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("length", "<i4"), ("source", "<i4")])
_REPEAT = -1

_MESSAGE_SCHEMA = "bucket int, shard bigint, runs binary, excerpts binary, offsets binary, pieces binary, verdicts binary"
_MATCH_SCHEMA = "shard bigint, pieces binary, verdicts binary"
# Compute anchors and merge runs in blocks that fit in the CPU cache.
_ANCHOR_BLOCK = 1 << 15
_MERGE_BYTES = 2 << 20


def find_repeated_spans(documents: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans``, the sorted maximal byte spans to remove, for each row.

    ``min_bytes`` is the window length. ``shard_bytes`` and ``shards_per_salt`` (the shard count at
    which an anchor is salted across several tasks) do not affect the result.
    """
    return _mark_repeated_spans(documents, **options).select(
        "document.doc_id", "document.text", "spans"
    )


def remove_repeated_spans(
    documents: DataFrame, drop_emptied: bool = False, **options: int
) -> DataFrame:
    """Remove repeated spans from ``text``, keeping all columns. ``drop_emptied`` drops rows whose text is fully removed."""
    marked = _mark_repeated_spans(documents, **options)
    if drop_emptied:
        marked = marked.filter(
            (size("spans") == 0)
            | (total_span_length(col("spans")) < octet_length("document.text"))
        )
    return remove_spans(marked)


def _mark_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SLICE_BYTES,
    shards_per_salt: int = SHARDS_PER_SALT,
) -> DataFrame:
    if not 8 <= min_bytes < shard_bytes <= MAX_BYTES:
        raise ValueError(f"need 8 <= min_bytes < shard_bytes <= {MAX_BYTES}")
    with releasing_shuffles(documents.sparkSession), scratch_scope(
        documents.sparkSession
    ) as persist_result:
        shards = Shards.of(
            _chunk_documents(documents, min_bytes, shard_bytes), shard_bytes
        )
        scan = partial(_scan_shard, min_bytes, shards.n_buckets, shards_per_salt)
        messages = shards.visit_with_totals(
            partial(_count_anchors, min_bytes), scan, _MESSAGE_SCHEMA
        )
        matches = apply_per_bucket(
            messages,
            shards.n_buckets,
            lambda bucket: _merge_bucket(min_bytes, bucket),
            _MATCH_SCHEMA,
        )
        chunk_spans = matches.groupBy("shard").applyInArrow(
            lambda shard: _matches_to_spans(min_bytes, shard),
            f"doc_id bigint, text_hash bigint, spans {SPANS_TYPE}",
        )
        doc_spans = chunk_spans.groupBy("doc_id", "text_hash").agg(
            flatten(collect_set("spans")).alias("spans")
        )
        doc_spans = persist_result(doc_spans.withColumn("spans", united(col("spans"))))
    rows = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("document")
    )
    rows = rows.join(broadcast_if_small(doc_spans), ["doc_id", "text_hash"], "left")
    return rows.select("document", coalesce("spans", array()).alias("spans"))


def _chunk_documents(
    documents: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Split texts of at least ``min_bytes`` into chunks that fit a shard, with each window in exactly one chunk."""
    texts = spread(documents.select(col("doc_id").cast("bigint"), "text"))
    texts = texts.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    texts = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), col("text").cast("binary")
    )
    offsets = sequence(
        lit(0), length("text") - min_bytes, lit(shard_bytes - min_bytes + 1)
    )
    chunks = texts.withColumn("offset", explode(offsets))
    return chunks.withColumn("text", substring("text", col("offset") + 1, shard_bytes))


class _Shard(NamedTuple):
    """A shard's chunks concatenated in ``doc_id`` order, so ``doc_id`` never decreases with byte position."""

    data: np.ndarray
    pieces: np.ndarray
    starts_window: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, min_bytes: int) -> _Shard:
        rows = rows.sort_by("doc_id")
        data, bounds = TextBuffer.of(rows["text"])
        chunks = _make_structured_array(
            _CHUNK_DTYPE,
            *(rows[name].to_numpy() for name in _CHUNK_DTYPE.names[:-1]),
            bounds[:-1],
        )
        starts_window = np.ones(len(data), bool)
        starts_window[bounds[1:, None] - np.arange(1, min_bytes)] = False
        return cls(data, chunks, starts_window)

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return self.pieces["doc_id"][
            np.searchsorted(self.pieces["start"], positions, "right") - 1
        ]

    def anchors(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a segment start mask and each segment's anchor. A segment is up to 256 consecutive windows with one anchor."""
        starts = range(0, len(self.data) - min_bytes + 1, _ANCHOR_BLOCK)
        blocks = (
            self.data[start : start + _ANCHOR_BLOCK + min_bytes - 1] for start in starts
        )
        min_hashes = np.concatenate(
            [_min_seed_hashes(block, min_bytes) for block in blocks]
        )
        is_segment_start = run_start_mask(min_hashes)
        is_segment_start[::256] = is_segment_start[self.pieces["start"]] = True
        is_segment_start &= self.starts_window[: len(is_segment_start)]
        return is_segment_start, mix(min_hashes[is_segment_start])

    def later_windows(
        self, suffix_order: np.ndarray, min_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of windows seen earlier in the shard, and the first occurrence of each."""
        matches_previous = lcp_array(self.data, suffix_order, min_bytes) == min_bytes
        ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        group_ids = np.cumsum(~matches_previous[ranks])
        positions = suffix_order[ranks]
        group_ids = group_ids[self.starts_window[positions]]
        positions = positions[self.starts_window[positions]]
        bounds = run_bounds(group_ids)
        first_positions = np.repeat(
            np.minimum.reduceat(positions, bounds[:-1]), np.diff(bounds)
        )
        pairs = np.sort(
            (positions << 32 | first_positions)[positions != first_positions]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def _min_seed_hashes(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's minimum seed hash, where seeds are substrings of about half the window length."""
    n_words = max(min_bytes // 16, 1)
    words = sliding_uint64(data).copy()
    hashes = np.zeros(len(data) - 8 * n_words + 1, np.uint64)
    for i, multiplier in enumerate(
        mix(np.arange(n_words, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[8 * i :][: len(hashes)]
        hashes *= multiplier
    n_covered = 1
    seeds_per_window = min_bytes - 8 * n_words + 1
    while n_covered < seeds_per_window:
        step = min(n_covered, seeds_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _count_anchors(
    min_bytes: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    anchors = distinct(_Shard.of(rows, min_bytes).anchors(min_bytes)[1])
    return anchors, np.ones(len(anchors))


def _scan_shard(
    min_bytes: int,
    n_buckets: int,
    shards_per_salt: int,
    shard_id: int,
    rows: pa.RecordBatch,
    totals: np.ndarray,
) -> pa.Table:
    """Return the shard's local matches and, per bucket, the sorted runs to compare with other shards."""
    shard = _Shard.of(rows, min_bytes)
    suffix_order = suffix_array(shard.data)
    repeats, sources = shard.later_windows(suffix_order, min_bytes)
    matches = _encode_matches(
        repeats,
        np.where(shard.doc_ids(repeats) > shard.doc_ids(sources), _REPEAT, sources),
    )
    shard_bucket = hash_to_bucket(
        mix(np.array([shard_id], np.uint64)), n_buckets
    ).astype(np.int32)
    local_matches = pa.table(
        {
            "bucket": shard_bucket,
            "pieces": [shard.pieces.tobytes()],
            "verdicts": [matches.tobytes()],
        }
    )

    is_segment_start, anchors = shard.anchors(min_bytes)
    n_shards = totals[np.unique(anchors, return_inverse=True)[1]]
    window_to_segment = np.cumsum(is_segment_start, dtype=np.int32) - 1
    needs_shuffle = shard.starts_window.copy()
    needs_shuffle[: len(is_segment_start)] &= (n_shards > 1)[window_to_segment]
    needs_shuffle[repeats] = False
    windows = suffix_order[needs_shuffle[suffix_order]]
    segment_ids = window_to_segment[windows].astype(np.int64)
    salts = _compute_salts(
        shard.data, windows, min_bytes, 1 + n_shards[segment_ids] // shards_per_salt
    )
    runs = _build_sorted_runs(
        shard,
        windows,
        segment_ids,
        mix(anchors[segment_ids] + salts),
        min_bytes,
        n_buckets,
    )

    messages = pa.concat_tables([runs, local_matches], promote_options="default")
    return messages.append_column("shard", pa.array(np.full(len(messages), shard_id)))


def _compute_salts(
    data: np.ndarray, windows: np.ndarray, min_bytes: int, n_salts: np.ndarray
) -> np.ndarray:
    """Salt the windows of hot anchors by content hash, so identical windows still get the same shuffle key."""
    salts = np.zeros(len(windows), np.uint64)
    hot_indices = np.flatnonzero(n_salts > 1)
    salts[hot_indices] = (
        hash_spans(data, windows[hot_indices], np.full(len(hot_indices), min_bytes))
        % n_salts[hot_indices]
    )
    return salts


def _build_sorted_runs(
    shard: _Shard,
    windows: np.ndarray,
    segment_ids: np.ndarray,
    keys: np.ndarray,
    min_bytes: int,
    n_buckets: int,
) -> pa.Table:
    """Split suffix-ordered windows into one run per key and segment, and serialize them as one row per bucket."""
    run_ids = keys >> np.uint64(24) << np.uint64(24) | segment_ids.astype(np.uint64)
    run_order = np.argsort(run_ids, kind="stable")
    windows = windows[run_order]
    run_ids = run_ids[run_order]
    bounds = run_bounds(run_ids)
    run_ids = run_ids[bounds[:-1]]
    n_windows = np.diff(bounds)
    starts = np.minimum.reduceat(windows, bounds[:-1])
    last_offsets = np.maximum.reduceat(windows, bounds[:-1]) - starts
    runs = _make_structured_array(
        _RUN_DTYPE,
        run_ids >> np.uint64(24),
        starts,
        shard.doc_ids(starts),
        n_windows,
        last_offsets,
    )

    buckets = hash_to_bucket(run_ids, n_buckets)
    n_bytes = last_offsets + min_bytes
    splits = run_bounds(buckets)
    offsets = (windows - np.repeat(starts, n_windows)).astype(np.uint8)
    return pa.table(
        {
            "bucket": buckets[splits[:-1]].astype(np.int32),
            "runs": compress_values(to_binary_array(runs, splits)),
            "excerpts": compress_values(
                to_binary_array(
                    shard.data[concat_ranges(starts, n_bytes)],
                    sizes_to_bounds(n_bytes)[splits],
                )
            ),
            "offsets": compress_values(to_binary_array(offsets, bounds[splits])),
        }
    )


def _merge_bucket(min_bytes: int, messages: pa.Table) -> pa.Table:
    """Find each shard's shuffled windows that occur in an earlier document, and pass its local matches through."""
    local_matches = messages.select(["shard", "pieces", "verdicts"]).drop_null()
    messages = messages.select(["shard", "runs", "excerpts", "offsets"]).drop_null()
    runs, bounds = from_binary_array(decompress_values(messages["runs"]), _RUN_DTYPE)
    # A window's address packs its message index (high 32 bits) and its position in the source shard (low 32 bits).
    addresses = segment_indices(bounds) << 32 | runs["start"]
    excerpts, offsets = (
        TextBuffer.of(decompress_values(messages[name])).data
        for name in ("excerpts", "offsets")
    )
    duplicate_spans = [np.empty((2, 0), np.int64)]
    for run_idx, offset in _find_duplicate_windows(runs, excerpts, offsets, min_bytes):
        duplicate_spans.append(
            merge_spans(addresses[run_idx] + offset, addresses[run_idx] + offset + 1)
        )
    starts, ends = merge_spans(*np.hstack(duplicate_spans))
    splits = run_bounds(starts >> 32)
    matches = to_binary_array(
        _make_structured_array(
            _MATCH_DTYPE, starts & 0xFFFFFFFF, ends - starts, _REPEAT
        ),
        splits,
    )
    cross_shard_matches = pa.table(
        {
            "shard": messages["shard"].take(starts[splits[:-1]] >> 32),
            "verdicts": matches,
        }
    )
    return pa.concat_tables(
        [local_matches, cross_shard_matches], promote_options="default"
    )


def _find_duplicate_windows(
    runs: np.ndarray, excerpts: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield run indices and offsets of windows that also occur under a smaller ``doc_id``, one batch of keys at a time."""
    n_windows = runs["n_windows"].astype(np.int64)
    offset_bounds = sizes_to_bounds(n_windows)
    excerpt_bounds = sizes_to_bounds(runs["last_offset"].astype(np.int64) + min_bytes)
    key_order = np.argsort(runs["key"])
    key_bounds = run_bounds(runs["key"][key_order])
    for key_slice in bounded_slices(
        np.add.reduceat(n_windows[key_order], key_bounds[:-1]),
        _MERGE_BYTES // min_bytes,
    ):
        batch_runs = key_order[key_bounds[key_slice.start] : key_bounds[key_slice.stop]]
        local_run_ids = segment_indices(sizes_to_bounds(n_windows[batch_runs]))
        run_idx = batch_runs[local_run_ids]
        offset = offsets[
            concat_ranges(offset_bounds[batch_runs], n_windows[batch_runs])
        ]
        strings = sliding_window_view(excerpts, min_bytes)[
            excerpt_bounds[run_idx] + offset
        ]
        group_ids = merge_runs(strings, local_run_ids, runs["key"][run_idx])
        doc_ids = runs["doc_id"][run_idx]
        min_doc_ids = doc_ids.copy()
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids]
        yield run_idx[is_duplicate], offset[is_duplicate]


def _matches_to_spans(min_bytes: int, results: pa.Table) -> pa.Table:
    """Convert a shard's window matches to byte spans within its documents."""
    (chunks, _), (matches, _) = from_binary_array(
        results["pieces"], _CHUNK_DTYPE
    ), from_binary_array(results["verdicts"], _MATCH_DTYPE)
    confirmed = matches[matches["source"] == _REPEAT]
    unresolved = matches[matches["source"] != _REPEAT]
    is_duplicate = np.zeros((matches["start"] + matches["length"]).max(initial=0), bool)
    is_duplicate[concat_ranges(confirmed["start"], confirmed["length"])] = True
    sources = concat_ranges(unresolved["source"], unresolved["length"])
    is_duplicate[concat_ranges(unresolved["start"], unresolved["length"])] = (
        is_duplicate[sources]
    )

    starts, ends = true_runs(is_duplicate)
    affected_chunks, chunk_idx = np.unique(
        np.searchsorted(chunks["start"], starts, "right") - 1, return_inverse=True
    )
    chunks = chunks[affected_chunks]
    shift = (chunks["offset"] - chunks["start"])[chunk_idx]
    spans = build_span_lists(
        len(chunks), chunk_idx, starts + shift, ends + shift + min_bytes - 1
    )
    return pa.table(
        {"doc_id": chunks["doc_id"], "text_hash": chunks["text_hash"], "spans": spans}
    )


def _encode_matches(windows: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Run-length encode sorted windows, merging consecutive ones whose sources are also consecutive or all ``_REPEAT``."""
    bounds = run_bounds(
        windows - np.arange(len(windows)),
        np.where(sources == _REPEAT, 0, windows - sources),
    )
    return _make_structured_array(
        _MATCH_DTYPE, windows[bounds[:-1]], np.diff(bounds), sources[bounds[:-1]]
    )


def _make_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records
