"""Exact per-language counts of all frequent phrases in a corpus, using counting quotient filters.

1. Texts are read once and dictionary-encoded into shards, each holding a local dictionary and indices into it.
2. Word counts are aggregated across shards. Each frequent word gets a global id, which is sent only to the shards
   that contain it, so the vocabulary is never broadcast. Each shard then becomes a stream of ids, with 0 for rare
   words and segment boundaries.
3. For each phrase length, a task counts its shards' n-grams in a filter and partitions it by key prefix. The
   partitions are merged across shards, and the frequent entries are decoded back into ids. An n-gram can be
   frequent only if its (n-1)-gram prefix and suffix both are, so a bounded-size bitmap prunes most other candidates.

To avoid skew, a shard emits each word or phrase once regardless of its frequency, and each language is distributed
across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfindex.llm.arrays import (
    TextBuffer,
    hash_to_bucket,
    compress_values,
    decompress_values,
    iter_rows,
    from_binary_array,
    mix,
    segment_indices,
    run_bounds,
    split_batches_by_text_size,
    to_batches,
    to_binary_array,
)
from shelfindex.llm.bitmaps import build_key_bitmap, might_contain
from shelfindex.llm.partitioning import (
    bucket_count,
    task_id_offset,
    join_lookup_table,
    apply_per_bucket,
    spread,
)
from shelfindex.llm.quotient_filter import CountingFilter, KeyLayout
from shelfindex.llm.shards import LARGE_CELL_WRITE_OPTIONS
from shelfindex.llm.words import (
    WordChunk,
    byte_class,
    extend,
    hash_spans,
    iter_word_chunks,
)
from shelfindex.storage.scratch import (
    materialize,
    releasing_shuffles,
    scratch_scope,
    share,
)

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 4 << 20
BUCKET_ENTRIES = 1 << 20

_PIECE_BREAK = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD = byte_class(rb"[^.,;:!?\x09-\x0D\x20]")
_COUNT_DTYPE = np.uint32

# Each dictionary entry is one line: the hex-encoded language, a space, and the word.
_SHARD_SCHEMA = (
    "shard bigint, n_entries bigint, n_carried bigint, dictionary binary, places binary"
)
_LOOKUP_REQUEST_SCHEMA = "bucket int, shard bigint, entries binary, counts binary"
_LOOKUP_RESPONSE_SCHEMA = (
    "bucket int, shard bigint, ids binary, entry binary, id bigint, count bigint"
)
_STREAM_SCHEMA = "n_carried bigint, n_pairs bigint, ids binary"
_FILTER_SCHEMA = "bucket int, filter binary"
_NGRAM_SCHEMA = "key bigint, ids array<bigint>, count bigint"


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent phrase counts and per-language word totals.

    ``phrases`` has columns ``lang``, ``words`` and ``count``, and includes unigrams.
    ``languages`` has columns ``lang`` and ``n_words``.
    """

    phrases: DataFrame
    languages: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        min_count: int,
        max_words: int,
        shard_bytes: int = SHARD_BYTES,
        bucket_entries: int = BUCKET_ENTRIES,
    ) -> PhraseCounts:
        """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times within a ``lang``.

        ASCII letters in ``text`` are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and
        segments into words on spaces and tabs. Occurrences may overlap but never cross a segment boundary.
        ``shard_bytes`` and ``bucket_entries`` only control partitioning and do not affect the result.
        """
        if min(min_count, max_words) < 1:
            raise ValueError("min_count and max_words must be positive")
        spark = documents.sparkSession
        with releasing_shuffles(spark), scratch_scope(spark) as keep:
            words, streams, id_bits = _dictionary_encode(
                documents, min_count, max_words, shard_bytes, bucket_entries
            )
            vocabulary = materialize(words.dropna(subset="id"))
            ngram_dfs = _count_frequent_ngrams(
                streams, id_bits, min_count, max_words, bucket_entries
            )
            phrases = vocabulary.select("lang", array("word").alias("words"), "count")
            if ngram_dfs:
                phrases = phrases.union(
                    _decode_ngrams(reduce(DataFrame.union, ngram_dfs), vocabulary)
                )
            return cls(
                keep(phrases),
                keep(words.groupBy("lang").agg(F.sum("count").alias("n_words"))),
            )


def _dictionary_encode(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    shard_bytes: int,
    bucket_entries: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the words with their counts and ids, each shard's id stream, and the id bit width.

    Rare words are not listed individually and appear only in aggregate counts.
    """
    spark = documents.sparkSession
    language = F.hex(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))).alias(
        "lang"
    )
    with scratch_scope(spark) as keep:
        build_shards = partial(_iter_shards, max_words - 1, shard_bytes)
        shards = materialize(
            _map_to_rows(
                spread(documents.select(language, "text")), build_shards, _SHARD_SCHEMA
            ),
            **LARGE_CELL_WRITE_OPTIONS,
        )
        n_shards, n_entries = shards.agg(count("*"), F.sum("n_entries")).first()
        n_buckets = bucket_count(spark, 2 * (n_entries or 0), bucket_entries)
        requests = shards.mapInArrow(
            partial(_build_word_id_requests, n_buckets), _LOOKUP_REQUEST_SCHEMA
        )
        responses = apply_per_bucket(
            requests,
            n_buckets,
            lambda bucket_requests: _assign_word_ids(
                bucket_requests, n_buckets, min_count
            ),
            _LOOKUP_RESPONSE_SCHEMA,
        )
        responses = materialize(responses)

        entry = split(col("entry").cast("string"), "[ \n]")
        lang = unhex(entry[0]).cast("string").alias("lang")
        words = keep(
            responses.dropna(subset="entry").select(
                lang, get(entry, 1).alias("word"), "id", "count"
            )
        )
        id_bits = (words.agg(F.max("id")).first()[0] or 1).bit_length()
        n_tasks = bucket_count(spark, n_shards * shard_bytes, 4 * SHARD_BYTES)
        cogroup_inputs = (
            shards,
            responses.dropna(subset="shard").select("bucket", "shard", "ids"),
        )
        grouped_shards, grouped_responses = (
            df.repartition(n_tasks, "shard").groupBy("shard") for df in cogroup_inputs
        )
        streams = grouped_shards.cogroup(grouped_responses).applyInArrow(
            lambda shard, ids: _stream(shard, ids, n_buckets, id_bits), _STREAM_SCHEMA
        )
        return words, keep(streams, **LARGE_CELL_WRITE_OPTIONS), id_bits


def _count_frequent_ngrams(
    streams: DataFrame,
    id_bits: int,
    min_count: int,
    max_words: int,
    bucket_entries: int,
) -> list[DataFrame]:
    """Return the ``ids`` and ``count`` of frequent n-grams as one DataFrame per length, starting with bigrams."""
    spark = streams.sparkSession
    ngram_dfs = []
    shorter = None
    n_buckets = bucket_count(
        spark, streams.agg(F.sum("n_pairs")).first()[0] or 0, bucket_entries
    )
    for width in range(2, max_words + 1):
        with scratch_scope(spark) as keep:
            if ngram_dfs:
                if not (n_shorter := ngram_dfs[-1].count()):
                    break
                shorter = share(spark, build_key_bitmap(ngram_dfs[-1], n_shorter))
            layout = KeyLayout(width, id_bits)
            n_bits = min((n_buckets - 1).bit_length(), layout.limb_bits[0])
            partial_filters = _map_to_rows(
                streams,
                partial(
                    _merge_and_partition_filters,
                    layout,
                    shorter,
                    n_bits,
                    bucket_entries,
                ),
                _FILTER_SCHEMA,
            )
            ngram_dfs.append(
                keep(
                    apply_per_bucket(
                        partial_filters,
                        1 << n_bits,
                        _make_filter_merger(layout, n_bits, min_count),
                        _NGRAM_SCHEMA,
                    )
                )
            )
    return ngram_dfs


def _decode_ngrams(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = ngrams.select("ids", "count", posexplode("ids").alias("place", "id"))
    exploded = join_lookup_table(
        exploded, vocabulary.drop("count"), "id", salt_by="ids"
    )
    words = sort_array(collect_list(struct("place", "word")))["word"].alias("words")
    return (
        exploded.groupBy("ids", "lang", "count")
        .agg(words)
        .select("lang", "words", "count")
    )


def _map_to_rows(
    df: DataFrame, generate_rows: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: to_batches(generate_rows(batches), arrow_schema), schema
    )


def _iter_shards(
    overlap: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    shards = (
        _build_shard(batch["lang"], chunk)
        for batch in split_batches_by_text_size(batches, shard_bytes)
        for chunk in iter_word_chunks(
            TextBuffer.of(batch["text"]), _WORD, overlap, shard_bytes
        )
        if len(chunk.words.starts)
    )
    return (
        {"shard": shard_id, **shard}
        for shard_id, shard in enumerate(shards, task_id_offset())
    )


def _build_shard(languages: pa.Array, chunk: WordChunk) -> dict:
    """Dictionary-encode a chunk of words as a shard row.

    ``places`` holds 1-based dictionary indices, with 0 as the segment separator. The first ``n_carried`` values
    overlap the end of the previous shard.
    """
    words = chunk.words
    languages = languages.cast(pa.binary()).dictionary_encode()
    encoded_words = words.spellings().dictionary_encode()
    language_indices = languages.indices.to_numpy().astype(np.int64)
    entries = pa.array(
        language_indices[segment_indices(words.bounds)] << 32
        | encoded_words.indices.to_numpy()
    ).dictionary_encode()
    pairs = entries.dictionary.to_numpy()
    line_parts = (
        languages.dictionary.take(pairs >> 32),
        b" ",
        encoded_words.dictionary.take(pairs & 0xFFFFFFFF),
        b"\n",
    )

    delimiter_offsets = np.flatnonzero(
        np.frombuffer(words.lowered.translate(_PIECE_BREAK), bool)
    )
    is_segment_start = np.zeros(len(words.starts) + 1, bool)
    is_segment_start[
        np.append(np.searchsorted(words.starts, delimiter_offsets), words.bounds)
    ] = True
    entry_indices = np.insert(
        entries.indices.to_numpy() + 1, np.flatnonzero(is_segment_start), 0
    )
    return {
        "n_entries": len(pairs),
        "n_carried": chunk.n_repeated + int(is_segment_start[: chunk.n_repeated].sum()),
        "dictionary": zstandard.compress(
            TextBuffer.of(pc.binary_join_element_wise(*line_parts, b"")).data, 1
        ),
        "places": _compress_integers(entry_indices, 32),
    }


def _compress_integers(values: np.ndarray, n_bits: int) -> bytes:
    """Compress ``n_bits``-bit integers, split into byte planes because the high-order planes compress well."""
    planes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (n_bits + 7) // 8].T
    )
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(compressed: bytes, n_bits: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        (n_bits + 7) // 8, -1
    )
    return reduce(
        lambda acc, plane: acc << 8 | plane,
        planes[::-1],
        np.zeros(planes.shape[1], np.int64),
    )


def _split_lines(data: np.ndarray) -> TextBuffer:
    return TextBuffer(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))


def _group_by_bucket(
    dictionary: bytes, n_buckets: int
) -> tuple[TextBuffer, np.ndarray, np.ndarray]:
    """Return a shard's dictionary entries, the indices that sort them by hash bucket, and the sorted bucket ids."""
    entries = _split_lines(np.frombuffer(zstandard.decompress(dictionary), np.uint8))
    buckets = hash_to_bucket(
        hash_spans(entries.data, entries.bounds[:-1], np.diff(entries.bounds)),
        n_buckets,
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    return entries, order, buckets[order]


def _build_word_id_requests(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        entries, order, buckets = _group_by_bucket(shard["dictionary"], n_buckets)
        counts = np.bincount(
            _decompress_ints(shard["places"], 32)[shard["n_carried"] :],
            minlength=len(order) + 1,
        )[1:]
        sorted_entries = TextBuffer.of(to_binary_array(*entries).take(order))
        bucket_bounds = run_bounds(buckets)
        yield pa.record_batch(
            {
                "bucket": buckets[bucket_bounds[:-1]].astype(np.int32),
                "shard": np.full(len(bucket_bounds) - 1, shard["shard"]),
                "entries": compress_values(
                    to_binary_array(
                        sorted_entries.data, sorted_entries.bounds[bucket_bounds]
                    )
                ),
                "counts": compress_values(
                    to_binary_array(counts[order].astype(_COUNT_DTYPE), bucket_bounds)
                ),
            }
        )


def _assign_word_ids(requests: pa.Table, n_buckets: int, min_count: int) -> pa.Table:
    """Aggregate one bucket's word counts and assign ids to the frequent words.

    The result has one row of requested ids per shard, then one row per frequent word, then one row per language
    with the total count of its rare words.
    """
    request_buffer = TextBuffer.of(decompress_values(requests["entries"]))
    lines = _split_lines(request_buffer.data)
    entries = to_binary_array(*lines).dictionary_encode()
    totals = np.zeros(len(entries.dictionary), np.int64)
    counts, _ = from_binary_array(decompress_values(requests["counts"]), _COUNT_DTYPE)
    np.add.at(totals, entries.indices.to_numpy(), counts.astype(np.int64))

    # Interleave ids across buckets to keep them nearly dense without coordination between tasks.
    frequent = np.flatnonzero(totals >= min_count)
    ids = np.zeros(len(totals), np.int64)
    ids[frequent] = (
        np.arange(len(frequent)) * n_buckets + requests["bucket"][0].as_py() + 1
    )
    responses = compress_values(
        to_binary_array(
            ids[entries.indices.to_numpy()],
            np.searchsorted(lines.bounds, request_buffer.bounds),
        )
    )
    frequent_words = pa.table(
        {
            "entry": entries.dictionary.take(frequent),
            "id": ids[frequent],
            "count": totals[frequent],
        }
    )
    language = pc.list_element(
        pc.split_pattern(entries.dictionary.filter(ids == 0), b" ", max_splits=1), 0
    )
    rare_counts = pa.table({"entry": language, "count": totals[ids == 0]}).group_by(
        "entry", use_threads=False
    )
    rare_counts = rare_counts.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    responses = requests.select(["bucket", "shard"]).append_column("ids", responses)
    return pa.concat_tables(
        [responses, frequent_words, rare_counts], promote_options="default"
    )


def _stream(
    shard: pa.Table, responses: pa.Table, n_buckets: int, id_bits: int
) -> pa.Table:
    _, order, _ = _group_by_bucket(shard["dictionary"][0].as_py(), n_buckets)
    index_to_id = np.zeros(len(order) + 1, np.int64)
    index_to_id[order + 1], _ = from_binary_array(
        decompress_values(responses.sort_by("bucket")["ids"]), np.int64
    )
    ids = index_to_id[_decompress_ints(shard["places"][0].as_py(), 32)]
    n_pairs = np.count_nonzero(np.logical_and(ids[:-1], ids[1:]))
    return pa.table(
        {
            "n_carried": shard["n_carried"],
            "n_pairs": [n_pairs],
            "ids": [_compress_integers(ids, id_bits)],
        }
    )


def _merge_and_partition_filters(
    layout: KeyLayout,
    shorter: Broadcast | None,
    n_bits: int,
    max_entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Build per-shard filters, merge them in groups of about ``max_entries`` entries, and partition by key prefix."""

    def merge_and_split(filters: list[CountingFilter]) -> Iterator[dict]:
        partitions = CountingFilter.merged(filters).split(n_bits) if filters else ()
        return (
            {"bucket": bucket, "filter": bucket_filter.to_bytes()}
            for bucket, bucket_filter in partitions
        )

    buffered_filters = []
    for stream in iter_rows(batches):
        ngrams = _candidate_ngrams(
            _decompress_ints(stream["ids"], layout.id_bits),
            stream["n_carried"],
            layout.width,
            shorter,
        )
        buffered_filters.append(
            CountingFilter.of(layout.keys(ngrams), layout.limb_bits)
        )
        if (
            sum(shard_filter.n_entries for shard_filter in buffered_filters)
            >= max_entries
        ):
            yield from merge_and_split(buffered_filters)
            buffered_filters = []
    yield from merge_and_split(buffered_filters)


def _candidate_ngrams(
    ids: np.ndarray, n_overlap: int, width: int, shorter: Broadcast | None
) -> np.ndarray:
    """Return a stream's n-grams that contain only frequent words and end after the overlap with the previous shard.

    If given, the ``shorter`` bitmap prunes n-grams whose (n-1)-gram prefix or suffix is known to be infrequent.
    """
    ids, n_starts = ids.view(np.uint64), max(len(ids) - width + 2, 0)
    starts = np.flatnonzero(
        reduce(
            np.logical_and,
            (ids[offset : offset + n_starts] for offset in range(width - 1)),
        )
    )
    if shorter is not None:
        starts = starts[
            might_contain(
                shorter.value,
                _fingerprints([ids[starts + offset] for offset in range(width - 1)]),
            )
        ]
    starts = starts[:-1][np.diff(starts) == 1]
    return ids[np.arange(width)[:, None] + starts[starts + width > n_overlap]].T


def _fingerprints(columns: list[np.ndarray]) -> np.ndarray:
    return mix(reduce(extend, columns)).view(np.int64)


def _make_filter_merger(
    layout: KeyLayout, n_bits: int, min_count: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges a bucket's filters and decodes the frequent n-grams from the result."""
    limb_bits = (layout.limb_bits[0] - n_bits, *layout.limb_bits[1:])

    def merge_filters(partial_filters: pa.Table) -> pa.Table:
        filters = [
            CountingFilter.from_bytes(serialized, limb_bits)
            for serialized in partial_filters["filter"].to_pylist()
        ]
        keys, counts = CountingFilter.merged(filters).entries()
        keys = keys[counts >= min_count]
        counts = counts[counts >= min_count]
        keys[:, 0] |= partial_filters["bucket"][0].as_py() << limb_bits[0]
        ngrams = layout.ngrams(keys)
        bounds = np.arange(len(ngrams) + 1, dtype=np.int32) * layout.width
        ids = pa.ListArray.from_arrays(bounds, ngrams.view(np.int64).ravel())
        return pa.table(
            {"key": _fingerprints(list(ngrams.T)), "ids": ids, "count": counts}
        )

    return merge_filters
