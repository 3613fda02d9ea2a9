"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Chunks are distributed across partitions of bounded size, and each partition is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next level, where several
partitions are merged and packed again, until a single partition remains. Packing shuffles lengths, not tokens.

Best fit leaves at most one bin half empty, and only such a bin fits into another. So when ``fan_in`` partitions
merge, at most that many bins of each fill level can accept an item. The rest are deferred to the next level.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
)

from shelfindex.llm.arrays import (
    sizes_to_bounds,
    segment_indices,
    concat_ranges,
    to_binary_array,
)
from shelfindex.llm.partitioning import apply_per_bucket, spread
from shelfindex.llm.tokenizing import encode_slices, broadcast_tokenizer
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import materialize, scratch_scope

CAPACITY = 1024
END_OF_DOCUMENT = 2
ITEMS_PER_PARTITION = 100_000
NEARLY_FULL = 0.998
FAN_IN = 64

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "bucket int, item bigint, bin bigint, offset bigint, residual_fill bigint"
)


def tokenize_and_chunk(
    documents: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Only longer documents are split, and all their chunks but the first are full. Each chunk has ``doc_id``,
    its index ``piece``, its ``start`` in the document, its ``length``, and ``ids`` as little-endian uint32.
    Null or empty text yields only ``eos_id``. Rows are chunked independently, including duplicates and rows
    with null ids. Very long text is encoded in slices, and only its token ids are held in full.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds in encode_slices(tokenizer, batches):
            n_tokens = np.diff(bounds) + 1
            n_chunks = -(-n_tokens // capacity)
            row_idx = segment_indices(sizes_to_bounds(n_chunks))
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            ends = n_tokens[row_idx] - (n_chunks[row_idx] - 1 - chunk_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], eos_id), sizes_to_bounds(lengths)
                    ),
                }
            )

    return spread(documents.select(col("doc_id").cast("bigint"), "text")).mapInArrow(
        chunk_batches, _PIECE_SCHEMA
    )


def pack(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    items_per_partition: int = ITEMS_PER_PARTITION,
    fill_threshold: float = NEARLY_FULL,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, overwriting columns with these names.

    Rows in a sequence are contiguous from offset 0, and their ``length`` sums to at most ``capacity``.
    Rows whose length is null, below 1 or above the capacity get nulls. Duplicate rows are placed
    separately. Bins whose fill ratio reaches ``fill_threshold`` are excluded from later levels.
    Ties on length are broken by read order, so splitting the input files differently produces
    a different, equally valid packing.
    """
    if min(items_per_partition, fan_in) < 2:
        raise ValueError("items_per_partition and fan_in must be at least 2")
    indexed = chunks.select(
        monotonically_increasing_id().alias("item"), struct("*").alias("row")
    )
    indexed = materialize(indexed)
    n_partitions = max(math.ceil(indexed.count() / items_per_partition), 1)
    bucket = pmod(F.hash("item"), lit(n_partitions)).alias("bucket")
    items = indexed.select(
        bucket, "item", col("row.length").cast("bigint").alias("length")
    )
    items = items.filter(col("length").between(1, capacity))

    def pack_partition(table: pa.Table) -> pa.Table:
        return _pack_partition(table, capacity, math.ceil(fill_threshold * capacity))

    with scratch_scope(chunks.sparkSession) as materialize_result:
        levels = [
            materialize_result(
                apply_per_bucket(items, n_partitions, pack_partition, _PLACEMENT_SCHEMA)
            )
        ]
        underfull = _underfull_bins(levels[0])
        while n_partitions > 1:
            n_partitions = math.ceil(n_partitions / fan_in)
            underfull = materialize(
                underfull.withColumn(
                    "bucket", floor(col("bucket") / fan_in).cast("int")
                )
            )
            row_number = F.row_number().over(
                Window.partitionBy("bucket", "length").orderBy("item")
            )
            items = (
                underfull.withColumn("turn", row_number)
                .filter(col("turn") <= fan_in)
                .drop("turn")
            )
            levels.append(
                materialize_result(
                    apply_per_bucket(
                        items, n_partitions, pack_partition, _PLACEMENT_SCHEMA
                    )
                )
            )
            deferred = underfull.join(
                broadcast_if_small(levels[-1]), "item", "left_anti"
            )
            underfull = _underfull_bins(levels[-1]).unionByName(deferred)

    packed = indexed.join(
        broadcast_if_small(_resolve_placements(levels), bounded_by=levels[0]),
        "item",
        "left",
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and ``pieces`` (offset, length, doc_id, piece)."""
    chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the fullest bin it fits. Return bin ids (first item's index) and offsets."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bins = []
    offsets = []
    for index, length in enumerate(lengths):
        # Bit r is set while some bin has exactly r tokens free, so the lowest set bit after the shift is the best fit.
        candidate_mask = free_space_mask >> length
        if candidate_mask:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _underfull_bins(placements: DataFrame) -> DataFrame:
    return placements.selectExpr("bucket", "item", "residual_fill AS length").dropna()


def _pack_partition(items: pa.Table, capacity: int, full_enough: int) -> pa.Table:
    """Pack one partition. A bin takes the id of its first item, whose row has ``residual_fill`` if it is underfull."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bins, offsets = best_fit(lengths.tolist(), capacity)
    fill_levels = np.bincount(bins, lengths, len(items)).astype(np.int64)
    is_final = (fill_levels == 0) | (fill_levels >= full_enough)
    return pa.table(
        {
            "bucket": items["bucket"],
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": pa.array(offsets, pa.int64()),
            "residual_fill": pa.array(fill_levels, mask=is_final),
        }
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final ``sequence_id`` and ``offset`` by joining bins across levels and summing offsets."""
    placements = levels[-1].select("item", col("bin").alias("sequence_id"), "offset")
    for level, parent_level in zip(reversed(levels[:-1]), reversed(levels)):
        bin_placements = broadcast_if_small(
            placements.toDF("bin", "sequence_id", "shift"), bounded_by=parent_level
        )
        placements = level.join(bin_placements, "bin", "left").select(
            "item",
            coalesce("sequence_id", "bin").alias("sequence_id"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return placements
