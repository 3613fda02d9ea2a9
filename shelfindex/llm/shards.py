"""Store a corpus as small shards and provide each shard with the corpus-wide counts of its keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfindex.llm.arrays import (
    hash_to_bucket,
    iter_rows,
    from_binary_array,
    release_memory,
    run_bounds,
    split_batches_by_text_size,
    to_binary_array,
)
from shelfindex.llm.partitioning import bucket_count, task_id_offset, apply_per_bucket
from shelfindex.storage.scratch import materialize

_TEXT_BYTES_PER_BUCKET = 8 << 20
_COUNT = np.uint32
# Parquet options for large, already compressed values. By default the writer buffers 100 rows before checking
# their size, and a reader holds an entire row group in both on-heap and off-heap memory.
LARGE_CELL_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
}

ShardKeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
ShardVisitor = Callable[[int, pa.RecordBatch, np.ndarray], pa.Table]


@dataclass(frozen=True)
class Shards:
    """A corpus materialized as one row per shard, so shards are stable across passes and task retries."""

    table: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, rows: DataFrame, shard_bytes: int) -> Shards:
        """Split rows into shards with at most ``shard_bytes`` of ``text``. An oversized text gets its own shard."""

        def serialize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, batch in enumerate(
                split_batches_by_text_size(batches, shard_bytes), task_id_offset()
            ):
                yield pa.record_batch(
                    {
                        "shard": [shard_id],
                        "n_bytes": [batch.nbytes],
                        "rows": [_compress(batch)],
                    }
                )

        table = materialize(
            rows.mapInArrow(
                serialize_shards, "shard bigint, n_bytes bigint, rows binary"
            ),
            **LARGE_CELL_WRITE_OPTIONS,
        )
        n_bytes = table.agg(F.sum("n_bytes")).first()[0] or 0
        return cls(
            table, bucket_count(rows.sparkSession, n_bytes, _TEXT_BYTES_PER_BUCKET)
        )

    def visit_with_totals(
        self, extract_keys: ShardKeyExtractor, visit: ShardVisitor, schema: str
    ) -> DataFrame:
        """Apply ``visit(shard_id, rows, totals)`` to every shard and return the combined results.

        ``extract_keys(rows)`` must return a shard's distinct 64-bit hashes in ascending order, with their counts.
        ``totals`` holds those counts summed over all shards, in the same order. Keys are shuffled as arrays and
        range-partitioned by hash. Each shard emits a key only once, which limits skew from hot keys.
        """
        n_buckets = self.n_buckets

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_rows(batches):
                keys, counts = extract_keys(_decompress(shard["rows"]))
                buckets = hash_to_bucket(keys, n_buckets)
                bounds = run_bounds(buckets)
                yield pa.record_batch(
                    {
                        "bucket": buckets[bounds[:-1]].astype(np.int32),
                        "shard": np.full(len(bounds) - 1, shard["shard"]),
                        "keys": to_binary_array(keys, bounds),
                        "counts": to_binary_array(counts.astype(_COUNT), bounds),
                    }
                )

        def visit_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            totals, _ = from_binary_array(responses.sort_by("bucket")["totals"], _COUNT)
            result = visit(
                shard["shard"][0].as_py(), _decompress(shard["rows"][0].as_py()), totals
            )
            release_memory()
            return result

        shards = self.table.select("shard", "rows")
        requests = shards.mapInArrow(
            build_requests, "bucket int, shard bigint, keys binary, counts binary"
        )
        responses = materialize(
            apply_per_bucket(
                requests,
                n_buckets,
                _sum_key_counts,
                "bucket int, shard bigint, totals binary",
            )
        )
        return (
            shards.groupBy("shard")
            .cogroup(responses.groupBy("shard"))
            .applyInArrow(visit_shard, schema)
        )


def _sum_key_counts(questions: pa.Table) -> pa.Table:
    keys, bounds = from_binary_array(questions["keys"], np.uint64)
    order = np.argsort(keys).astype(np.int32)
    runs = run_bounds(keys[order])
    counts = from_binary_array(questions["counts"], _COUNT)[0][order]
    totals = np.empty(len(keys), _COUNT)
    sums = (
        np.add.reduceat(counts, runs[:-1], dtype=np.int64)
        .clip(max=np.iinfo(_COUNT).max)
        .astype(_COUNT)
    )
    totals[order] = np.repeat(sums, np.diff(runs))
    return questions.select(["bucket", "shard"]).append_column(
        "totals", to_binary_array(totals, bounds)
    )


def _compress(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _decompress(compressed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        compressed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
