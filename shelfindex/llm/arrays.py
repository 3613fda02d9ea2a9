"""NumPy helpers and Arrow conversions that the operators use inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Process text in slices of this size so that temporary arrays roughly fit in the CPU cache.
SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


class TextBuffer(NamedTuple):
    """A contiguous buffer of byte strings, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each array segment into one binary value, which Spark can move without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and segment bounds. Inverse of :func:`to_binary_array`."""
    data, bounds = TextBuffer.of(column)
    return (
        np.require(data.view(dtype), requirements="A"),
        bounds // np.dtype(dtype).itemsize,
    )


def compress_values(column: pa.Array) -> pa.Array:
    """Compress each value separately with zstd. Spark's default shuffle codec compresses short text poorly."""
    return pa.array(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            column.to_numpy(zero_copy_only=False),
        ),
        pa.binary(),
    )


def decompress_values(column: pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, column.to_numpy()),
        pa.large_binary(),
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in bounded_slices(lengths, max_bytes)
        )
        release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses workers, which would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting in small chunks because values may be large."""
    for batch in batches:
        chunk_size = max(1, SLICE_BYTES * len(batch) // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
    release_memory()


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert dictionaries to record batches of a few megabytes each. Missing fields become null."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(map(sys.getsizeof, row.values()))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, a plain sort is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 to ``len(data)`` inclusive, padding with zeros."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the standard SplitMix64 step, a bijective hash of unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving sort order."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(
        np.int64
    )
