"""Utilities for merging lists of half-open spans and removing them from text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, size, when

from shelfindex.llm.arrays import sizes_to_bounds, segment_indices, merge_spans

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Larger than any text length, so spans offset by row index times this stride never merge across rows.
_ROW_STRIDE = 1 << 32


def build_span_lists(
    n_rows: int, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return a sorted list of merged spans for each of ``n_rows`` rows."""
    starts, ends = merge_spans(
        row_indices * _ROW_STRIDE + starts, row_indices * _ROW_STRIDE + ends
    )
    bounds = np.searchsorted(starts, np.arange(n_rows + 1) * _ROW_STRIDE).astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(
        [starts % _ROW_STRIDE, ends % _ROW_STRIDE], ["start", "end"]
    )
    return pa.ListArray.from_arrays(bounds, spans)


def united(spans: Column) -> Column:
    """Merge each row's overlapping or adjacent spans into a sorted list of disjoint spans."""

    def merge_span_lists(span_lists: pa.Array) -> pa.Array:
        bounds, starts, ends = _flatten_spans(span_lists)
        return build_span_lists(len(span_lists), segment_indices(bounds), starts, ends)

    return arrow_udf(merge_span_lists, SPANS_TYPE)(spans)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside the given byte spans, which must be sorted and disjoint."""

    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _iter_parts_outside_spans(texts, span_lists)],
            pa.binary(),
        )

    has_spans = size(spans) > 0
    return when(
        has_spans, arrow_udf(strip_spans, "binary")(when(has_spans, text), spans)
    ).otherwise(text.cast("binary"))


def remove_spans(documents_with_spans: DataFrame) -> DataFrame:
    """Return the fields of each row's ``document`` struct, with the byte ``spans`` removed from ``text``.

    Characters partially covered by a span are also removed, so the text remains valid UTF-8.
    """

    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        remaining_texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_parts_outside_spans(texts, span_lists)
        )
        return pa.array(remaining_texts, pa.string())

    document = col("document")
    spans = col("spans")
    text = document["text"]
    has_spans = size(spans) > 0
    cleaned_text = when(
        has_spans, arrow_udf(strip_spans, "string")(when(has_spans, text), spans)
    ).otherwise(text)
    return documents_with_spans.select(
        document.withField("text", cleaned_text).alias("document")
    ).select("document.*")


def _flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    return (
        sizes_to_bounds(pc.list_value_length(span_lists).fill_null(0).to_numpy()),
        starts,
        ends,
    )


def _iter_parts_outside_spans(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    bounds, starts, ends = (values.tolist() for values in _flatten_spans(span_lists))
    for text_scalar, first, last in zip(
        texts.cast(pa.large_binary()), bounds, bounds[1:]
    ):
        text = text_scalar.as_py() or b""
        yield [
            text[start:end]
            for start, end in zip(
                [0, *ends[first:last]], [*starts[first:last], len(text)]
            )
        ]
