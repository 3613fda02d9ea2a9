"""Exact corpus token statistics, computed from a single histogram of tokenized document lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    shiftright,
    when,
)

from shelfindex.llm.partitioning import spread
from shelfindex.llm.tokenizing import encode_slices, broadcast_tokenizer
from shelfindex.storage.scratch import materialize

# A text has fewer than 2^31 tokens, so there are at most 2^15 blocks of up to 2^16 lengths each.
_BLOCK_BITS = 16


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths. All statistics derive from ``table``, which has one row per distinct ``n_tokens``.

    Each row has ``n_documents``, the suffix sums ``longer_documents`` and ``longer_tokens`` over all
    greater lengths, ``total_documents``, ``total_tokens``, ``quantile`` (the fraction of documents at or
    below that length) and ``truncated_tokens`` (the total if every document is truncated to that length).

    Duplicate rows are counted, and null or empty texts have length 0. No special tokens are added.
    An empty corpus yields an empty table, totals of 0, and no quantile or truncated total rows.
    Very long texts are tokenized in slices, and only their token IDs are held in memory in full.
    """

    table: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, tokenizer_path: str | None = None
    ) -> LengthHistogram:
        """Build the histogram by tokenizing each full ``text`` once. Tasks emit only document counts per length."""
        tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

        def count_lengths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, _, bounds in encode_slices(tokenizer, batches):
                lengths, counts = np.unique(np.diff(bounds), return_counts=True)
                yield pa.record_batch({"n_tokens": lengths, "n_documents": counts})

        texts = spread(documents.select("text"))
        return cls.from_counts(
            texts.mapInArrow(count_lengths, "n_tokens bigint, n_documents bigint")
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> LengthHistogram:
        """Build the histogram by summing ``n_documents`` per ``n_tokens``, e.g. over a union of several corpora's tables."""
        bins = materialize(
            counts.groupBy("n_tokens").agg(F.sum("n_documents").alias("n_documents"))
        )
        bins = bins.withColumn("block", shiftright("n_tokens", _BLOCK_BITS))
        metrics = {
            "documents": col("n_documents"),
            "tokens": col("n_documents") * col("n_tokens"),
        }

        blocks = bins.groupBy("block").agg(
            *(F.sum(metric).alias(name) for name, metric in metrics.items())
        )
        block_window = Window.orderBy(desc("block")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        blocks = blocks.select(
            "block",
            *(
                _coalesce_zero(F.sum(name).over(block_window)).alias(f"{name}_beyond")
                for name in metrics
            ),
            *(
                F.sum(name).over(Window.partitionBy()).alias(f"total_{name}")
                for name in metrics
            ),
        )
        bin_window = (
            Window.partitionBy("block")
            .orderBy(desc("n_tokens"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        suffix_sums = (
            (
                _coalesce_zero(F.sum(metric).over(bin_window)) + col(f"{name}_beyond")
            ).alias(f"longer_{name}")
            for name, metric in metrics.items()
        )
        table = bins.join(broadcast(blocks), "block")
        table = table.select(
            "n_tokens", "n_documents", *suffix_sums, "total_documents", "total_tokens"
        )
        cumulative_docs = col("total_documents") - col("longer_documents")
        stats = {
            "quantile": cumulative_docs / col("total_documents"),
            "truncated_tokens": _tokens_after_truncation(col("n_tokens")),
        }
        return cls(table.withColumns(stats))

    def totals(self) -> DataFrame:
        """Return a single row with ``total_documents`` and ``total_tokens``."""
        return self.table.agg(
            *(
                _coalesce_zero(F.max(name)).alias(name)
                for name in ("total_documents", "total_tokens")
            )
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return, for each probability (``share``), the smallest ``n_tokens`` covering at least that fraction of documents."""
        exploded = self.table.withColumn(
            "share", explode(lit(list(probabilities)).cast("array<double>"))
        )
        return (
            exploded.filter("quantile >= share")
            .groupBy("share")
            .agg(F.min("n_tokens").alias("n_tokens"))
        )

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Count truncated documents (``longer_documents``) and retained tokens (``truncated_tokens``) per ``context_limit``."""
        exploded = self.table.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        within_limit = col("n_tokens") <= col("context_limit")
        suffix_sums = (
            F.min(
                when(within_limit, col(f"longer_{name}")).otherwise(
                    col(f"total_{name}")
                )
            ).alias(f"longer_{name}")
            for name in ("documents", "tokens")
        )
        sums = exploded.groupBy("context_limit", "total_tokens").agg(*suffix_sums)
        truncated = _tokens_after_truncation(col("context_limit")).alias(
            "truncated_tokens"
        )
        return sums.select("context_limit", "longer_documents", truncated)


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("longer_tokens") + limit * col("longer_documents")


def _coalesce_zero(column: Column) -> Column:
    return coalesce(column, lit(0))
