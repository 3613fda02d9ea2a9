"""Maintain each store's latest shelf prices from the daily feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelfindex.columns import STORE_KEY
from shelfindex.operators import feed
from shelfindex.operators.lookups import estimated_bytes, keep_last
from shelfindex.storage.tables import StoredTable
from shelfindex.streaming.arrivals import StreamJob

_UPSERT_KEY = [*STORE_KEY, "product_id"]


@dataclass(frozen=True)
class LatestPrices(StreamJob):
    """Upserts by store and product, keeping the latest price date so that late data never overwrites a newer price.

    Uses merge-on-read: each batch appends its latest records as a new segment, so write volume is proportional
    to batch size. Above ``max_segments``, the smallest segments are compacted. A segment is removed only after its
    rows are written to another, and duplicates left by a crash or replay are removed on read.
    """

    max_segments: int = 12

    name = "latest_prices"
    input_table = "daily_prices"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        df = feed.filter_valid_prices(
            feed.cast_feed_columns(batch_df).filter(~self.panel.is_excluded),
            self.panel.method,
        )
        self._add_segment(
            df.select(
                *_UPSERT_KEY, "price_date", col("list_price").alias("price"), "row_id"
            )
        )
        if len(self.segments.partitions()) > self.max_segments:
            segments_to_compact = self._smallest_segments()
            self._add_segment(
                self.segments.read(segments_to_compact), replacing=segments_to_compact
            )

    def result(self) -> DataFrame:
        return _get_latest_records(self.segments.read())

    @property
    def segments(self) -> StoredTable:
        return self.table("segments", "segment")

    def _add_segment(self, df: DataFrame, replacing: Sequence[str] = ()) -> None:
        existing_ids = self.segments.partitions()
        segment_id = next(i for i in count() if str(i) not in existing_ids)
        self.segments.replace_partitions(
            _get_latest_records(df).withColumn("segment", lit(segment_id)), replacing
        )

    def _smallest_segments(self) -> list[str]:
        """Select the segments for size-tiered compaction.

        Takes the two smallest, plus all segments up to the largest one that does not exceed the combined size of
        the smaller ones. A large segment is therefore rewritten only after an equal amount of new data has arrived.
        """
        sizes = sorted(
            (estimated_bytes(self.segments.read([name])), name)
            for name in self.segments.partitions()
        )
        n_to_compact, cumulative_size = 2, 0
        for rank, (size, _) in enumerate(sizes, start=1):
            if size <= cumulative_size:
                n_to_compact = rank
            cumulative_size += size
        return [name for _, name in sizes[:n_to_compact]]


def _get_latest_records(df: DataFrame) -> DataFrame:
    return keep_last(df.drop("segment"), _UPSERT_KEY, struct("price_date", "row_id"))
