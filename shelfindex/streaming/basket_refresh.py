"""Incrementally refresh the stored baskets from a stream of price lines."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfindex.columns import STORE_KEY
from shelfindex.jobs.stored_baskets import get_basket_table
from shelfindex.operators import cleaning, prices, scale
from shelfindex.operators.baskets import BASKET_COLUMNS
from shelfindex.operators.layouts import month_layouts
from shelfindex.operators.lookups import collect_distinct_values, materialize_lookup
from shelfindex.operators.task_sizes import in_bounded_tasks
from shelfindex.storage import filesystem
from shelfindex.storage.commits import move_to_history
from shelfindex.storage.scratch import create_local_dataframe, materialize
from shelfindex.storage.tables import StoredTable
from shelfindex.streaming.arrivals import StreamJob

_LINE_KEY = ["file_id", "line_id"]


@dataclass(frozen=True)
class BasketRefresh(StreamJob):
    """Cleans only the files updated by a batch and recomputes baskets only for those files' months.

    A late line may change its file's price unit or supersede an earlier price, but it cannot affect another file.
    Cleaned prices are therefore stored per file as partial aggregates (monthly sums and counts) and merged by month.
    Each affected month is fully recomputed, because a change in a national price affects other stores' baskets.
    ``refreshed_months`` records the months refreshed by each batch.
    """

    max_segments: int = 8

    name = "basket_refresh"
    input_table = "price_lines"

    @property
    def lines(self) -> StoredTable:
        """The table of ingested basket lines. Each batch adds a segment per file; excess segments are compacted."""
        return self.table("basket_lines", "file_id", "segment")

    @property
    def sums(self) -> StoredTable:
        """The table of per-file aggregates from :func:`~shelfindex.operators.prices.file_sums`."""
        return self.table("file_sums", "file_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = cleaning.with_barcode(batch_df).filter(self.panel.in_basket)
        segment = lit(f"batch-{batch_id}")
        self.lines.replace_partitions(
            incoming_df.withColumn("segment", segment), is_dealt=True
        )
        file_ids_df = materialize_lookup(
            self.lines.read()
            .filter(col("segment") == segment)
            .select("file_id")
            .distinct()
        )
        layouts_df = month_layouts(self.panel.headers)
        months = collect_distinct_values(
            layouts_df.join(file_ids_df, "file_id"), "month"
        )
        self._clean(file_ids_df)

        is_affected = col("month").isin(months)
        sums_df = self.sums.read(
            layouts_df.filter(is_affected).select("file_id")
        ).filter(is_affected)
        baskets_df = self.panel.value_baskets(
            materialize(prices.monthly_prices(in_bounded_tasks(sums_df, STORE_KEY)))
        )
        get_basket_table(self.warehouse).replace_partitions(
            baskets_df.select(*BASKET_COLUMNS), months
        )
        log_records = [{"month": month, "batch_id": batch_id} for month in months]
        log_df = create_local_dataframe(
            self.panel.spark, log_records, "month string, batch_id int"
        )
        self.table("refreshed_months", "batch_id").replace_partitions(log_df)

    def result(self) -> DataFrame:
        return get_basket_table(self.warehouse).read()

    def _clean(self, file_ids_df: DataFrame) -> None:
        """Recompute and overwrite the sums of the given files from all their ingested lines."""
        folders = self.lines.folders_of(file_ids_df)
        lines_df = self.lines.read_folders(folders)
        files_df = (
            self.panel.tables["price_files"]
            .join(file_ids_df, "file_id", "left_semi")
            .drop("factor")
        )
        # An interrupted compaction leaves duplicates. Cleaning ignores them, but they would skew the anchor median.
        anchors_df = lines_df.filter(self.panel.is_anchor).dropDuplicates(_LINE_KEY)
        anchor_prices = self.panel.with_prices(anchors_df, files_df).anchor_prices()
        scaled = self.panel.with_prices(
            lines_df,
            scale.with_scale_factor(files_df, anchor_prices, self.panel.method),
        )
        self.sums.replace_partitions(
            prices.file_sums(scaled.clean_lines(basket_only=True)),
            file_ids_df,
            is_dealt=True,
        )
        self._merge_segments(folders)

    def _merge_segments(self, folders: list[str]) -> None:
        """Compact each file exceeding ``max_segments`` into one segment, and only then move the old ones to history."""
        spark, path = self.panel.spark, self.lines.path
        segments = {folder: filesystem.list_names(spark, folder) for folder in folders}
        if folders_to_compact := [
            folder
            for folder, names in segments.items()
            if len(names) > self.max_segments
        ]:
            compacted_df = self.lines.read_folders(folders_to_compact).dropDuplicates(
                _LINE_KEY
            )
            self.lines.replace_partitions(
                compacted_df.withColumn("segment", lit(f"merged-{uuid.uuid4().hex}"))
            )
            for segment_path in (
                f"{folder}/{name}"
                for folder in folders_to_compact
                for name in segments[folder]
            ):
                move_to_history(spark, path, segment_path.removeprefix(f"{path}/"))
