"""Load daily archives into a price table exactly once as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from shelfindex.columns import NO_MERCHANT
from shelfindex.operators.lookups import (
    broadcast_if_small,
    keep_first,
    materialize_lookup,
)
from shelfindex.sources import daily, inbox
from shelfindex.storage.scratch import cached, run_concurrently
from shelfindex.storage.tables import StoredTable
from shelfindex.streaming.arrivals import StreamJob


class ArchiveLoader(StreamJob):
    """Appends price rows from new archives, partitioned by day, and records corrupt archives in ``quarantine``.

    The checkpoint ensures that no batch is skipped, and the ``loaded`` ledger table prevents a
    redelivered path from being loaded twice.
    """

    name = "archive_loader"
    input_table = "inbox_files"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self.table("loaded", "batch_id")
        archives_df = self._new_archives(
            batch_df.filter(inbox.at(daily.FOLDER)), ledger, batch_id
        )
        with cached(daily.read_blocks(archives_df)) as blocks_df:
            outputs = {
                self.table("prices", "label", "batch_id"): daily.parse_product_rows(
                    blocks_df
                ),
                self.table("quarantine", "batch_id"): daily.find_corrupt_archives(
                    blocks_df
                ),
                ledger: archives_df.select("file_path"),
            }
            writes = (
                partial(
                    table.replace_partitions, df.withColumn("batch_id", lit(batch_id))
                )
                for table, df in outputs.items()
            )
            run_concurrently(self.panel.spark, writes)

    def _new_archives(
        self, incoming_df: DataFrame, ledger: StoredTable, batch_id: int
    ) -> DataFrame:
        """Return the earliest delivery of each path that no other batch has loaded.

        Duplicates are detected from the paths alone, so only the contents of duplicated archives are shuffled.
        """
        paths_df = incoming_df.groupBy("file_path").count()
        if ledger.exists():
            paths_df = paths_df.join(
                ledger.read().filter(col("batch_id") != batch_id),
                "file_path",
                "left_anti",
            )
        paths_df = materialize_lookup(paths_df)
        unique_df, duplicates_df = (
            incoming_df.join(
                broadcast_if_small(paths_df.filter(condition)), "file_path", "left_semi"
            )
            for condition in ("count = 1", "count > 1")
        )
        return unique_df.unionByName(
            keep_first(duplicates_df, ["file_path"], "arrived_at")
        )

    def result(self) -> DataFrame:
        return self.table("prices", "label", "batch_id").read().drop("batch_id")

    def summary(self) -> DataFrame:
        """Return load statistics per day and merchant."""
        return (
            self.result()
            .fillna(NO_MERCHANT, subset="merchant_id")
            .groupBy("label", "merchant_id")
            .agg(
                count_distinct("file_path").alias("n_archives"),
                count("*").alias("n_rows"),
                count_distinct("product_id").alias("n_products"),
                count_if(col("list_price") > 0).alias("n_priced"),
            )
        )
