"""Monitor the daily feed for reporting stores, basket coverage and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    size,
    when,
)

from shelfindex.columns import STORE_KEY
from shelfindex.functions.dates import utc_date
from shelfindex.functions.text import has_store_key
from shelfindex.operators import feed
from shelfindex.operators.lookups import collect_distinct_values
from shelfindex.streaming.arrivals import StreamJob


class FeedMonitor(StreamJob):
    """Maintains exact counts per day and merchant.

    Each batch is pre-aggregated to one row per store and day, with a set of priced barcodes bounded by
    the basket size. Only the days in the batch are then recomputed from these partial aggregates.
    """

    name = "feed_monitor"
    input_table = "daily_prices"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_table = self.table("store_tallies", "price_date", "batch_id")
        counts_table.replace_partitions(
            self._tally(batch_df).withColumn("batch_id", lit(batch_id))
        )
        affected_dates = collect_distinct_values(
            counts_table.read().filter(col("batch_id") == batch_id), "price_date"
        )
        self.table("coverage", "price_date").replace_partitions(
            self._coverage(counts_table.read(affected_dates))
        )

    def result(self) -> DataFrame:
        return self.table("coverage", "price_date").read()

    def _tally(self, batch_df: DataFrame) -> DataFrame:
        is_priced = self.panel.in_basket & (
            col("list_price") >= self.panel.method.price_floor
        )
        return (
            feed.cast_feed_columns(batch_df)
            .filter(has_store_key() & ~self.panel.is_excluded)
            .withColumn("priced", when(is_priced, col("product_id")))
            .groupBy("price_date", *STORE_KEY)
            .agg(
                count("*").alias("n_rows"),
                count_if(utc_date("received_at") > col("price_date")).alias("n_late"),
                collect_set("priced").alias("priced"),
            )
        )

    def _coverage(self, counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_late")]
        n_priced = size(array_distinct(flatten(collect_list("priced"))))
        return (
            counts_df.groupBy("price_date", *STORE_KEY)
            .agg(*sum_exprs, n_priced.alias("n_priced"))
            .groupBy("price_date", "merchant_id")
            .agg(
                *sum_exprs,
                count("*").alias("n_stores"),
                count_if(col("n_priced") >= self.panel.method.min_own_products).alias(
                    "n_basket_stores"
                ),
            )
        )
