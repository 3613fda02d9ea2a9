"""Views of the cleaned prices. ``cleaned`` is the output of :func:`~shelfindex.operators.cleaning.clean_lines`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    lag,
    max_by,
    row_number,
    when,
)

from shelfindex.columns import STORE_KEY
from shelfindex.functions.ratios import MONEY_TOLERANCE, percent_change
from shelfindex.operators.cleaning import LISTING_KEY, unpivot_by_day
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import materialize

# Prices that differ by more than half a cent count as a conflict.
CONFLICT_TOLERANCE = 0.005


def file_sums(cleaned: DataFrame) -> DataFrame:
    """Sum ``price_sum`` and ``n_prices`` per file, store, product and month. The sums are additive across files."""
    return cleaned.groupBy(*LISTING_KEY, "month").agg(
        *(F.sum(name).alias(name) for name in ("price_sum", "n_prices"))
    )


def monthly_prices(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``mean_price`` per store, product and month.

    Also accepts the output of :func:`file_sums`. A day reported in two files counts twice.
    """
    return cleaned.groupBy(*by, *STORE_KEY, "product_id", "month").agg(
        expr("sum(price_sum) / sum(n_prices) AS mean_price"),
        expr("sum(n_prices) AS n_prices"),
    )


def daily_prices(cleaned: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute ``mean_price`` per store, product and day, averaged over the files that report the day.

    Few lines share a day with a line of another file, and their day bitmasks identify them. Only those are
    shuffled at daily grain; the rest are stored in wide format and just unpivoted on read.
    """
    listing_window = Window.partitionBy(*STORE_KEY, "product_id", "month")
    overlaps = F.sum("n_prices").over(listing_window) > bit_count(
        bit_or("priced_days").over(listing_window)
    )
    wide = materialize(
        cleaned.select(
            *LISTING_KEY, "month", "layout_no", "prices", overlaps.alias("overlaps")
        )
    )
    key = [*STORE_KEY, "product_id", "price_date"]
    daily = unpivot_by_day(wide, layouts)
    averaged = (
        daily.filter(col("overlaps"))
        .groupBy(*key)
        .agg(avg("price").alias("mean_price"))
    )
    return (
        daily.filter(~col("overlaps"))
        .selectExpr(*key, "price AS mean_price")
        .unionByName(averaged)
    )


def price_changes(monthly: DataFrame) -> DataFrame:
    """Return each monthly price with its percent change since the store last priced the product, across any gap."""
    history_window = Window.partitionBy(*STORE_KEY, "product_id").orderBy("month")
    price = col("mean_price")
    change = _price_change(lag(price).over(history_window), price)
    return monthly.select(
        *STORE_KEY,
        "product_id",
        "month",
        price,
        lag("month").over(history_window).alias("previous_month"),
        change.alias("change_pct"),
    )


def wholesale_gaps(monthly: DataFrame, in_basket: Column) -> DataFrame:
    """Compare wholesale and retail store counts and mean prices per product and month, split by ``is_wholesale``."""
    aggs = []
    for channel, in_channel in {
        "wholesale": col("is_wholesale"),
        "retail": ~col("is_wholesale"),
    }.items():
        price = when(in_channel, col("mean_price"))
        aggs += [
            count(price).alias(f"n_{channel}_stores"),
            avg(price).alias(f"{channel}_price"),
        ]
    channel_stats = (
        monthly.withColumn("in_basket", in_basket)
        .groupBy("product_id", "month", "in_basket")
        .agg(*aggs)
    )
    return channel_stats.withColumn(
        "gap_pct", _price_change(col("retail_price"), col("wholesale_price"))
    )


def _price_change(before: Column, after: Column) -> Column:
    """Return the percent change, or exactly 0 if the amounts differ only by floating-point summation error."""
    return when(F.abs(after - before) < MONEY_TOLERANCE, 0.0).otherwise(
        percent_change(before, after)
    )


def find_overlapping_days(headers: DataFrame) -> DataFrame:
    """Return (``file_id``, ``price_date``) pairs for days in multiple files, with each file's ``arrival_no`` by day."""
    day_window = Window.partitionBy("price_date")
    return (
        headers.withColumn(
            "price_date", explode(array_distinct(array_compact("dates")))
        )
        .select(
            "file_id",
            "price_date",
            row_number()
            .over(day_window.orderBy("arrived_at", "file_id"))
            .alias("arrival_no"),
            count("*").over(day_window).alias("n_files"),
        )
        .filter("n_files > 1")
        .drop("n_files")
    )


def cross_file_conflicts(prices: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the price range, conflict flag and latest price for each store, product and day in multiple files.

    ``shared`` comes from :func:`find_overlapping_days`; other days cannot conflict and are not shuffled.
    """
    return (
        prices.join(broadcast_if_small(shared), ["file_id", "price_date"])
        .groupBy(*STORE_KEY, "product_id", "price_date")
        .agg(
            count("*").alias("n_files"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.max("price") - F.min("price") > CONFLICT_TOLERANCE).alias("is_conflict"),
            max_by("file_id", "arrival_no").alias("latest_file_id"),
            max_by("price", "arrival_no").alias("latest_price"),
        )
        .filter("n_files > 1")
    )
