"""Queries over the prices of all products in the wide files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfindex.jobs import full_report
from shelfindex.operators import cleaning, coverage, prices, scale, sketches
from shelfindex.operators.layouts import month_layouts
from shelfindex.operators.lookups import is_in_table, materialize_lookup
from shelfindex.panel import Panel
from shelfindex.sources import listing
from shelfindex.storage.scratch import materialize
from shelfindex.storage.warehouse import Warehouse


def unpivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide price lines to one typed row per day with a valid raw price."""
    panel = Panel.open(spark, data_dir)
    return cleaning.unpivot_prices(panel.lines, panel.headers)


def detect_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's median anchor price and the price unit inferred from it. Warn when the unit is uncertain."""
    panel = Panel.open(spark, data_dir)
    report = materialize(
        scale.scale_report(
            panel.anchor_prices(), panel.headers.select("file_id"), panel.method
        )
    )
    Warehouse.fresh(spark, "price-units").report_problems(
        "price_units", report.dropna(subset="problem")
    )
    return report.drop("problem")


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily supermarket prices in pesos, deduplicated to the last price per file, store, product and day."""
    return Panel.open(spark, data_dir).clean_prices().drop("month")


def monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per store, product and month."""
    return Panel.open(spark, data_dir).monthly_prices()


def monthly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month price change per store and product."""
    return prices.price_changes(Panel.open(spark, data_dir).monthly_prices())


def assortment_inflation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a chained monthly price index for all products, overall and per department."""
    return full_report.publish_assortment_index(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "assortment-index")
    )


def wholesale_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wholesale and retail stores and prices per product and month to decide whether to use wholesale files."""
    panel = Panel.open(spark, data_dir)
    channel_panel = panel.replacing(
        price_files=listing.with_channel(panel.tables["price_files"])
    )
    return prices.wholesale_gaps(
        channel_panel.monthly_prices(by=["is_wholesale"]), channel_panel.in_basket
    )


def price_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file, report the records dropped at each cleaning stage and the records retained."""
    panel = Panel.open(spark, data_dir)
    return cleaning.cleaning_audit(
        panel.lines, panel.layouts, panel.is_excluded, panel.method
    )


def cross_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (store, product, day) keys reported by multiple files, reading only files with overlapping days."""
    panel = Panel.open(spark, data_dir)
    overlapping_days = materialize_lookup(prices.find_overlapping_days(panel.headers))
    overlap_panel = panel.of_files(
        panel.tables["price_files"].filter(is_in_table("file_id", overlapping_days))
    )
    return prices.cross_file_conflicts(overlap_panel.clean_prices(), overlapping_days)


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and stores with an observed price per basket product and month."""
    panel = Panel.open(spark, data_dir)
    return coverage.temporal_coverage(panel.clean_lines(basket_only=True), panel.basket)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of the full cleaned price history."""
    panel = Panel.open(spark, data_dir)
    return coverage.dataset_profile(
        panel.clean_lines(), panel.store_lookup("province", "chain")
    )


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, store and listing counts per merchant and month from stored sketches."""
    panel = Panel.open(spark, data_dir)
    lines = cleaning.priced_lines(panel.lines, month_layouts(panel.headers)).filter(
        ~panel.is_excluded
    )
    stored_sketches = Warehouse.fresh(spark, "assortment").publish(
        "assortment_sketches", sketches.assortment_sketches(lines)
    )
    return sketches.assortment_counts(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate shelf price quantiles per product and month."""
    return sketches.price_quantiles(Panel.open(spark, data_dir).clean_prices())
