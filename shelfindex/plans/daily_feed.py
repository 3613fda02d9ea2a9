"""Queries over the extracted daily feed: enrichment, the product universe and coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfindex.jobs import daily_baskets, daily_offers, full_report
from shelfindex.operators import coverage, feed
from shelfindex.operators.stores import STORE_ATTRIBUTES
from shelfindex.panel import Panel
from shelfindex.storage.warehouse import Warehouse


def enrich_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the feed's supermarket rows with product and store attributes."""
    panel = Panel.open(spark, data_dir)
    daily_prices = panel.daily_feed().drop(
        "wording", "received_at", "promo_price", "promo_terms"
    )
    return feed.enrich(
        daily_prices, panel.product_lookup(), panel.store_lookup(*STORE_ATTRIBUTES)
    )


def master_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the feed matches the product and store masters, per day and merchant."""
    panel = Panel.open(spark, data_dir)
    return feed.match_audit(
        panel.daily_feed(), panel.product_lookup(), panel.store_lookup("province")
    )


def daily_province_basket_job(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Compute and rank province basket costs for one day of the feed (default: every day)."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "daily-baskets")
    return daily_baskets.rank_provinces(panel, warehouse, day).read()


def daily_offers_job(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Publish offer prices, terms and discounts with product and store attributes for one day (default: every day)."""
    return daily_offers.publish_offers(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "offers"), day
    ).read()


def product_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each barcode's observation count, most frequent description and coverage."""
    panel = Panel.open(spark, data_dir)
    products = _compute_product_reach(panel).join(
        coverage.most_frequent_descriptions(panel.daily_feed()), "product_id", "left"
    )
    return coverage.describe_products(products, panel.product_lookup())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently reported products."""
    panel = Panel.open(spark, data_dir)
    return coverage.top_products(panel.daily_feed(), panel.product_dimension())


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all products, basket products and products with near-complete coverage."""
    panel = Panel.open(spark, data_dir)
    return coverage.universe_summary(_compute_product_reach(panel), panel.in_basket)


def province_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's products, chains and rows per province."""
    panel = Panel.open(spark, data_dir)
    return coverage.province_coverage(panel.daily_feed(), _stores(panel))


def chain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products, basket products, stores and provinces per chain."""
    panel = Panel.open(spark, data_dir)
    return coverage.chain_coverage(panel.daily_feed(), _stores(panel), panel.in_basket)


def chain_province_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presence and store count per chain and province, and write both as wide matrices."""
    return full_report.publish_chain_matrices(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "matrices")
    )


def _stores(panel: Panel) -> DataFrame:
    return panel.store_lookup("province", "chain")


def _compute_product_reach(panel: Panel) -> DataFrame:
    return coverage.product_reach(panel.daily_feed(), _stores(panel))
