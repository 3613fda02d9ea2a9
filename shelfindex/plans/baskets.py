"""Queries for store-level basket costs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfindex.jobs import importing, stored_baskets
from shelfindex.operators import baskets, dispersion, prices
from shelfindex.panel import Panel
from shelfindex.storage.scratch import materialize
from shelfindex.storage.versioned import VersionedTable
from shelfindex.storage.warehouse import Warehouse

FIRST_LOAD_AT = datetime(2024, 2, 15, tzinfo=timezone.utc)
RELOADED_SEMESTER = "2023B"


def basket_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket products, validated against the product master."""
    panel = Panel.open(spark, data_dir)
    return baskets.basket_composition(
        panel.basket, panel.product_dimension().filter(panel.in_basket)
    )


def national_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket product's national monthly price, used for imputation, and the basket cost at those prices."""
    return _compute_national_prices(Panel.open(spark, data_dir)).selectExpr(
        "product_id",
        "month",
        "n_stores",
        "national_price",
        "subtotal",
        "period_total AS month_total",
    )


def product_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket product's inflation rate and its contribution to the change in basket cost."""
    return baskets.product_inflation(
        _compute_national_prices(Panel.open(spark, data_dir))
    )


def store_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket cost per store and month, imputing missing prices with the national price."""
    return Panel.open(spark, data_dir).store_baskets().select(*baskets.BASKET_COLUMNS)


def imported_store_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import price lines by file and barcode, then compute basket costs, reading only pages with basket products."""
    return (
        _import_price_panel(spark, data_dir)
        .store_baskets()
        .select(*baskets.BASKET_COLUMNS)
    )


def imported_month_baskets(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Import price lines, then compute basket costs for one month (default: latest) from only its file partitions."""
    return (
        _import_price_panel(spark, data_dir)
        .month_baskets(month)
        .select(*baskets.BASKET_COLUMNS)
    )


def file_price_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file partial aggregates (price sum and count) for the monthly mean per store and basket product."""
    return prices.file_sums(Panel.open(spark, data_dir).clean_lines(basket_only=True))


def store_basket_own_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's basket cost without imputation and its share of the full cost."""
    return baskets.own_price_share(Panel.open(spark, data_dir).store_baskets())


def basket_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-level line items of each store's basket."""
    panel = Panel.open(spark, data_dir)
    return baskets.line_items(panel.own_prices, panel.basket, panel.method)


def category_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket category's monthly cost, share of the total and cost change."""
    return baskets.category_costs(basket_line_items(spark, data_dir))


def basket_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly dispersion of basket costs across stores."""
    totals = materialize(
        Panel.open(spark, data_dir).store_baskets().select("month", "basket_total")
    )
    return dispersion.basket_statistics(totals).drop(
        "min_basket", "max_basket", "p10", "p90"
    )


def month_summary(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Summarise basket costs for one month (default: latest)."""
    return dispersion.month_summaries(Panel.open(spark, data_dir).month_baskets(month))


def basket_table_replace(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = FIRST_LOAD_AT,
    semester: str = RELOADED_SEMESTER,
) -> DataFrame:
    """Return the semester table after an initial load and a reload of one semester with late-arriving files."""
    return _reload_basket_table(spark, data_dir, first_load_at, semester).read()


def basket_revisions(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = FIRST_LOAD_AT,
    semester: str = RELOADED_SEMESTER,
) -> DataFrame:
    """Compare each stored basket in the table versions before and after a semester reload with late-arriving files."""
    return stored_baskets.get_latest_changes(
        _reload_basket_table(spark, data_dir, first_load_at, semester)
    )


def _reload_basket_table(
    spark: SparkSession, data_dir: str, first_load_at: datetime, semester: str
) -> VersionedTable:
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "semester-baskets")
    stored_baskets.load_semesters(
        panel, warehouse, load_no=1, arrived_before=first_load_at
    )
    return stored_baskets.load_semesters(panel, warehouse, load_no=2, semester=semester)


def _import_price_panel(spark: SparkSession, data_dir: str) -> Panel:
    return importing.import_price_tables(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "imported-prices")
    )


def _compute_national_prices(panel: Panel) -> DataFrame:
    return baskets.national_prices(panel.monthly_prices(basket_only=True), panel.basket)
