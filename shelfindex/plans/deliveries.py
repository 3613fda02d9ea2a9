"""Queries over delivered files: archives, CSV text, workbooks and the file listing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shelfindex.jobs import daily_archives, importing, masters, wide_files
from shelfindex.operators import series
from shelfindex.operators.lookups import collect_reference_rows
from shelfindex.operators.stores import STORE_ATTRIBUTES
from shelfindex.panel import Panel
from shelfindex.sources import csv_text, daily, inbox, listing, wide, workbooks
from shelfindex.sources.catalog import Catalog
from shelfindex.storage.bundles import KeyedBundles
from shelfindex.storage.scratch import materialize
from shelfindex.storage.warehouse import Warehouse


def scan_nested_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files in the daily archives, reporting corrupt archives as rows instead of raising."""
    return daily.list_members(_read_inbox_files(spark, data_dir, daily.FOLDER))


def scan_mixed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily archives' CSV rows as text, regardless of dialect, and report skipped input."""
    blocks = materialize(
        daily.read_blocks(_read_inbox_files(spark, data_dir, daily.FOLDER))
    )
    Warehouse.fresh(spark, "csv-scan").report_problems(
        "csv_files", csv_text.find_read_errors(blocks)
    )
    return csv_text.parse_text_rows(blocks)


def route_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each extracted CSV file to the product, store or merchant table and return its destination."""
    return daily_archives.route_archive_members(
        _read_inbox_files(spark, data_dir, daily.FOLDER),
        Warehouse.fresh(spark, "routing"),
    )


def ingest_daily_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price lists from all daily archives into one typed table."""
    table = daily_archives.load_products(
        _read_inbox_files(spark, data_dir, daily.FOLDER),
        Warehouse.fresh(spark, "daily-prices"),
    )
    return (
        table.read()
        .drop("label", "archive")
        .withColumnRenamed("wording", "description")
    )


def ingest_daily_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct store rows for each day."""
    return _load_directories(spark, data_dir).table(daily.STORES).read()


def ingest_daily_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct merchant and banner rows for each day."""
    return _load_directories(spark, data_dir).table(daily.MERCHANTS).read()


def imported_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the daily archives partitioned by day and read them back as a feed with row IDs in arrival order."""
    warehouse = Warehouse.fresh(spark, "daily-feed")
    importing.import_daily_feed(_read_inbox_files(spark, data_dir), warehouse)
    return importing.read_imported_tables(warehouse)["daily_prices"].drop(
        "archive", "list_no"
    )


def daily_archive_job(
    spark: SparkSession,
    data_dir: str,
    source: str = daily.FOLDER,
    label: str | None = None,
) -> DataFrame:
    """Extract and enrich one daily archive or a folder of archives, and return a report for each."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "daily-archives")
    return daily_archives.process_archives(
        panel, warehouse, _read_inbox_files(spark, data_dir, source), label
    )


def product_universe_job(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Export all listed products with their descriptions and coverage for one day (default: every day)."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "universe")
    exports = daily_archives.export_product_coverage(
        panel, warehouse, _read_inbox_files(spark, data_dir, daily.FOLDER), day
    )
    return exports.table("products").read()


def scan_wide_prices(
    spark: SparkSession, data_dir: str, barcodes: Collection[str] = ()
) -> DataFrame:
    """Unpivot delivered wide files to one row per price, optionally filtered by barcode. Skipped files are reported."""
    files = _read_inbox_files(spark, data_dir, wide.FOLDER)
    if barcodes:
        validation_blocks = blocks = materialize(wide.read_blocks(files, barcodes))
    else:
        validation_blocks = wide.read_blocks(files, with_text=False)
        blocks = wide.read_blocks(files)
    Warehouse.fresh(spark, "wide-scan").report_problems(
        "wide_files", csv_text.find_skipped_members(validation_blocks)
    )
    return wide.unpivot_price_rows(blocks, barcodes)


def scan_basket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw basket product prices from the delivered wide files, pushing the barcode filter down to the reader."""
    barcodes = [
        item.ean
        for item in collect_reference_rows(Catalog(spark, data_dir)["basket_items"])
    ]
    prices = scan_wide_prices(spark, data_dir, barcodes)
    return prices if barcodes else prices.limit(0)


def archive_basket_job(
    spark: SparkSession, data_dir: str, source: str = wide.FOLDER
) -> DataFrame:
    """Load store baskets directly from a delivered archive, folder or single compressed file."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "archive-baskets")
    return wide_files.load_baskets_from_files(
        panel, warehouse, _read_inbox_files(spark, data_dir, source)
    ).read()


def scan_workbooks(
    spark: SparkSession, data_dir: str, sheet_name: str | None = None
) -> DataFrame:
    """Read the cells of all workbooks, optionally filtered by sheet name. Unreadable workbooks are reported."""
    blocks = materialize(
        workbooks.filter_by_sheet(
            workbooks.read_blocks(_read_inbox_files(spark, data_dir)), sheet_name
        )
    )
    Warehouse.fresh(spark, "workbook-scan").report_problems(
        "workbooks", workbooks.problems(blocks)
    )
    return workbooks.cells(blocks)


def ingest_store_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store master workbooks and conform them to one typed schema."""
    return masters.import_store_workbooks(
        _read_inbox_files(spark, data_dir), Warehouse.fresh(spark, "store-sheets")
    )


def ingest_product_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product master workbooks and conform them to one schema with normalised barcodes."""
    return masters.import_product_workbooks(
        _read_inbox_files(spark, data_dir), Warehouse.fresh(spark, "product-sheets")
    )


def workbook_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from the delivered workbooks, using the latest valid delivery for each store."""
    return _with_delivered_store_master(Panel.open(spark, data_dir)).store_dimension(
        *STORE_ATTRIBUTES
    )


def delivered_national_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national series from delivered files only: prices from the archives, stores from the workbooks."""
    panel = _with_delivered_store_master(Panel.open(spark, data_dir))
    warehouse = Warehouse.fresh(spark, "delivered-series")
    national_baskets = wide_files.build_basket_panel(
        panel, warehouse, _read_inbox_files(spark, data_dir, wide.FOLDER)
    ).national_baskets()
    return series.with_pct_change(national_baskets, "national_value")


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read errors and affected files per sender and delivery type."""
    daily_blocks = daily.read_blocks(_read_inbox_files(spark, data_dir, daily.FOLDER))
    wide_blocks = wide.read_blocks(_read_inbox_files(spark, data_dir, wide.FOLDER))
    csv_errors = csv_text.find_read_errors(
        daily_blocks.unionByName(wide_blocks, allowMissingColumns=True)
    )
    workbook_errors = workbooks.problems(
        workbooks.read_blocks(_read_inbox_files(spark, data_dir))
    )
    return inbox.count_errors_by_sender(
        csv_errors.unionByName(workbook_errors, allowMissingColumns=True)
    )


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's months, inferred from file names, and whether both half-month files are present."""
    return listing.source_inventory(Catalog(spark, data_dir)["price_files"])


def select_month_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source archive for each expected month and flag whether the month can be processed."""
    files = Catalog(spark, data_dir)["price_files"]
    return listing.select_month_sources(files, listing.list_due_months(files))


def _read_inbox_files(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    files = Catalog(spark, data_dir)["inbox_files"]
    return files if source is None else files.filter(inbox.at(source))


def _load_directories(spark: SparkSession, data_dir: str) -> KeyedBundles:
    return daily_archives.load_store_and_merchant_tables(
        _read_inbox_files(spark, data_dir, daily.FOLDER),
        Warehouse.fresh(spark, "directories"),
    )


def _with_delivered_store_master(panel: Panel) -> Panel:
    files = panel.tables["inbox_files"]
    sheet = workbooks.STORE_SHEET
    store_master = workbooks.as_input_table(
        workbooks.read_master_blocks(files, sheet), files, sheet
    )
    return panel.replacing(store_master=materialize(store_master))
