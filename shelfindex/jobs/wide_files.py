"""Compute store basket values directly from delivered wide-format price files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfindex.jobs.stored_baskets import store_baskets
from shelfindex.operators.cleaning import with_barcode
from shelfindex.operators.lookups import collect_reference_rows, materialize_lookup
from shelfindex.panel import Panel
from shelfindex.sources import csv_text, wide
from shelfindex.storage.scratch import cached, materialize, run_concurrently
from shelfindex.storage.versioned import VersionedTable
from shelfindex.storage.warehouse import Warehouse


def build_basket_panel(panel: Panel, warehouse: Warehouse, files: DataFrame) -> Panel:
    """Return the panel with prices from the given ``inbox_files`` rows, filtered to basket products at read time.

    Unusable files are recorded in the ``wide_files`` problem report.
    """
    barcodes = [product.product_id for product in collect_reference_rows(panel.basket)]
    with cached(wide.read_blocks(files, barcodes)) as blocks_df:
        basket_lines_df = with_barcode(wide.to_price_lines(blocks_df)).filter(
            panel.in_basket
        )
        price_lines_df, price_files_df, _ = run_concurrently(
            panel.spark,
            [
                lambda: materialize(basket_lines_df),
                lambda: materialize_lookup(wide.to_price_files(blocks_df, files)),
                lambda: warehouse.report_problems(
                    "wide_files", csv_text.find_skipped_members(blocks_df)
                ),
            ],
        )
    return panel.with_prices(price_lines_df, price_files_df)


def load_baskets_from_files(
    panel: Panel, warehouse: Warehouse, files: DataFrame
) -> VersionedTable:
    """Overwrite the files' months in the basket table and publish each file's scale factor to ``price_factors``."""
    basket_panel = build_basket_panel(panel, warehouse, files)
    warehouse.publish(
        "price_factors",
        basket_panel.basket_layouts.select(
            "file_path", "member_name", "factor"
        ).distinct(),
    )
    return store_baskets(basket_panel, warehouse)
