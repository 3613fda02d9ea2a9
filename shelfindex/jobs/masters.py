"""Import the master and index workbooks and publish the store dimension."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfindex.columns import STORE_KEY
from shelfindex.operators.stores import STORE_ATTRIBUTES, rejection_reason
from shelfindex.panel import Panel
from shelfindex.sources import index_workbooks, workbooks
from shelfindex.storage.scratch import cached, run_concurrently
from shelfindex.storage.warehouse import Warehouse


def import_store_workbooks(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the conformed rows of the store workbooks in ``files``."""
    blocks_df = workbooks.read_master_blocks(files, workbooks.STORE_SHEET)
    return _conform_and_publish(
        "store_sheets", blocks_df, workbooks.store_rows, warehouse
    )


def import_product_workbooks(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the conformed rows of the product workbooks in ``files``."""
    blocks_df = workbooks.read_master_blocks(files, workbooks.PRODUCT_SHEET)
    return _conform_and_publish(
        "product_sheets", blocks_df, workbooks.product_rows, warehouse
    )


def import_index_workbooks(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return monthly index levels per division from any number of official index workbooks."""

    def conform(blocks_df: DataFrame) -> DataFrame:
        return index_workbooks.levels(blocks_df).select(
            "file_path", "month", "division", "role", "level"
        )

    return _conform_and_publish(
        "index_levels", index_workbooks.read_blocks(files), conform, warehouse
    )


def publish_store_dimension(panel: Panel, warehouse: Warehouse) -> DataFrame:
    """Write and return the store dimension, and report rejected store master rows."""
    validation_df = panel.labelled_stores().select(
        "row_id", *STORE_KEY, rejection_reason().alias("problem")
    )
    rejected_df = validation_df.dropna(subset="problem")
    return _publish(
        "store_dimension",
        panel.store_dimension("row_id", *STORE_ATTRIBUTES),
        rejected_df,
        warehouse,
    )


def _conform_and_publish(
    name: str,
    blocks_df: DataFrame,
    conform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    with cached(blocks_df):
        return _publish(
            name, conform(blocks_df), workbooks.problems(blocks_df), warehouse
        )


def _publish(
    name: str, df: DataFrame, problems_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    published_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.publish(name, df),
            lambda: warehouse.report_problems(name, problems_df),
        ],
    )
    return published_df
