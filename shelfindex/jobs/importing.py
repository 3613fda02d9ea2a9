"""Ingest a folder of delivered files into the input tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from shelfindex.operators import cleaning, scale
from shelfindex.operators.lookups import materialize_lookup
from shelfindex.panel import Panel
from shelfindex.sources import (
    csv_text,
    daily,
    geojson,
    inbox,
    index_workbooks,
    wide,
    workbooks,
)
from shelfindex.sources.catalog import SCHEMAS
from shelfindex.storage.archive_folders import ArchivePartitioner
from shelfindex.storage.scratch import cached
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.warehouse import Warehouse

JOB = "import"
# One row per imported daily archive, used to derive row IDs for the daily feed.
_ARCHIVES_TABLE = "daily_archives"
_ARCHIVE_PARTITION_COLUMNS = ["fecha", "archive"]
_PARTITION_COLUMNS = {
    "price_lines": ["file_id"],
    "price_files": ["file_id"],
    "daily_prices": _ARCHIVE_PARTITION_COLUMNS,
    _ARCHIVES_TABLE: _ARCHIVE_PARTITION_COLUMNS,
}
_CLUSTER_COLUMNS = {"price_lines": ("product_id",), "daily_prices": ("file_path",)}
_MASTER_SHEETS = {
    "store_master": workbooks.STORE_SHEET,
    "product_master": workbooks.PRODUCT_SHEET,
}


def read_imported_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the imported input tables by name, for use with :meth:`Panel.replacing`."""
    stored_tables = {
        name: _get_input_table(warehouse, name) for name in (*SCHEMAS, _ARCHIVES_TABLE)
    }
    tables = {
        name: table.read() for name, table in stored_tables.items() if table.exists()
    }
    feed_df = tables.pop("daily_prices", None)
    archives_df = tables.pop(_ARCHIVES_TABLE, None)
    return (
        tables
        if archives_df is None
        else {**tables, "daily_prices": daily.with_row_ids(feed_df, archives_df)}
    )


def import_prices(
    panel: Panel, warehouse: Warehouse, source: str = wide.FOLDER
) -> None:
    """Load the inbox's wide files at ``source`` into ``price_lines`` and ``price_files``, overwriting on re-import."""
    files = panel.tables["inbox_files"].filter(inbox.at(source))
    with warehouse.run_log.running(JOB, [source]) as run, cached(
        wide.read_blocks(files)
    ) as blocks_df:
        price_files_df = materialize_lookup(wide.to_price_files(blocks_df, files))
        import_price_tables(
            panel.with_prices(wide.to_price_lines(blocks_df), price_files_df), warehouse
        )
        warehouse.report_problems(
            "wide_files", csv_text.find_skipped_members(blocks_df)
        )
        run.outputs = [
            _get_input_table(warehouse, name).path
            for name in ("price_lines", "price_files")
        ]


def import_price_tables(panel: Panel, warehouse: Warehouse) -> Panel:
    """Write the panel's price tables in a read-optimised layout and return a panel over all imported files.

    Lines are partitioned by file, so a job on one month or period can prune the other partitions. They are
    clustered by normalised barcode, so basket jobs skip the data pages of other products. Lines are written
    first and only become visible once the file listing is written. The listing stores each file's price ``factor``.
    """
    lines_table = _get_input_table(warehouse, "price_lines")
    files_table = _get_input_table(warehouse, "price_files")
    null_source_cols = {
        name: lit(None).cast("string") for name in ("file_path", "member_name")
    }
    files_df = panel.tables["price_files"].drop("factor")
    files_df = (
        files_df
        if "file_path" in files_df.columns
        else files_df.withColumns(null_source_cols)
    )
    lines_table.replace_partitions(
        cleaning.with_barcode(panel.tables["price_lines"]), files_df.select("file_id")
    )
    imported_panel = panel.with_prices(
        lines_table.read(files_df.select("file_id")), files_df
    )
    files_table.replace_partitions(
        scale.with_scale_factor(files_df, imported_panel.anchor_prices(), panel.method)
    )
    return panel.with_prices(lines_table.read(), files_table.read())


def import_daily_feed(
    files: DataFrame, warehouse: Warehouse, source: str = daily.FOLDER
) -> None:
    """Overwrite the ``daily_prices`` partitions of the archives at ``source``, leaving other archives unchanged."""
    archives_df = files.filter(inbox.at(source))
    undated_df = archives_df.filter(daily.archive_day().isNull()).selectExpr(
        "file_path", "'not_named_after_a_day' AS problem"
    )
    with warehouse.run_log.running(JOB, [source]) as run, cached(
        daily.read_blocks(archives_df)
    ) as blocks_df:
        dated_df = materialize_lookup(daily.select_dated_archives(archives_df))
        price_lists_df = materialize_lookup(
            daily.number_price_lists(blocks_df, dated_df)
        )
        partitioner = ArchivePartitioner.of(
            archives_df, daily.archive_day().alias("fecha")
        )
        counts_df = price_lists_df.groupBy(*dated_df.columns).agg(
            count("*").alias("n_lists")
        )
        tables = {
            "daily_prices": daily.extract_raw_price_rows(blocks_df, price_lists_df),
            _ARCHIVES_TABLE: counts_df,
        }
        for name, df in tables.items():
            partitioner.replace(_get_input_table(warehouse, name), df)
        skipped_df = csv_text.find_skipped_members(blocks_df).unionByName(
            undated_df, allowMissingColumns=True
        )
        warehouse.report_problems("daily_files", skipped_df)
        run.outputs = [_get_input_table(warehouse, name).path for name in tables]


def import_sheets(files: DataFrame, warehouse: Warehouse) -> list[str]:
    """Overwrite each master or official index table that has a valid workbook, and return the table names."""
    imported_names = []

    def import_table(
        name: str, blocks_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        with cached(blocks_df):
            warehouse.report_problems(name, workbooks.problems(blocks_df))
            valid_df = blocks_df.filter("problem IS NULL")
            if not valid_df.isEmpty():
                _get_input_table(warehouse, name).overwrite(transform(valid_df))
                imported_names.append(name)

    for name, sheet in _MASTER_SHEETS.items():
        import_table(
            name,
            workbooks.read_master_blocks(files, sheet),
            partial(workbooks.as_input_table, files=files, sheet=sheet),
        )
    cpi_files_df = index_workbooks.among(files)
    blocks_df = index_workbooks.read_blocks(cpi_files_df, needs_headline=True)
    import_table(
        "cpi_sheet",
        blocks_df,
        lambda df: index_workbooks.to_cpi_sheet(
            index_workbooks.levels(df), cpi_files_df
        ),
    )
    return imported_names


def import_shapes(warehouse: Warehouse, path: str) -> None:
    """Overwrite ``province_shapes`` with the features of a GeoJSON file."""
    _get_input_table(warehouse, "province_shapes").overwrite(
        geojson.read_feature_collection(warehouse.spark, path)
    )


def _get_input_table(warehouse: Warehouse, name: str) -> StoredTable:
    return warehouse.table(
        f"inputs/{name}",
        *_PARTITION_COLUMNS.get(name, []),
        cluster_by=_CLUSTER_COLUMNS.get(name, ()),
    )
