"""Read spreadsheet workbooks as cells and conform the master sheets to fixed schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    map_keys,
    map_values,
    transform,
    translate,
    try_element_at,
    when,
)

from shelfindex.columns import RAW_STORE_KEY, with_columns_evaluated_once
from shelfindex.functions.delimited import (
    NamePredicate,
    name_contains_any,
    field_at,
    normalize_header_names,
    named,
    find_header_position,
)
from shelfindex.functions.text import parse_store_key, to_barcode, to_number
from shelfindex.operators.lookups import broadcast_if_small, materialize_lookup
from shelfindex.operators.ordering import ordered_slices, with_rank
from shelfindex.operators.products import PRODUCT_ATTRIBUTES
from shelfindex.sources import inbox, xlsx
from shelfindex.storage.scratch import materialize


@dataclass(frozen=True)
class MasterSheetSpec:
    """Specification of a master workbook: its file name and a header predicate for each column in its first sheet."""

    file_name: str
    columns: Mapping[str, NamePredicate]
    required: Sequence[str]

    def among(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to the workbooks matching this spec's file name."""
        return files.filter(col("file_path").endswith(f"/{self.file_name}"))


STORE_SHEET = MasterSheetSpec(
    "sucursales.xlsx",
    {
        **{name: named(name) for name in RAW_STORE_KEY},
        "sucursales_nombre": named("sucursales_nombre"),
        "sucursales_tipo": name_contains_any("tipo"),
        "sucursales_latitud": named("lat", "latitud", "sucursales_latitud"),
        "sucursales_longitud": named("lng", "longitud", "sucursales_longitud"),
        "provincia": name_contains_any("provincia"),
        "localidad_nombre": named("localidad_nombre"),
        "barrio": named("barrio"),
    },
    required=RAW_STORE_KEY,
)
PRODUCT_SHEET = MasterSheetSpec(
    "productos.xlsx",
    {
        "ean": name_contains_any("ean", "id_producto"),
        **{name: named(name) for name in PRODUCT_ATTRIBUTES.values()},
    },
    required=["ean"],
)


def read_blocks(
    files: DataFrame, rows_per_block: int = xlsx.ROWS_PER_BLOCK
) -> DataFrame:
    """Read the workbooks in ``files`` as blocks of rows. An unreadable workbook yields one row with ``problem`` set."""
    n_tasks = inbox.estimate_task_count(files)
    workbooks = files.filter(col("file_path").endswith(".xlsx")).repartition(
        n_tasks, "file_path"
    )
    blocks = inbox.decode(
        workbooks,
        xlsx.workbook,
        xlsx.BLOCK_SCHEMA,
        batch_records=8,
        rows_per_block=rows_per_block,
    )
    return blocks.repartition(n_tasks, "file_path", "sheet_no", "block_no")


def filter_by_sheet(blocks: DataFrame, sheet_name: str | None) -> DataFrame:
    """Filter blocks by sheet name, if given. Blocks with a ``problem`` are always kept."""
    return (
        blocks
        if sheet_name is None
        else blocks.filter((col("sheet_name") == sheet_name) | isnotnull("problem"))
    )


def cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-empty cell."""
    return (
        blocks.select("*", inline("rows"))
        .select("*", explode("fields").alias("column_no", "cell_text"))
        .select(
            "file_path", "sheet_no", "row_no", "column_no", "sheet_name", "cell_text"
        )
    )


def problems(blocks: DataFrame) -> DataFrame:
    """Return one row per workbook that is unreadable or missing a required column."""
    return blocks.filter("block_no = 0 AND problem IS NOT NULL").select(
        "file_path", "problem", "detail"
    )


def read_master_blocks(files: DataFrame, spec: MasterSheetSpec) -> DataFrame:
    """Read the first sheet of each workbook matching ``spec``, adding each column's position as ``<name>_at``.

    A sheet missing a required column is flagged with a ``problem``, but its rows remain readable.
    """
    blocks = read_blocks(spec.among(files))
    header = transform(
        normalize_header_names(map_values("first_row")),
        lambda name: translate(name, " ", "_"),
    )
    first_sheets = with_columns_evaluated_once(
        blocks.filter("sheet_no = 1 OR problem IS NOT NULL"), header=header
    )
    column_numbers = map_keys("first_row")
    positions = {
        f"{name}_at": try_element_at(column_numbers, find_header_position(predicate))
        for name, predicate in spec.columns.items()
    }
    blocks_with_positions = with_columns_evaluated_once(first_sheets, **positions)
    missing_column_errors = (
        when(isnull(f"{name}_at"), f"no_{name}_column") for name in spec.required
    )
    return blocks_with_positions.withColumn(
        "problem", coalesce("problem", *missing_column_errors)
    )


def store_rows(blocks: DataFrame) -> DataFrame:
    """Parse the store workbooks into typed rows, without filtering."""
    return _extract_text_rows(blocks, STORE_SHEET).select(
        "file_path",
        "row_no",
        *(column.alias(name) for name, column in parse_store_key().items()),
        to_number("sucursales_latitud").alias("lat"),
        to_number("sucursales_longitud").alias("lon"),
        col("provincia").alias("province_text"),
        col("sucursales_tipo").alias("store_type"),
        col("sucursales_nombre").alias("store_name"),
        col("localidad_nombre").alias("locality"),
    )


def product_rows(blocks: DataFrame) -> DataFrame:
    """Parse the product workbooks into rows with a normalised barcode, without filtering."""
    return _extract_text_rows(blocks, PRODUCT_SHEET).select(
        "file_path",
        "row_no",
        col("ean").alias("ean_raw"),
        to_barcode("ean").alias("product_id"),
        *(
            col(source_column).alias(name)
            for name, source_column in PRODUCT_ATTRIBUTES.items()
        ),
    )


def as_input_table(
    blocks: DataFrame, files: DataFrame, sheet: MasterSheetSpec
) -> DataFrame:
    """Combine all workbooks matching ``sheet`` into one ``store_master`` or ``product_master`` table.

    Downstream deduplication keeps the first row per key, so the latest file gets the lowest row IDs to take precedence.
    """
    arrival_times = materialize_lookup(
        sheet.among(files).select("file_path", "arrived_at")
    )
    rows = _extract_text_rows(
        blocks.join(broadcast_if_small(arrival_times), "file_path"), sheet
    )
    sort_order = [desc("arrived_at"), asc("file_path"), "row_no"]
    rows = materialize(rows.select("arrived_at", "file_path", "row_no", *sheet.columns))
    return with_rank(ordered_slices(rows, sort_order), "row_id", [], sort_order).select(
        "row_id", *sheet.columns
    )


def _extract_text_rows(blocks: DataFrame, spec: MasterSheetSpec) -> DataFrame:
    rows = blocks.select("*", inline("rows")).filter("row_no > 1")
    return rows.withColumns({name: field_at(f"{name}_at") for name in spec.columns})
