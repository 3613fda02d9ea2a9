"""Read wide-format price files: gzipped CSV with one column per day, either standalone or inside a ZIP."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    exists,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfindex.columns import RAW_STORE_KEY, STORE_KEY, with_columns_evaluated_once
from shelfindex.functions.dates import parse_header_dates
from shelfindex.functions.delimited import (
    name_contains_any,
    named,
    find_header_position,
)
from shelfindex.functions.text import base_name, parse_store_key
from shelfindex.operators import cells
from shelfindex.operators.cleaning import with_barcode
from shelfindex.sources import csv_text, inbox, unpack
from shelfindex.sources.line_selection import BarcodeFilter

FOLDER = "semestrales/"
_BARCODE_COLUMN_NAMES = ("id_producto", "productos_ean")
_BARCODE_COLUMN = name_contains_any(*_BARCODE_COLUMN_NAMES)


def read_blocks(
    files: DataFrame,
    barcodes: Collection[str] = (),
    block_bytes: int = unpack.BLOCK_BYTES,
    with_text: bool = True,
) -> DataFrame:
    """Read the wide files in ``files`` as text blocks, with each column's date in ``dates``.

    ``barcodes`` filters the products; empty means all. The filter is pushed down to the decompression task, so
    excluded lines are neither sent to the JVM nor shuffled. Original line numbers are preserved.
    If a header repeats a date, its first column is used. If ``with_text`` is false, files are only validated.
    """
    candidate_files = files.filter(
        col("file_path").endswith(".csv.gz") | col("file_path").endswith(".zip")
    )
    parts = inbox.decode(candidate_files, unpack.gzipped_parts, unpack.PART_SCHEMA)
    line_filter = BarcodeFilter(barcodes, _BARCODE_COLUMN_NAMES) if barcodes else None
    options = {
        "block_bytes": block_bytes,
        "with_text": with_text,
        "select": line_filter,
    }
    blocks = csv_text.read_text_blocks(
        parts, inbox.estimate_task_count(files), unpack.gzipped_csv, **options
    )
    blocks = with_columns_evaluated_once(blocks, all_dates=parse_header_dates("header"))
    deduplicated_dates = transform(
        "all_dates",
        lambda day, index: when(array_position("all_dates", day) == index + 1, day),
    )
    problem = coalesce(
        "problem",
        when(~exists("header", _BARCODE_COLUMN), "no_barcode_column"),
        when(size(array_compact("dates")) == 0, "no_day_column"),
    )
    return (
        with_columns_evaluated_once(blocks, dates=deduplicated_dates)
        .withColumn("problem", problem)
        .drop("all_dates")
    )


def unpivot_price_rows(blocks: DataFrame, barcodes: Collection[str] = ()) -> DataFrame:
    """Unpivot to one row per positive, unscaled price. ``barcodes`` filters the products; empty means all."""
    lines = with_barcode(_parse_lines(blocks))
    if barcodes:
        lines = lines.filter(col("product_id").isin(list(barcodes)))
    return cells.explode_cells(
        with_columns_evaluated_once(lines, **parse_store_key())
    ).select(
        "file_path",
        "member_name",
        "line_no",
        "price_date",
        *STORE_KEY,
        "product_id",
        "raw_price",
    )


def to_price_lines(blocks: DataFrame) -> DataFrame:
    """Convert blocks to the ``price_lines`` schema so the standard cleaning steps can be applied."""
    return _parse_lines(blocks.withColumn("file_id", _file_id())).selectExpr(
        "line_no AS line_id", "file_id", *RAW_STORE_KEY, "id_producto", "precios"
    )


def to_price_files(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Build the ``price_files`` listing for :func:`to_price_lines`, including each file's path and member name."""
    is_standalone = col("member_name") == ""
    return (
        csv_text.members(blocks)
        .filter("problem IS NULL")
        .join(files.select("file_path", "arrived_at"), "file_path")
        .select(
            _file_id().alias("file_id"),
            when(~is_standalone, base_name("file_path")).alias("archive_name"),
            when(is_standalone, base_name("file_path"))
            .otherwise(col("member_name"))
            .alias("file_name"),
            zip_with(
                "header", "dates", lambda name, day: when(day.isNotNull(), name)
            ).alias("price_columns"),
            "arrived_at",
            "file_path",
            "member_name",
        )
    )


def _file_id() -> Column:
    """Return a deterministic file ID that is stable across loads and needs no coordination between tasks."""
    return xxhash64("file_path", "member_name")


def _parse_lines(blocks: DataFrame) -> DataFrame:
    positions = {name: find_header_position(named(name)) for name in RAW_STORE_KEY}
    lines = csv_text.extract_named_fields(
        blocks, {**positions, "id_producto": find_header_position(_BARCODE_COLUMN)}
    )
    return lines.withColumnRenamed("fields", "precios")
