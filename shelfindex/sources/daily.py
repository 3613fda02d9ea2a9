"""Read the daily archives: ZIPs with one nested ZIP per merchant, each holding price, store and merchant CSVs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    element_at,
    exists,
    lit,
    row_number,
    size,
    struct,
    transform,
    try_to_date,
    when,
)

from shelfindex.columns import RAW_STORE_KEY, STORE_KEY, with_columns_evaluated_once
from shelfindex.functions.delimited import (
    name_contains_any,
    field_at,
    named,
    find_header_position,
)
from shelfindex.functions.text import (
    base_name,
    parse_store_key,
    to_barcode,
    to_number,
    strip_zip_suffix,
)
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.operators.ordering import ordered_slices, with_running_total
from shelfindex.sources import csv_text, inbox, unpack
from shelfindex.sources.catalog import OPTIONAL_COLUMNS
from shelfindex.sources.csv_text import MEMBER_KEY

FOLDER = "diarios/"
# Case-insensitive file name substring that identifies a merchant's inner archive. Configurable because feeds differ.
MARKER_SETTING = "spark.shelfindex.innerArchiveMarker"
DEFAULT_MARKER = "lote_"

PRODUCTS = "products"
STORES = "stores"
MERCHANTS = "merchants"
IGNORED = "ignored"

# A file is classified as a price list if any header name contains one of these.
_BARCODE_COLUMN_NAMES = ("productos_ean", "id_producto")
_OFFER_COLUMNS = OPTIONAL_COLUMNS["daily_prices"]

# The expected columns for each kind of file.
KNOWN_COLUMNS = {
    PRODUCTS: [
        *RAW_STORE_KEY,
        "id_producto",
        "productos_ean",
        "productos_descripcion",
        "productos_precio_lista",
    ],
    STORES: [
        *RAW_STORE_KEY,
        "sucursales_nombre",
        "sucursales_tipo",
        "sucursales_latitud",
        "sucursales_longitud",
        "sucursales_provincia",
    ],
    MERCHANTS: ["id_comercio", "id_bandera", "razon_social", "bandera_nombre"],
}


def archive_label(label: str | None = None) -> Column:
    """Return ``label``, defaulting to the archive name without ``.zip``, which is its reporting date."""
    return (
        strip_zip_suffix(base_name("file_path")) if label is None else lit(label)
    ).alias("label")


def archive_day() -> Column:
    """Parse the archive name as a date, or return null if it is not one."""
    return try_to_date(archive_label(), "yyyy-MM-dd")


def list_members(archives: DataFrame) -> DataFrame:
    """List the archives' CSV files with size and checksum. A corrupt archive yields a row instead of raising."""
    listing = csv_text.decompress_parts(
        _extract_inner_archives(archives),
        inbox.estimate_task_count(archives),
        unpack.inner_listing,
    )
    return listing.select(*MEMBER_KEY, "status", "n_bytes", "sha256")


def read_blocks(
    archives: DataFrame,
    label: str | None = None,
    block_bytes: int = unpack.BLOCK_BYTES,
    with_prices: bool = True,
) -> DataFrame:
    """Read the archives into text blocks, adding ``label`` and the table ``kind`` inferred from the header.

    If ``with_prices`` is false, only headers are returned for the price lists, which make up nearly all of the data.
    """
    kind = (
        when(exists("header", name_contains_any(*_BARCODE_COLUMN_NAMES)), PRODUCTS)
        .when(exists("header", name_contains_any("lat", "sucursalnombre")), STORES)
        .when(exists("header", named("razon_social", "bandera_nombre")), MERCHANTS)
        .otherwise(IGNORED)
    )
    parts = _extract_inner_archives(archives)
    n_tasks = inbox.estimate_task_count(archives)
    skip_markers = () if with_prices else _BARCODE_COLUMN_NAMES
    blocks = csv_text.read_text_blocks(
        parts,
        n_tasks,
        unpack.inner_archive,
        block_bytes=block_bytes,
        skipped=skip_markers,
    )
    return blocks.withColumns({"label": archive_label(label), "kind": kind})


def list_member_routes(blocks: DataFrame) -> DataFrame:
    """List each member that has valid rows, with its kind, column count and row count."""
    return (
        csv_text.parse_data_lines(
            blocks.withColumn("n_columns", size("header").cast("bigint"))
        )
        .groupBy(*MEMBER_KEY, "kind", "n_columns")
        .agg(count("*").alias("n_rows"))
    )


def find_corrupt_archives(blocks: DataFrame) -> DataFrame:
    """Return the outer and inner archives that could not be read, with the reason."""
    return blocks.filter(col("status") != unpack.OK).select(
        "label", "file_path", "inner_name", "problem", "detail"
    )


def align_rows_by_header(blocks: DataFrame, kind: str) -> DataFrame:
    """Align the raw rows of one kind by header name. Unexpected columns are preserved in ``other_columns``."""
    known_columns = KNOWN_COLUMNS[kind]
    other_positions = transform(
        "header", lambda name, index: when(~name.isin(known_columns), index + 1)
    )
    blocks = with_columns_evaluated_once(
        blocks.filter(col("kind") == kind),
        other_positions=array_compact(other_positions),
    )
    other_columns = transform(
        "other_positions",
        lambda pos: struct(
            element_at("header", pos).alias("name"), field_at(pos).alias("value")
        ),
    )
    rows = csv_text.extract_named_fields(
        blocks, {name: find_header_position(named(name)) for name in known_columns}
    )
    return rows.select(
        "label",
        *MEMBER_KEY,
        "line_no",
        *known_columns,
        other_columns.alias("other_columns"),
    )


def parse_product_rows(blocks: DataFrame) -> DataFrame:
    """Parse the price lists into typed rows. Invalid values become null and their rows are kept."""
    return with_columns_evaluated_once(
        _extract_price_fields(blocks),
        **parse_store_key(),
        product_id=to_barcode("barcode"),
    ).select(
        "label",
        *MEMBER_KEY,
        "line_no",
        *STORE_KEY,
        "product_id",
        col("productos_descripcion").alias("wording"),
        to_number("productos_precio_lista").alias("list_price"),
    )


def select_dated_archives(archives: DataFrame) -> DataFrame:
    """Select the ``file_path``, date (``fecha``) and arrival time (``received_at``) of archives named by date."""
    dated_archives = archives.select(
        "file_path",
        archive_day().alias("fecha"),
        col("arrived_at").alias("received_at"),
    )
    return dated_archives.dropna(subset="fecha")


def number_price_lists(blocks: DataFrame, dated_archives: DataFrame) -> DataFrame:
    """Assign each price list in ``dated_archives`` a 1-based ``list_no`` within its archive."""
    price_lists = (
        csv_text.members(blocks)
        .filter(col("kind") == PRODUCTS)
        .select(*MEMBER_KEY)
        .join(dated_archives, "file_path")
    )
    return price_lists.withColumn(
        "list_no",
        row_number().over(Window.partitionBy("file_path").orderBy(*MEMBER_KEY)),
    )


def extract_raw_price_rows(blocks: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Extract ``daily_prices`` rows for lists from :func:`number_price_lists`, with lineage instead of row IDs."""
    return _extract_price_fields(
        blocks.join(broadcast_if_small(price_lists), MEMBER_KEY), *_OFFER_COLUMNS
    ).select(
        "fecha",
        "received_at",
        *RAW_STORE_KEY,
        col("barcode").alias("id_producto"),
        "productos_descripcion",
        "productos_precio_lista",
        *_OFFER_COLUMNS,
        *MEMBER_KEY,
        "list_no",
        "line_no",
    )


def with_row_ids(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Add ``row_id`` to the stored output of :func:`extract_raw_price_rows`.

    Within a day, IDs are ordered by arrival time and then by line, so corrections take precedence. ``archives``
    provides each archive's ``n_lists``. IDs are not persisted, since a late-arriving archive shifts those of others.
    """
    sort_keys = ["received_at", "file_path"]
    slices = ordered_slices(archives, ["fecha", *sort_keys])
    offsets = with_running_total(
        slices, "n_up_to", ["fecha"], sort_keys, col("n_lists")
    )
    offsets = broadcast_if_small(
        offsets.selectExpr(*sort_keys, "n_up_to - n_lists AS n_before"),
        bounded_by=slices,
    )
    return rows.join(offsets, sort_keys).selectExpr(
        "shiftleft(n_before + list_no, 32) + line_no AS row_id", *rows.columns
    )


def deduplicate_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Deduplicate :func:`align_rows_by_header` output by label and raw known columns, counting occurrences."""
    return rows.groupBy("label", *KNOWN_COLUMNS[kind]).agg(count("*").alias("n_copies"))


def _extract_price_fields(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    positions = {
        name: find_header_position(named(name))
        for name in (*KNOWN_COLUMNS[PRODUCTS], *extra_columns)
    }
    positions["barcode"] = coalesce(
        positions.pop("id_producto"), positions.pop("productos_ean")
    )
    return csv_text.extract_named_fields(
        blocks.filter(col("kind") == PRODUCTS), positions
    )


def _extract_inner_archives(archives: DataFrame) -> DataFrame:
    marker = archives.sparkSession.conf.get(MARKER_SETTING, DEFAULT_MARKER)
    return inbox.decode(
        archives, unpack.parts, unpack.PART_SCHEMA, suffix=".zip", marker=marker.lower()
    )
