"""Check that basket and period filters are pushed down as far as possible without changing the results."""

from __future__ import annotations

import csv
import gzip
import io
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from shelfindex import Catalog, Panel, Warehouse
from shelfindex.jobs import importing
from shelfindex.operators import lookups
from shelfindex.plans import deliveries
from shelfindex.sources import csv_text, inbox, unpack, wide
from shelfindex.sources.line_selection import BarcodeFilter
from tests import brute_force as slow
from tests import building
from tests.building import make_dataframe, make_small_panel
from tests.comparing import assert_rows_equal, get_executed_plan

N_PRODUCTS, N_STORES, MONTHS = 5000, 10, (1, 2, 3)
BASKETS = [
    (store, f"2024-{month:02}", 700.0 * month)
    for store in range(N_STORES)
    for month in MONTHS
]


def build_large_assortment_panel(spark) -> Panel:
    """Build a panel with one file per month, where each store sells the three basket products and thousands more."""
    lines = spark.range(len(MONTHS) * N_STORES * N_PRODUCTS).selectExpr(
        "id AS line_id",
        f"id div {N_STORES * N_PRODUCTS} + 1 AS file_id",
        "'9' AS id_comercio",
        "'1' AS id_bandera",
        f"string(id div {N_PRODUCTS} % {N_STORES}) AS id_sucursal",
        f"' 00' || (id % {N_PRODUCTS} + 1) AS id_producto",
        "array(string(100 * file_id)) AS precios",
    )
    files = [(month, None, "file", [f"precio_2024{month:02}01"]) for month in MONTHS]
    return make_small_panel(spark, price_files=files).replacing(price_lines=lines)


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory) -> Panel:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("imported")))
    return importing.import_price_tables(build_large_assortment_panel(spark), warehouse)


def get_scan_metrics(df: DataFrame) -> dict[str, int]:
    """Execute the query and return its scan's row and file counts. The plan must have one scan and no exchanges."""
    df.toArrow()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return {name: metrics.apply(name).value() for name in ("numOutputRows", "numFiles")}


def totals(baskets: DataFrame) -> DataFrame:
    return baskets.select("store_id", "month", "basket_total")


@given(
    st.sampled_from("|,"),
    st.sampled_from(
        [
            "ID_PRODUCTO{0}a{0}b",
            'a{0}"b{0}c"{0}" Productos_"ean{0}id_producto',
            "a{0}{0}b{0}id_producto",
        ]
    ),
    st.lists(
        st.lists(
            st.sampled_from([*'|,,||"" \t0', "7", "7", "8", '"7"', 'x"y']), max_size=9
        ).map("".join)
    ),
)
@settings(deadline=None, max_examples=500)
def test_barcode_filter_keeps_all_matches_with_false_positives_only_on_quoted_lines(
    delimiter, header, lines
):
    header = header.format(delimiter)
    barcodes = {"7", "70", 'x"y'}
    column_names = next(csv.reader([header.lower()], delimiter=delimiter))
    barcode_index = next(
        n
        for n, name in enumerate(column_names)
        if re.search("id_producto|productos_ean", name)
    )
    rows = (next(csv.reader([line], delimiter=delimiter)) for line in lines)
    expected = {
        n
        for n, fields in enumerate(rows)
        if slow.barcode("".join(fields[barcode_index : barcode_index + 1])) in barcodes
    }

    offsets, text = BarcodeFilter(barcodes, ("id_producto", "productos_ean"))(
        header, "\n".join(lines)
    )
    assert expected <= set(offsets) and all(
        '"' in lines[n] for n in set(offsets) - expected
    )
    assert text == ("\n".join(lines[n] for n in offsets) if offsets else None)


def test_lines_are_filtered_before_shuffle_and_keep_line_numbers(spark):
    lines = [f"9|1|1|{barcode}|{barcode}" for barcode in range(1, 3000)]
    text = "\r\n".join(
        ["id_comercio|id_bandera|id_sucursal|id_producto|precio_20240101", "", *lines]
    )
    blocks = wide.read_blocks(
        building.inbox(spark, {"a.csv.gz": gzip.compress(text.encode())}),
        {"700", "2999"},
        1000,
    )
    assert_rows_equal(blocks.select("text"), [(None,), (lines[699],), (lines[-1],)])
    assert_rows_equal(
        wide.unpivot_price_rows(blocks).select("line_no", "raw_price"),
        [(702, 700.0), (3001, 2999.0)],
    )
    assert csv_text.members(blocks).count() == 1


def read_selected_blocks(content: bytes) -> tuple[list[dict], int]:
    """Read a gzipped file filtered to barcode 7, returning its blocks and the number of times it was opened."""
    opened_streams = []

    def open_file() -> io.BytesIO:
        opened_streams.append(io.BytesIO(content))
        return opened_streams[-1]

    part = {"part_name": "", "damage": None, "entry": None}
    line_filter = BarcodeFilter({"7"}, ("id_producto",))
    return list(unpack.gzipped_csv(part, open_file, 20, True, line_filter)), len(
        opened_streams
    )


@pytest.mark.parametrize(
    "first, last, held_bytes, encoding, n_passes",
    [
        (b"a", b"z", 10_000, "utf-8", 1),
        ("ñ".encode(), "Ú".encode(), 10_000, "utf-8", 1),
        (b"a", "Ú".encode("latin-1"), 10_000, "latin-1", 1),
        ("ñ".encode("latin-1"), "Ú".encode(), 10_000, "latin-1", 1),
        ("ñ".encode(), "Ú".encode("latin-1"), 10_000, "latin-1", 3),
        (b"a", b"z", 10, "utf-8", 3),
    ],
)
def test_filtered_read_decompresses_file_once_when_possible(
    monkeypatch, first, last, held_bytes, encoding, n_passes
):
    """If the single-pass attempt fails, the reader falls back to the standard two-pass read."""
    monkeypatch.setattr(unpack, "HELD_BYTES", held_bytes)
    lines = [b"id_producto|a|b", b"7|" + first, *[b"8|other"] * 50, b"7|" + last]
    blocks, n_opens = read_selected_blocks(gzip.compress(b"\r\n".join(lines)))
    actual = [
        (
            block["first_line_no"] + block["line_offsets"][0],
            block["text"],
            block["encoding"],
        )
        for block in blocks
    ]
    assert actual == [
        (line_no, lines[line_no - 1].decode(encoding), encoding)
        for line_no in (2, len(lines))
    ]
    assert n_opens == n_passes


def test_filtered_read_returns_no_lines_from_truncated_gzip():
    truncated_gzip = gzip.compress(b"id_producto|a|b\n" + b"7|1|2\n" * 100)[:-4]
    [block], _ = read_selected_blocks(truncated_gzip)
    assert block["status"] == unpack.BAD_GZIP and "text" not in block


def test_filtered_read_reports_same_files_as_full_read(spark, awkward_dir):
    files = Catalog(spark, awkward_dir)["inbox_files"].filter(inbox.at(wide.FOLDER))
    unfiltered, filtered = (
        csv_text.members(wide.read_blocks(files, barcodes, 200))
        for barcodes in ((), {"no such product"})
    )
    metadata_columns = [*csv_text.MEMBER_KEY, "header", "problem", "detail"]
    assert_rows_equal(
        filtered.select(*metadata_columns), unfiltered.select(*metadata_columns)
    )


def test_basket_prices_match_brute_force_reference(spark, data_dir):
    basket_barcodes = {item["ean"] for item in slow.table(data_dir, "basket_items")}
    expected = [
        row for row in slow.read_wide_prices(data_dir) if row[7] in basket_barcodes
    ]
    assert expected
    assert_rows_equal(deliveries.scan_basket_prices(spark, data_dir), expected)


def test_raw_lines_are_scanned_once_for_scale_detection_and_prices(spark):
    panel = build_large_assortment_panel(spark)
    n_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_scanned.add(len(batch))
            yield batch

    lines = panel.tables["price_lines"]
    assert_rows_equal(
        totals(
            panel.replacing(
                price_lines=lines.mapInArrow(count_scanned_rows, lines.schema)
            ).store_baskets()
        ),
        BASKETS,
    )
    assert n_scanned.value == lines.count()


def test_basket_filter_is_pushed_down_to_parquet_pages(imported):
    lines = imported.basket_lines
    assert re.search(r"PushedFilters: \[.*In\(product_id", get_executed_plan(lines))
    assert (
        get_scan_metrics(lines.select("*"))["numOutputRows"]
        < imported.lines.count() / 5
    )
    assert_rows_equal(totals(imported.store_baskets()), BASKETS)


def test_long_barcode_list_skips_non_matching_parquet_pages(spark, imported):
    barcodes = make_dataframe(
        spark,
        "product_id string",
        [(str(n),) for n in (*range(1000, 1015), *range(985, 1000))],
    )
    lines = imported.lines.filter(
        lookups.is_in_table("product_id", barcodes, is_clustered=True)
    )
    assert get_scan_metrics(lines)["numOutputRows"] < imported.lines.count() / 5
    assert lines.count() == 30 * N_STORES * len(MONTHS)


def test_period_filter_uses_dynamic_partition_pruning(spark, warehouse):
    panel = importing.import_price_tables(
        build_large_assortment_panel(spark), warehouse
    )
    for other_month_file in Path(warehouse.path("inputs/price_lines")).glob(
        "file_id=[13]/*.parquet"
    ):
        other_month_file.write_bytes(b"made-up damage")
    february_panel = panel.of_files(
        panel.tables["price_files"].filter("price_columns[0] LIKE '%0201'")
    )
    plan = get_executed_plan(february_panel.tables["price_lines"])
    assert "dynamicpruningexpression(file_id" in plan and "file_id IN (" not in plan
    assert_rows_equal(
        totals(panel.month_baskets("2024-02")),
        [row for row in BASKETS if row[1] == "2024-02"],
    )


def test_filter_by_ids_falls_back_to_join_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LOCAL_ROWS", 2)
    assert_rows_equal(
        lookups.filter_by_ids(spark.range(9), "id", spark.range(6, 20)),
        [(6,), (7,), (8,)],
    )
