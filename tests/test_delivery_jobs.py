"""Test the file ingestion and daily feed jobs: reloads, missing master data, large files and the CLI."""

from __future__ import annotations

import gzip
import io
import json
import tracemalloc
from datetime import date
from pathlib import Path
from zipfile import ZIP_STORED, ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfindex import Catalog, cli
from shelfindex.jobs import daily_archives, daily_baskets, importing
from shelfindex.sources import csv_text, daily, inbox, wide, workbooks, xlsx
from shelfindex.sources.cpi import cpi_series
from tests import awkward, brute_force, building
from tests.building import (
    make_arrow_table,
    utc_timestamp,
    add_row_numbers,
    make_small_panel,
    make_workbook,
    write_files,
    make_zip,
)
from tests.comparing import assert_rows_equal

STORE_KEY_HEADER = "id_comercio|id_bandera|id_sucursal"


def archive(*barcodes: str, broken: bool = False) -> bytes:
    prices = "\n".join(
        [
            f"{STORE_KEY_HEADER}|id_producto|productos_precio_lista|Promo",
            *(f"9|1|1|{code}|10|2x1" for code in barcodes),
        ]
    )
    inner_zip = make_zip(
        {"p.csv": prices, "s.csv": f"{STORE_KEY_HEADER}|sucursales_latitud\n9|1|1|-34"}
    )
    return make_zip(
        {
            "lote_9.zip": inner_zip,
            **({"lote_12.zip": b"made-up damage"} if broken else {}),
        }
    )


def test_archive_reload_replaces_only_its_rows(spark, warehouse):
    def load(files: dict[str, bytes]):
        table = daily_archives.load_products(building.inbox(spark, files), warehouse)
        return table.read().select("file_path", "product_id")

    load(
        {
            "a/mon.zip": archive("1", "2"),
            "b/mon.zip": archive("3"),
            "a/tue.zip": archive("4"),
        }
    )
    assert_rows_equal(
        load({"a/mon.zip": archive("5")}),
        [("a/mon.zip", "5"), ("b/mon.zip", "3"), ("a/tue.zip", "4")],
    )
    assert_rows_equal(
        load({"a/tue.zip": archive()}), [("a/mon.zip", "5"), ("b/mon.zip", "3")]
    )


@pytest.mark.parametrize(
    "load",
    [
        lambda panel, warehouse, files: daily_archives.process_archives(
            panel, warehouse, files
        ),
        lambda panel, warehouse, files: importing.import_daily_feed(files, warehouse),
    ],
    ids=["processing", "importing"],
)
def test_archive_reload_does_not_read_or_rewrite_other_partitions(
    spark, warehouse, load
):
    reloaded_path, other_path = (f"diarios/{sender}/2024-07-01.zip" for sender in "ab")

    def find_parquet_files(path: str) -> list[Path]:
        intact_files = (
            file
            for file in Path(warehouse.root).rglob("archive=*/*.parquet")
            if file.read_bytes() != corrupt_bytes
        )
        return [
            file
            for file in intact_files
            if path in pq.ParquetFile(file).read()["file_path"].to_pylist()
        ]

    panel = make_small_panel(spark)
    corrupt_bytes = b"made-up damage"
    load(
        panel,
        warehouse,
        building.inbox(
            spark,
            {
                reloaded_path: archive("1", broken=True),
                other_path: archive("2", broken=True),
            },
        ),
    )
    replaced_files = find_parquet_files(reloaded_path)
    other_files = find_parquet_files(other_path)
    for file in other_files:
        file.write_bytes(corrupt_bytes)
    load(panel, warehouse, building.inbox(spark, {reloaded_path: archive("3", "4")}))
    assert other_files and all(
        file.read_bytes() == corrupt_bytes for file in other_files
    )
    assert find_parquet_files(reloaded_path) and not any(
        file.exists() for file in replaced_files
    )


def test_daily_store_table_includes_previously_loaded_archives(spark, warehouse):
    for path in ("a/mon.zip", "b/mon.zip", "b/mon.zip"):
        tables = daily_archives.load_store_and_merchant_tables(
            building.inbox(spark, {path: archive()}), warehouse
        )
    assert_rows_equal(
        tables.table("stores").read().select("label", "n_copies"), [("mon", 2)]
    )


def test_routing_keeps_unknown_columns(spark, warehouse):
    daily_archives.route_archive_members(
        building.inbox(spark, {"mon.zip": archive("1")}), warehouse
    )
    row = daily_archives.get_daily_table(warehouse, "raw_products").read().first()
    assert (row.id_producto, row.productos_ean, row.other_columns) == (
        "1",
        None,
        [("promo", "2x1")],
    )


def test_processes_and_logs_each_archive_without_master_data(spark, warehouse):
    files = building.inbox(
        spark,
        {
            "good.zip": archive("1", "1", broken=True),
            "bare.zip": archive(),
            "cut.zip": b"PK",
        },
    )
    metrics_df = daily_archives.process_archives(
        make_small_panel(spark), warehouse, files, label="trial"
    )
    assert_rows_equal(
        metrics_df,
        [
            ("good.zip", "trial", "completed", 2, 1, 1, 0, 0),
            ("bare.zip", "trial", "failed", 0, 0, 0, 0, 0),
            ("cut.zip", "trial", "failed", 0, 0, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        daily_archives.get_daily_table(warehouse, "broken")
        .read()
        .select("file_path", "inner_name", "problem"),
        [("good.zip", "lote_12.zip", "bad_inner"), ("cut.zip", "", "bad_outer")],
    )
    assert_rows_equal(
        warehouse.run_log.last_runs(daily_archives.JOB).selectExpr(
            "subject", "status", "reason IS NULL"
        ),
        [
            ("good.zip", "completed", True),
            ("bare.zip", "failed", False),
            ("cut.zip", "failed", False),
        ],
    )


def test_exports_single_day_product_coverage_by_descending_row_count(spark, warehouse):
    files = building.inbox(
        spark, {"mon.zip": archive(*"1222334444"), "tue.zip": archive("9")}
    )
    exports = daily_archives.export_product_coverage(
        make_small_panel(spark, store_master=[], product_master=[]),
        warehouse,
        files,
        day="mon",
    )
    assert exports.values() == ["mon"] and exports.table("provinces").partitions() == []
    output_files = sorted(Path(exports.table("products").path).rglob("*.parquet"))
    assert [
        code
        for file in output_files
        for code in pq.read_table(file)["product_id"].to_pylist()
    ] == list("4231")


def test_province_ranking_overwrites_only_requested_day(spark, warehouse):
    days = [date(2024, 7, 1), date(2024, 7, 2)]

    def run_ranking(price: str, day: date | None):
        feed = add_row_numbers(
            (price_date, utc_timestamp("2024-07-03"), "9", "1", "1", code, None, price)
            for price_date in days
            for code in "123"
        )
        panel = make_small_panel(
            spark,
            daily_prices=feed,
            store_master=[(1, "9", "1", "1", None, None, None, None, "Hills")],
        )
        return (
            daily_baskets.rank_provinces(panel, warehouse, day)
            .read()
            .select("price_date", "mean_basket")
        )

    run_ranking("10", None)
    assert_rows_equal(run_ranking("20", days[1]), [(days[0], 70.0), (days[1], 140.0)])
    assert_rows_equal(run_ranking("1", days[0]), [(days[1], 140.0)])


def test_large_file_is_split_across_tasks_and_matches_reference(spark, awkward_dir):
    files = Catalog(spark, awkward_dir)["inbox_files"].filter(inbox.at(wide.FOLDER))
    blocks_df = wide.read_blocks(files, block_bytes=200)
    single_file_df = blocks_df.withColumn("task", spark_partition_id()).filter(
        "member_name = '082024_pais_parte1.csv.gz'"
    )
    assert single_file_df.select(
        "task"
    ).distinct().count() == inbox.estimate_task_count(files)
    assert_rows_equal(
        wide.unpivot_price_rows(blocks_df), brute_force.read_wide_prices(awkward_dir)
    )


def test_folder_and_table_sources_return_same_rows(spark, tmp_path):
    uncompressed_zip = make_zip(
        {"lote_9.zip": make_zip({"a.csv": "a|b|c\n1|2|3", "b.csv": "d|e|f\n4|5|6"})},
        ZIP_STORED,
    )
    files = {
        **awkward.inbox_files(),
        "diarios/_b/mon.zip": archive("1"),
        "diarios/.c/a?b#c.zip": uncompressed_zip,
    }
    folder_df = inbox.read_folder(spark, write_files(tmp_path / "in box%41", files))
    readers = [
        lambda df: csv_text.parse_text_rows(
            daily.read_blocks(df.filter(inbox.at("diarios")), block_bytes=10)
        ),
        lambda df: daily.list_members(df.filter(inbox.at("diarios"))),
        lambda df: wide.unpivot_price_rows(
            wide.read_blocks(df.filter(inbox.at("semestrales")))
        ),
        lambda df: workbooks.cells(workbooks.read_blocks(df, rows_per_block=2)),
    ]
    for read in readers:
        assert_rows_equal(read(folder_df), read(building.inbox(spark, files)))


def test_storage_failure_fails_job_instead_of_marking_file_corrupt(spark, tmp_path):
    files = inbox.read_folder(spark, write_files(tmp_path, {"mon.zip": archive("1")}))
    (tmp_path / "mon.zip").unlink()
    with pytest.raises(Exception, match="StorageFailure"):
        daily.list_members(files).collect()


def test_read_blocks_can_skip_price_text(spark):
    blocks_df = daily.read_blocks(
        building.inbox(spark, {"mon.zip": archive("1", "2")}), with_prices=False
    )
    assert_rows_equal(
        blocks_df.select("kind", "text"), [("products", None), ("stores", "9|1|1|-34")]
    )


def test_large_workbook_is_not_fully_materialized_as_python_rows():
    content = make_workbook({"long": [[n, n + 1, n + 2] for n in range(30_000)]})
    tracemalloc.start()
    n_rows = sum(
        len(block["rows"])
        for block in xlsx.workbook({}, lambda: io.BytesIO(content), 500)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # A three-cell row takes over 500 bytes as Python objects, so materializing all rows would exceed this limit.
    assert n_rows == 30_000 and peak_bytes < 200 * n_rows


def test_imports_cells_beyond_excel_row_and_column_limits(spark, warehouse):
    def make_delivery(sender: str, arrived_at: str, row_no: int):
        package = ZipFile(
            io.BytesIO(make_workbook({"p": [["ean", "marca"], ["1", sender]]}))
        )
        parts = {name: package.read(name).decode() for name in package.namelist()}
        out_of_range_parts = {
            name: xml.replace('r="B', 'r="ZZZZ').replace('r="2"', f'r="{row_no}"')
            for name, xml in parts.items()
        }
        return building.inbox(
            spark,
            {f"{sender}/productos.xlsx": make_zip(out_of_range_parts)},
            arrived_at,
        )

    importing.import_sheets(
        make_delivery("new", "2024-02-01", 2**20 + 2).union(
            make_delivery("old", "2024-01-01", 2)
        ),
        warehouse,
    )
    master_df = importing.read_imported_tables(warehouse)["product_master"]
    assert_rows_equal(master_df.select("row_id", "marca"), [(1, "new"), (2, "old")])


def test_imported_daily_rows_are_numbered_in_arrival_order(spark, warehouse):
    earlier_files = building.inbox(
        spark,
        {
            "diarios/b/2024-07-01.zip": archive("2", "1"),
            "diarios/b/copy.zip": archive("8"),
        },
    )
    later_files = building.inbox(
        spark, {"diarios/a/2024-07-01.zip": archive("3")}, arrived="2024-07-05"
    )
    importing.import_daily_feed(later_files.union(earlier_files), warehouse)
    feed_df = (
        make_small_panel(spark)
        .replacing(**importing.read_imported_tables(warehouse))
        .daily_feed()
    )
    assert [row.product_id for row in feed_df.orderBy("row_id").collect()] == [
        "2",
        "1",
        "3",
    ]
    assert_rows_equal(
        feed_df.select("price_date", "list_price").distinct(),
        [(date(2024, 7, 1), 10.0)],
    )
    assert_rows_equal(
        warehouse.table("problems/daily_files").read().select("file_path"),
        [("diarios/b/copy.zip",)],
    )


def test_reimport_preserves_rows_and_order_of_other_senders(spark, warehouse):
    def import_delivery(sender: str, arrived_at: str, *barcodes: str) -> list[str]:
        files = building.inbox(
            spark, {f"diarios/{sender}/2024-07-01.zip": archive(*barcodes)}, arrived_at
        )
        importing.import_daily_feed(files, warehouse, f"diarios/{sender}")
        prices_df = importing.read_imported_tables(warehouse)["daily_prices"]
        return [row.id_producto for row in prices_df.orderBy("row_id").collect()]

    import_delivery("a", "2024-07-03", "2", "1")
    assert import_delivery("b", "2024-07-02", "3") == ["3", "2", "1"]
    assert import_delivery("b", "2024-07-04", "4", "5") == ["2", "1", "4", "5"]


def test_latest_workbook_takes_precedence(spark, warehouse):
    def make_delivery(sender: str, arrived_at: str, brand: str, cpi_level: str):
        files = {
            f"{sender}/productos.xlsx": make_workbook(
                {"p": [["ean", "marca"], ["1", brand], [sender, brand]]}
            ),
            f"{sender}/IPC.xlsx": make_workbook(
                {
                    "i": [
                        ["", "Nivel general", "Alimentos y bebidas"],
                        [45047, cpi_level, 7],
                    ]
                }
            ),
        }
        return building.inbox(spark, files, arrived_at)

    files = make_delivery("new", "2024-02-01", "Luma", "2,5").union(
        make_delivery("old", "2024-01-01", "Sol", "1")
    )
    assert importing.import_sheets(files, warehouse) == ["product_master", "cpi_sheet"]
    panel = make_small_panel(spark).replacing(
        **importing.read_imported_tables(warehouse)
    )
    assert_rows_equal(
        panel.product_dimension().select("product_id", "brand"),
        [("1", "Luma"), ("new", "Luma"), ("old", "Sol")],
    )
    assert_rows_equal(
        cpi_series(panel.tables["cpi_sheet"]), [("2023-05", 2.5, 7.0, None, None)]
    )


def test_cli_builds_reports_from_raw_files(spark, tmp_path, warehouse, capsys):
    def make_half_month_file(day: str, cents: int) -> bytes:
        lines = [
            f"{STORE_KEY_HEADER}|id_producto|precio_{day}",
            *(f"9|1|1|{code}|{cents}" for code in awkward.BARCODES[:20]),
        ]
        return gzip.compress("\n".join(lines).encode())

    half_month_files = {
        "052023_pais_parte1.csv.gz": make_half_month_file("20230501", 20_000),
        "052023_pais_parte2.csv.gz": make_half_month_file("20230520", 30_000),
    }
    feature = {
        "properties": {"name": "ZZ-C"},
        "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [2, 4]]]},
    }
    stores = [
        [*STORE_KEY_HEADER.split("|"), "Provincia", "lat", "lng"],
        [9, 1, 1, "The City", -34.58, -58.42],
    ]
    raw_files = {
        "semestrales/2023A.zip": make_zip(half_month_files),
        "maestros/sucursales.xlsx": make_workbook({"s": stores}),
        "shapes.json": json.dumps(
            {"type": "FeatureCollection", "features": [feature]}, indent=2
        ).encode(),
    }
    lookup_tables = {
        "basket_items": [
            (code, code, "all", 1, True) for code in awkward.BARCODES[:20]
        ],
        "chain_names": building.CHAINS,
        "provinces": building.PROVINCES,
        "neighbourhood_boxes": building.BOUNDING_BOXES,
    }
    json_files = {
        f"{name}.json": "\n".join(
            map(json.dumps, make_arrow_table(name, rows).to_pylist())
        )
        for name, rows in lookup_tables.items()
    }
    raw_dir = write_files(tmp_path / "raw", raw_files)
    data_dir = write_files(
        tmp_path / "data", {name: text.encode() for name, text in json_files.items()}
    )

    def run_cli(*args: str) -> int:
        return cli.main(
            [
                "--data",
                data_dir,
                "--warehouse",
                warehouse.root,
                "--inbox",
                raw_dir,
                *args,
            ]
        )

    assert run_cli("import-files", "--shapes", f"{raw_dir}/shapes.json") == 0
    assert run_cli("month-report", "--month", "2023-05") == run_cli("province-map") == 0
    assert_rows_equal(
        warehouse.table("month_reports/summary", "month")
        .read()
        .select("month", "mean_basket"),
        [("2023-05", 5000.0)],
    )
    assert_rows_equal(
        warehouse.table("province_map")
        .read()
        .selectExpr("province", "province_value", "rings[0].lats"),
        [("Capital", 5000.0, [0.0, 4.0])],
    )
    assert run_cli("month-report", "--month", "2023-06") == 1
    assert "fewer than 2 files" in capsys.readouterr().err
    assert run_cli("daily-archives", "--source", "diarios/mistyped.zip") == 1
    assert "no file at diarios/mistyped.zip" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run_cli("month-report", "--month", "June")
