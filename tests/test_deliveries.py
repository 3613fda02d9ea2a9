"""Check the queries over delivered files against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter
from statistics import fmean

import pytest

from shelfindex.plans import deliveries
from shelfindex.plans.statements import statement
from shelfindex.sources import daily
from tests import brute_force as slow
from tests.brute_force import group_by, label, count_distinct
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture
def stores(data_dir) -> dict[tuple, dict]:
    rows = run_sql(statement("store_dimension"), data_dir).to_pylist()
    return {
        (row["merchant_id"], row["banner_id"], row["store_id"]): row for row in rows
    }


@pytest.fixture
def products(data_dir) -> dict[str, dict]:
    return {
        row["product_id"]: row
        for row in run_sql(statement("product_dimension"), data_dir).to_pylist()
    }


def test_lists_nested_archive_members(spark, data_dir):
    expected = [
        (
            *origin,
            status,
            *(
                (None, None)
                if content is None
                else (len(content), hashlib.sha256(content).hexdigest())
            ),
        )
        for origin, status, content in slow.read_daily_members(data_dir)
    ]
    assert {row[3] for row in expected} >= {"ok", "bad_inner"}
    assert_rows_equal(deliveries.scan_nested_zip(spark, data_dir), expected)


def test_scans_mixed_csv_lines(spark, data_dir):
    expected = [
        (
            *line.origin,
            line.line_no,
            line.encoding,
            line.delimiter,
            line.header,
            line.fields,
        )
        for line in slow.read_daily_lines(data_dir)
    ]
    assert_rows_equal(deliveries.scan_mixed_csv(spark, data_dir), expected)


def test_routes_members_by_header(spark, data_dir):
    counts = Counter(
        (*line.origin, line.kind, len(line.header))
        for line in slow.read_daily_lines(data_dir)
    )
    assert_rows_equal(
        deliveries.route_by_header(spark, data_dir),
        [(*member, n) for member, n in counts.items()],
    )


def test_ingests_daily_products(spark, data_dir):
    expected = [
        (
            *line.origin,
            line.line_no,
            *line.store,
            line.product,
            line.first("productos_descripcion"),
            slow.number(line.first("productos_precio_lista")),
        )
        for line in slow.read_daily_lines(data_dir, "products")
    ]
    assert_rows_equal(deliveries.ingest_daily_products(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("stores", deliveries.ingest_daily_stores),
        ("merchants", deliveries.ingest_daily_merchants),
    ],
)
def test_deduplicates_daily_stores_and_merchants(spark, data_dir, kind, query):
    lines = slow.read_daily_lines(data_dir, kind)
    counts = Counter(
        (label(line.origin[0]), *map(line.first, daily.KNOWN_COLUMNS[kind]))
        for line in lines
    )
    assert_rows_equal(query(spark, data_dir), [(*row, n) for row, n in counts.items()])


def test_computes_metrics_per_archive(spark, data_dir, stores, products):
    by_archive = group_by(
        slow.read_daily_lines(data_dir, "products"), lambda line: line.origin[0]
    )
    excluded = slow.excluded(data_dir)

    def compute_expected_metrics(path: str) -> tuple:
        included_lines = [
            line for line in by_archive[path] if line.store[0] not in excluded
        ]
        return (
            path,
            label(path),
            "completed" if by_archive[path] else "failed",
            len(included_lines),
            count_distinct(line.product for line in included_lines),
            count_distinct(line.store for line in included_lines),
            sum(
                products.get(line.product, {}).get("brand") is not None
                for line in included_lines
            ),
            sum(
                stores.get(line.store, {}).get("province") is not None
                for line in included_lines
            ),
        )

    paths = [
        file["file_path"]
        for file in slow.table(data_dir, "inbox_files")
        if file["file_path"].startswith("diarios/")
    ]
    assert_rows_equal(
        deliveries.daily_archive_job(spark, data_dir),
        map(compute_expected_metrics, paths),
    )


def test_computes_product_coverage_per_day(spark, data_dir, stores, products):
    excluded = slow.excluded(data_dir)
    included_lines = [
        line
        for line in slow.read_daily_lines(data_dir, "products")
        if line.product and line.store[0] not in excluded
    ]
    expected = [
        (
            day,
            code,
            len(lines),
            *map(
                products.get(code, {}).get,
                ["description", "brand", "department", "category"],
            ),
            *(
                count_distinct(stores.get(line.store, {}).get(name) for line in lines)
                for name in ("province", "chain")
            ),
            count_distinct(line.store for line in lines),
        )
        for (day, code), lines in group_by(
            included_lines, lambda line: (label(line.origin[0]), line.product)
        ).items()
    ]
    assert_rows_equal(deliveries.product_universe_job(spark, data_dir), expected)


def test_scans_wide_prices(spark, data_dir):
    assert_rows_equal(
        deliveries.scan_wide_prices(spark, data_dir), slow.read_wide_prices(data_dir)
    )


def test_imported_feed_contains_all_price_rows_in_arrival_order(spark, data_dir):
    arrival_times = {
        file["file_path"]: file["arrived_at"]
        for file in slow.table(data_dir, "inbox_files")
    }
    expected = sorted(
        (
            day,
            arrival_times[line.origin[0]],
            *line.origin,
            line.line_no,
            line.first("productos_precio_lista"),
        )
        for line in slow.read_daily_lines(data_dir, "products")
        if (
            day := slow.parse_column_date(
                f"precio_{label(line.origin[0]).replace('-', '')}"
            )
        )
    )
    feed = deliveries.imported_daily_feed(spark, data_dir).toArrow().to_pylist()
    by_id = {(row["fecha"], row["row_id"]): row for row in feed}
    columns = [
        "fecha",
        "file_path",
        "inner_name",
        "member_name",
        "line_no",
        "productos_precio_lista",
    ]
    assert [[by_id[key][name] for name in columns] for key in sorted(by_id)] == [
        [row[0], *row[2:]] for row in expected
    ]


def test_filters_wide_prices_by_barcode(spark, awkward_dir):
    expected = [
        row for row in slow.read_wide_prices(awkward_dir) if row[7] in ("700", "705")
    ]
    assert_rows_equal(
        deliveries.scan_wide_prices(spark, awkward_dir, {"700", "705"}), expected
    )


def test_computes_baskets_from_wide_files(spark, data_dir):
    expected = list(slow.compute_wide_baskets(data_dir))
    assert expected
    assert_rows_equal(deliveries.archive_basket_job(spark, data_dir), expected)


def test_scans_workbook_cells(spark, data_dir):
    assert_rows_equal(
        deliveries.scan_workbooks(spark, data_dir), slow.read_workbook_cells(data_dir)
    )


def test_filters_workbook_cells_by_sheet(spark, awkward_dir):
    path = "maestros/a/sucursales.xlsx"
    expected = [(path, 2, 1, 1, "Notes", "a"), (path, 2, 3, 2, "Notes", "0")]
    assert_rows_equal(deliveries.scan_workbooks(spark, awkward_dir, "Notes"), expected)


def test_ingests_store_workbooks(spark, data_dir):
    expected = [
        (
            *line.origin,
            line.line_no,
            *line.store,
            slow.number(line.first("lat|latitud|sucursales_latitud")),
            slow.number(line.first("lng|longitud|sucursales_longitud")),
            *map(
                line.first,
                [".*provincia.*", ".*tipo.*", "sucursales_nombre", "localidad_nombre"],
            ),
        )
        for line in slow.read_sheet_lines(data_dir, "sucursales.xlsx")
    ]
    assert_rows_equal(deliveries.ingest_store_workbooks(spark, data_dir), expected)


def test_ingests_product_workbooks(spark, data_dir):
    attributes = [
        "descripcion",
        "marca",
        "rubro",
        "categoria",
        "subcategoria",
        "proveedor",
    ]
    expected = [
        (
            *line.origin,
            line.line_no,
            raw_barcode := line.first(".*(ean|id_producto).*"),
            slow.barcode(raw_barcode),
            *map(line.first, attributes),
        )
        for line in slow.read_sheet_lines(data_dir, "productos.xlsx")
    ]
    assert_rows_equal(deliveries.ingest_product_workbooks(spark, data_dir), expected)


def test_builds_store_dimension_from_workbooks(spark, awkward_dir):
    assert_rows_equal(
        deliveries.workbook_store_dimension(spark, awkward_dir),
        [
            (
                9,
                1,
                1,
                "Capital",
                "Centre",
                "Alba",
                -34.58,
                -58.42,
                "Old Town",
                None,
                "Super",
                None,
            ),
            (
                12,
                1,
                1,
                "Plains",
                "Centre",
                "Brisa",
                None,
                None,
                None,
                None,
                " web ",
                None,
            ),
        ],
    )


def test_computes_national_series_from_deliveries(spark, sample_dir):
    population = {
        row["provincia"]: row["poblacion"]
        for row in slow.table(sample_dir, "provinces")
    }
    province_by_store = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            deliveries.workbook_store_dimension(spark, sample_dir)
        )
    }
    expected = Counter()
    by_province = group_by(
        slow.compute_wide_baskets(sample_dir),
        lambda row: (row[3], province_by_store.get(row[:3])),
    )
    for (month, province), baskets in by_province.items():
        expected[month] += (
            fmean(row[4] for row in baskets)
            * population.get(province, 0)
            / sum(population.values())
        )
    assert len(expected) == 2
    assert_rows_equal(
        deliveries.delivered_national_basket(spark, sample_dir).select(
            "month", "national_value"
        ),
        expected.items(),
    )


def test_delivery_audit_reports_all_rejection_reasons(spark, awkward_dir):
    audit = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(deliveries.delivery_audit(spark, awkward_dir))
    }
    assert {
        key[2]: counts for key, counts in audit.items() if key[:2] == ("diarios", "b")
    } == {
        "bad_inner": (2, 1),
        "empty_file": (1, 1),
        "too_few_columns": (1, 1),
        "empty_line": (2, 1),
        "too_many_fields": (2, 1),
        "trailer": (3, 1),
    }
    assert audit["diarios", "a", "bad_outer"] == (2, 2)
    assert (
        audit["semestrales", "a", "bad_gzip"]
        == audit["semestrales", "a", "bad_outer"]
        == (1, 1)
    )
    assert (
        audit["semestrales", "b", "no_barcode_column"]
        == audit["semestrales", "b", "no_day_column"]
        == (1, 1)
    )
    assert audit["maestros", "c", "unreadable_workbook"] == (2, 2)
