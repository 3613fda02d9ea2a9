"""Check that index workbooks are parsed by header and that the CPI series includes every division."""

from __future__ import annotations

from shelfindex.jobs import importing, masters
from shelfindex.sources import cpi
from tests.building import inbox, make_workbook
from tests.comparing import assert_rows_equal


def test_imports_named_columns_as_divisions(spark, warehouse):
    header = [
        "Salud",
        None,
        " PERÍODO (mes) ",
        "Nivel General",
        "salud ",
        "  ",
        "Mes anterior",
    ]
    header.append("Alimentos, nivel general")
    rows = [
        ["1", "x", "2023-05-01", "100,5", "9", "9", "3", "4"],
        ["7", "x", "2023-02-30", "7"],
        ["7", "x", "45047", "7"],
        ["2", "x", 45078, "n/d"],
        [None, "x", "05/2023", 101],
    ]
    files = {
        "named.xlsx": make_workbook(
            {"index": [header, *rows], "notes": [["fecha", "nota"], ["2023-05", "1"]]}
        ),
        "unnamed.xlsx": make_workbook(
            {"index": [["Corte", "Alimentos"], ["2023-05", "8"]]}, inline=True
        ),
        "dates only.xlsx": make_workbook({"index": [["fecha"], ["2023-05"]]}),
        "cut.xlsx": b"made-up damage",
    }
    roles = {
        "salud": None,
        "nivel general": "headline",
        "mes anterior": None,
        "alimentos, nivel general": "headline",
    }
    non_null_levels = {("2023-05", "nivel general"): 101.0, ("2023-06", "salud"): 2.0}
    expected = [
        ("named.xlsx", month, division, role, non_null_levels.get((month, division)))
        for month in ("2023-05", "2023-06")
        for division, role in roles.items()
    ]
    levels_df = masters.import_index_workbooks(inbox(spark, files), warehouse)
    assert_rows_equal(
        levels_df, [*expected, ("unnamed.xlsx", "2023-05", "alimentos", "food", 8.0)]
    )
    assert_rows_equal(
        warehouse.table("problems/index_levels").read().select("file_path", "problem"),
        [
            ("dates only.xlsx", "no_division_column"),
            ("cut.xlsx", "unreadable_workbook"),
        ],
    )


def test_series_includes_extra_divisions_and_uses_latest_delivery_per_division(
    spark, warehouse
):
    def make_delivery(sender: str, arrived_at: str, *rows: list):
        return inbox(
            spark, {f"{sender}/IPC.xlsx": make_workbook({"index": rows})}, arrived_at
        )

    header = [
        "Fecha",
        "Nivel general",
        "Alimentos frescos",
        "Alimentos",
        "Transporte",
        "Salud",
        "Bs. `varios`",
    ]
    files = (
        make_delivery(
            "old",
            "2024-01-01",
            header,
            ["2023-05", 1, 2, 3, 4, 5, 6],
            ["2023-06", 2, 4, 6, 8, 10, 12],
        )
        .union(
            make_delivery(
                "new",
                "2024-02-01",
                ["Fecha", "Salud", "Nivel general"],
                ["2023-06", 15, 3],
            )
        )
        .union(
            make_delivery("headless", "2024-03-01", ["Fecha", "Salud"], ["2023-06", 99])
        )
    )
    assert importing.import_sheets(files, warehouse) == ["cpi_sheet"]
    divisions_df = cpi.cpi_divisions(
        importing.read_imported_tables(warehouse)["cpi_sheet"], "2023-05"
    )
    doubled_divisions = [
        (name, 200.0)
        for name in ("alimentos", "alimentos (2)", "transporte", "bs. `varios`")
    ]
    assert_rows_equal(
        divisions_df.filter("month = '2023-06'").select("division", "division_index"),
        [("nivel_general", 300.0), ("salud", 300.0), *doubled_divisions],
    )
    assert_rows_equal(
        warehouse.table("problems/cpi_sheet").read().select("problem"),
        [("no_nivel_general_column",)],
    )
