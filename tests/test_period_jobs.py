"""Tests for the jobs that process wide price files: reruns, input validation, failures and recovery."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shelfindex.errors import (
    MissingBaseMonthError,
    MissingInput,
    MonthNotReportableError,
)
from shelfindex.jobs import (
    backfill,
    consolidation,
    month_report,
    period_series,
    stored_baskets,
)
from shelfindex.storage.bundles import KeyedBundles
from tests.building import (
    make_dataframe,
    utc_timestamp,
    add_row_numbers,
    make_small_panel,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

# (archive, file name with month and part number, price date, arrival date, price of every product in the file)
FILES = [
    ("2022A.zip", "062022_pais_parte1", "20220601", "2022-07-01", None),
    ("2022A.zip", "062022_pais_parte2", "20220620", "2022-07-01", None),
    ("2023A.zip", "052023_pais_parte1", "20230501", "2023-06-01", 100),
    ("2023A.zip", "052023_pais_parte2", "20230520", "2023-06-01", 100),
    ("2023A.zip", "062023_pais_parte1", "20230601", "2023-07-01", 110),
    ("2023B.zip", "072023_pais_parte1", "20230701", "2023-08-01", 120),
    ("2023B.zip", "072023_pais_parte2", "20230720", "2023-08-20", 140),
]
STORES = [(1, "9", "1", "1", None, None, "-34.58", "-58.42", "Capital")]
NATIONAL_ROWS = [
    ("2023A", "2023-05", 420.0),
    ("2023A", "2023-06", 462.0),
    ("2023B", "2023-07", 546.0),
]


def build_panel(spark, **tables):
    """Build a panel of two stores, one missing from the store master. Each basket costs seven times the file's price."""
    files = add_row_numbers(FILES)
    lines = [
        (file_id, "9", "1", store, barcode, [str(price)])
        for file_id, *_, price in files
        for store in "12"
        for barcode in "123"
    ]
    file_rows = [
        (
            file_id,
            archive,
            f"{name}.csv.gz",
            [f"precio_{day}"],
            utc_timestamp(arrived_at),
        )
        for file_id, archive, name, day, arrived_at, _ in files
    ]
    return make_small_panel(
        spark,
        **{"price_files": file_rows, "price_lines": add_row_numbers(lines), **tables},
    )


@pytest.fixture
def panel(spark):
    return build_panel(spark, store_master=STORES)


def national(warehouse):
    return (
        period_series.read_series(warehouse)
        .filter("area = 'national'")
        .select("period", "month", "basket_value")
    )


def get_last_run_statuses(warehouse, job=period_series.JOB):
    return dict(warehouse.run_log.last_runs(job).select("subject", "status").collect())


def test_rerun_overwrites_only_requested_periods(spark, panel, warehouse):
    assert period_series.process_periods(panel, warehouse) == ["2023A", "2023B"]
    assert get_last_run_statuses(warehouse) == {
        "2022A": "failed",
        "2023A": "completed",
        "2023B": "completed",
    }
    assert period_series.get_period_bundles(warehouse).values() == ["2023A", "2023B"]

    period_series.process_periods(panel, warehouse, ["2023A"])
    assert_rows_equal(national(warehouse), NATIONAL_ROWS)

    panel_without_lines = build_panel(spark, store_master=STORES, price_lines=[])
    assert (
        period_series.process_periods(panel_without_lines, warehouse, ["2023A"]) == []
    )
    assert_rows_equal(national(warehouse), NATIONAL_ROWS[2:])
    assert period_series.get_period_bundles(warehouse).values() == ["2023B"]
    assert not list(Path(warehouse.root).glob("periods/*/period=2023A/*.parquet"))

    period_series.process_periods(panel_without_lines, warehouse, ["2023B"])
    with pytest.raises(MissingInput, match="no period bundle"):
        consolidation.consolidate(panel, warehouse)
    assert get_last_run_statuses(warehouse, consolidation.JOB) == {"2023-05": "failed"}


def test_unknown_period_raises(panel, warehouse):
    with pytest.raises(MissingInput, match="2031A"):
        period_series.process_periods(panel, warehouse, ["2031A"])


def test_backfill_reprocesses_partially_written_period_and_skips_completed(
    panel, warehouse, monkeypatch
):
    assert backfill.backfill(panel, warehouse, stop_after=1) == ["2023A"]

    def interrupt_after_partial_write(self, tables, values):
        self.table(period_series.BASKETS_TABLE).replace_partitions(
            tables[period_series.BASKETS_TABLE].limit(1)
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedBundles, "write", interrupt_after_partial_write)
        backfill.backfill(panel, warehouse)
    assert get_last_run_statuses(warehouse)["2023B"] == "started"

    assert backfill.backfill(panel, warehouse) == ["2023B"]
    assert_rows_equal(national(warehouse), NATIONAL_ROWS)
    assert_rows_equal(
        backfill.get_period_status(panel, warehouse),
        [
            ("2022A", "failed", 2, 0, 0, []),
            ("2023A", "completed", 3, 4, 2, ["2023-05", "2023-06"]),
            ("2023B", "completed", 2, 2, 2, ["2023-07"]),
        ],
    )


def test_backfill_continues_after_unreadable_period(panel, warehouse):
    lines_table = warehouse.table("lines", "file_id")
    lines_table.overwrite(panel.tables["price_lines"])
    damage(Path(lines_table.path, "file_id=3"))
    assert backfill.backfill(
        panel.replacing(price_lines=lines_table.read()), warehouse
    ) == ["2023B"]
    assert get_last_run_statuses(warehouse) == {
        "2022A": "failed",
        "2023A": "failed",
        "2023B": "completed",
    }


def damage(directory: Path) -> None:
    for file in directory.glob("*.parquet"):
        file.write_bytes(b"made-up damage")


def test_consolidation(spark, panel, warehouse):
    with pytest.raises(MissingInput, match="no period bundle"):
        consolidation.consolidate(panel, warehouse)
    assert get_last_run_statuses(warehouse, consolidation.JOB) == {"2023-05": "failed"}

    period_series.process_periods(panel, warehouse)
    assert consolidation.consolidate(panel, warehouse).names() == [
        "national",
        "region",
        "province",
        "methodology",
    ]

    panel_with_cpi = panel.replacing(
        cpi_sheet=make_dataframe(
            spark, "cpi_sheet", [(1, "2023-06", "50"), (2, "2023-07", "55")]
        )
    )
    comparison = consolidation.consolidate(panel_with_cpi, warehouse, "2023-06").read(
        "comparison"
    )
    assert_rows_equal(
        comparison.select("month", "index_gap"),
        [("2023-06", 0.0), ("2023-07", 546 / 4.62 - 110)],
    )
    with pytest.raises(MissingBaseMonthError, match="2023-05"):
        consolidation.consolidate(panel_with_cpi, warehouse)
    assert get_last_run_statuses(warehouse, consolidation.JOB) == {
        "2023-05": "failed",
        "2023-06": "completed",
    }


def test_unreadable_bundles_and_missing_tables_are_skipped_and_reported(
    spark, panel, warehouse
):
    period_series.process_periods(panel, warehouse)
    bundles = period_series.get_period_bundles(warehouse)
    damage(Path(bundles.table("region_series").path, "period=2023A"))
    national_series = (
        bundles.table("national_series")
        .read(["2023B"])
        .withColumn("period", lit("2024"))
    )
    bundles.write({"national_series": national_series}, ["2024"])

    assert_rows_equal(
        consolidation.read_all_series(warehouse).groupBy("period").count(),
        [("2023B", 3), ("2024", 1)],
    )
    assert_rows_equal(
        warehouse.table("problems/consolidation").read(),
        [
            ("2023A", "unreadable_bundle", None),
            ("2024", "absent_table", "province_series"),
            ("2024", "absent_table", "region_series"),
        ],
    )


def test_month_report_selects_default_month_and_is_idempotent(panel, warehouse):
    assert month_report.report_month(panel, warehouse) == "2023-07"
    assert month_report.report_month(panel, warehouse, "2023-07") == "2023-07"
    reports = month_report.month_reports(warehouse)
    assert_rows_equal(
        reports.table("summary").read(),
        [("2023-07", 2, 910.0, 910.0, 910.0, 910.0, 0.0, 1)],
    )
    assert_rows_equal(
        reports.table("store_map").read().select("store_id", "chain"), [(1, "Alba")]
    )
    assert_rows_equal(
        reports.table("rankings").read().select("report", "name"),
        [("chain", "Alba"), ("metro_chain", "Alba"), ("province", "Capital")],
    )


@pytest.mark.parametrize(
    ("month", "reason"),
    [
        ("2021-01", "has an archive"),
        ("2023-06", "fewer than 2 files"),
        ("2022-06", "enough products"),
    ],
)
def test_unreportable_month_raises_with_reason(panel, warehouse, month, reason):
    with pytest.raises(MonthNotReportableError, match=f"{month}.*{reason}"):
        month_report.report_month(panel, warehouse, month)


def test_month_report_requires_store_master(spark, warehouse):
    with pytest.raises(MissingInput, match="store_master"):
        month_report.report_month(build_panel(spark), warehouse)


def test_publishing_requires_stored_baskets_but_not_prices(spark, panel, warehouse):
    panel_without_prices = make_small_panel(spark, store_master=STORES)
    with pytest.raises(MissingInput, match="store_baskets"):
        stored_baskets.publish_rankings(panel_without_prices, warehouse)

    stored_baskets.store_baskets(panel, warehouse)
    latest_rankings = stored_baskets.publish_rankings(panel_without_prices, warehouse)
    assert_rows_equal(
        latest_rankings.select("month", "report", "mean_basket"),
        [("2023-07", name, 910.0) for name in ("chain", "metro_chain")],
    )
    may_store_map = stored_baskets.publish_store_map(
        panel_without_prices, warehouse, "2023-05"
    )
    assert_rows_equal(
        may_store_map.select("month", "basket_total"), [("2023-05", 700.0)]
    )


def test_reload_overwrites_only_requested_semester(spark, panel, warehouse):
    def read_semester_rows() -> list[tuple]:
        return collect_sorted_rows(
            stored_baskets.get_semester_table(warehouse)
            .read()
            .select("month", "basket_total", "load_no")
            .distinct()
        )

    first_semester_rows = [("2023-05", 700.0, 1), ("2023-06", 770.0, 1)]
    stored_baskets.load_semesters(
        panel, warehouse, 1, arrived_before=utc_timestamp("2023-08-10")
    )
    assert read_semester_rows() == [*first_semester_rows, ("2023-07", 840.0, 1)]
    for _ in range(2):
        stored_baskets.load_semesters(panel, warehouse, 2, "2023B")
        assert read_semester_rows() == [*first_semester_rows, ("2023-07", 910.0, 2)]
    stored_baskets.load_semesters(
        build_panel(spark, price_lines=[]), warehouse, 3, "2023B"
    )
    assert read_semester_rows() == first_semester_rows
