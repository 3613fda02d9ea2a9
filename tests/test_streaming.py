"""Streaming jobs converge to the batch result regardless of micro-batch boundaries, restarts and replays."""

from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfindex.jobs.stored_baskets import get_basket_table
from shelfindex.operators.baskets import BASKET_COLUMNS
from shelfindex.storage.commits import move_to_history
from shelfindex.storage.scratch import materialize, get_shared_folder
from shelfindex.storage.tables import StoredTable
from shelfindex.streaming.archive_loader import ArchiveLoader
from shelfindex.streaming.arrivals import StreamJob, read_input_stream
from shelfindex.streaming.basket_refresh import BasketRefresh
from shelfindex.streaming.feed_monitor import FeedMonitor
from shelfindex.streaming.latest_prices import LatestPrices
from tests.building import (
    make_arrow_table,
    make_dataframe,
    inbox,
    utc_timestamp,
    add_row_numbers,
    make_small_panel,
    make_zip,
)
from tests.comparing import assert_rows_equal

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and runs the job from its checkpoint until caught up."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def write_and_process(job: StreamJob, rows: list[tuple]) -> None:
        pq.write_table(
            make_arrow_table(job.input_table, rows),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        job.catch_up(read_input_stream(spark, job.input_table, str(landing_dir)))

    return write_and_process


def make_feed_row(
    row_id: int,
    day: date,
    store: str,
    code: str,
    price: str,
    received_at: str = "2024-07-01T23:59:59",
) -> tuple:
    return row_id, day, utc_timestamp(received_at), "9", "1", store, code, None, price


def test_late_lines_refresh_only_affected_months(spark, warehouse, deliver):
    files = [
        (n, None, "file", [f"precio_2024{n:02}01"], utc_timestamp("2024-07-01"))
        for n in (1, 2)
    ]
    early_lines = [(n, "9", "1", "1", code, ["400"]) for n in (1, 2) for code in "12"]
    # These anchor prices show that January is in cents, so its prices of 400 become placeholders after rescaling.
    late_lines = [(1, "9", "1", store, "1", ["90000"]) for store in "23"]
    lines = add_row_numbers(
        [*early_lines, *late_lines, (1, "9", "1", "2", "2", ["70000"])]
    )
    panel = make_small_panel(spark, price_files=files, price_lines=lines)
    job = BasketRefresh(panel, warehouse)

    deliver(job, lines[:4])
    assert_rows_equal(
        job.result().select("month", "basket_total"),
        [("2024-01", 1200.0), ("2024-02", 1200.0)],
    )
    february_files = sorted(
        Path(get_basket_table(warehouse).path, "month=2024-02").iterdir()
    )
    deliver(job, lines[4:6])
    assert_rows_equal(job.result().select("month"), [("2024-02",)])
    deliver(job, lines[6:])
    job.apply(make_dataframe(spark, "price_lines", lines[6:]), 2)

    assert_rows_equal(job.result(), panel.store_baskets().select(*BASKET_COLUMNS))
    assert job.result().count() == 2
    assert (
        sorted(Path(get_basket_table(warehouse).path, "month=2024-02").iterdir())
        == february_files
    )
    assert_rows_equal(
        job.table("refreshed_months", "batch_id").read(),
        [("2024-01", 0), ("2024-02", 0), ("2024-01", 1), ("2024-01", 2)],
    )


def test_batch_cleans_only_affected_files(spark, warehouse):
    files = [
        (1, None, "first", ["precio_20240101", "precio_20240102"]),
        (2, None, "second", ["precio_20240102"]),
    ]
    first_file_lines = [(1, "9", "1", "1", code, ["100", "200"]) for code in "12"]
    lines = add_row_numbers(
        [
            *first_file_lines,
            *((2, "9", "1", store, code, ["600"]) for store in "12" for code in "13"),
        ]
    )
    panel = make_small_panel(spark, price_files=files, price_lines=lines)
    job = BasketRefresh(panel, warehouse)
    job.apply(make_dataframe(spark, "price_lines", lines[:2]), 0)

    initial_sum_files = job.sums.read([1]).inputFiles()
    for file in Path(job.lines.path, "file_id=1").rglob("*.parquet"):
        file.write_bytes(b"made-up damage")
    job.apply(make_dataframe(spark, "price_lines", lines[2:]), 1)
    job.apply(
        make_dataframe(
            spark, "price_lines", [(99, 1, "9", "1", "1", "not in the basket", ["1"])]
        ),
        2,
    )
    assert job.sums.read([1]).inputFiles() == initial_sum_files
    assert_rows_equal(
        job.result().select("store_id", "basket_total"), [(1, 3150.0), (2, 3750.0)]
    )
    assert_rows_equal(job.result(), panel.store_baskets().select(*BASKET_COLUMNS))


def test_retry_after_compaction_crash_does_not_duplicate_lines(
    spark, warehouse, monkeypatch
):
    # If double-counted, the one high anchor price would outweigh the others and the file would be read as cents.
    low_price_lines = [
        (1, "9", "1", store, code, ["100"]) for store in "12" for code in "12"
    ]
    lines = add_row_numbers([*low_price_lines, (1, "9", "1", "3", "1", ["90000"])])
    panel = make_small_panel(
        spark, price_files=[(1, None, "file", ["precio_20240101"])]
    )
    job = BasketRefresh(panel, warehouse, max_segments=1)
    job.apply(make_dataframe(spark, "price_lines", lines[:4]), 0)

    def fail_after_first_move(*args) -> None:
        move_to_history(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(
            "shelfindex.streaming.basket_refresh.move_to_history", fail_after_first_move
        )
        job.apply(make_dataframe(spark, "price_lines", lines[4:]), 1)
    job.apply(make_dataframe(spark, "price_lines", lines[4:]), 1)
    assert_rows_equal(
        job.result().select("store_id", "basket_total"), [(1, 300.0), (2, 300.0)]
    )
    assert (
        len(list(Path(job.lines.path, "file_id=1").iterdir())) == 1
        and job.lines.read().count() == 5
    )


def test_latest_prices_keeps_most_recent_date_and_ignores_invalid_rows(
    spark, warehouse, deliver
):
    job = LatestPrices(make_small_panel(spark), warehouse)
    initial_rows = [
        make_feed_row(1, TUESDAY, "1", "7", "20"),
        make_feed_row(2, MONDAY, "2", "7", "30"),
        make_feed_row(3, MONDAY, "3", "7", "40"),
    ]
    deliver(job, [])
    deliver(job, initial_rows)
    deliver(
        job,
        [
            make_feed_row(9, MONDAY, "1", "7", "10"),
            make_feed_row(8, MONDAY, "2", "07", "31"),
            make_feed_row(7, TUESDAY, "3", "7", "1"),
        ],
    )
    job.apply(make_dataframe(spark, "daily_prices", initial_rows), 1)
    assert_rows_equal(
        job.result().select("store_id", "price_date", "price"),
        [(1, TUESDAY, 20.0), (2, MONDAY, 31.0), (3, MONDAY, 40.0)],
    )


def test_crash_during_compaction_does_not_lose_data(
    spark, warehouse, deliver, monkeypatch
):
    job = LatestPrices(make_small_panel(spark), warehouse, max_segments=1)
    original_replace = StoredTable.replace_partitions
    deliver(job, [make_feed_row(1, MONDAY, "1", "7", "20")])

    def fail_after_partial_replace(table: StoredTable, df, replaced) -> None:
        original_replace(table, df, sorted(replaced)[:1])
        if replaced:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(StoredTable, "replace_partitions", fail_after_partial_replace)
        deliver(job, [make_feed_row(2, MONDAY, "2", "7", "30")])
    deliver(job, [])
    assert_rows_equal(job.result().select("store_id", "price"), [(1, 20.0), (2, 30.0)])
    assert len(job.segments.partitions()) == 1


def test_small_batches_do_not_rewrite_large_state_segment(spark, warehouse):
    job = LatestPrices(make_small_panel(spark), warehouse, max_segments=3)
    job.apply(
        make_dataframe(
            spark,
            "daily_prices",
            [make_feed_row(n, MONDAY, "1", str(n), "10") for n in range(1, 20_001)],
        ),
        0,
    )
    large_segment_files = set(job.segments.read().inputFiles())
    for batch_id in range(1, 7):
        job.apply(
            make_dataframe(
                spark,
                "daily_prices",
                [make_feed_row(batch_id, TUESDAY, "1", str(batch_id), "20")],
            ),
            batch_id,
        )
    assert (
        large_segment_files < set(job.segments.read().inputFiles())
        and len(job.segments.partitions()) <= 3
    )
    assert job.segments.read().count() == 20_006
    assert_rows_equal(
        job.result().groupBy("price").count(), [(10.0, 19_994), (20.0, 6)]
    )


def test_scratch_tables_are_deleted_after_each_batch(spark, warehouse, deliver):
    def list_scratch_tables() -> set[Path]:
        shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
        return set(shared_dir.glob(f"*{spark.sparkContext.applicationId}/scratch-*"))

    files = [(1, None, "file", ["precio_20240101"], utc_timestamp("2024-07-01"))]
    job = BasketRefresh(make_small_panel(spark, price_files=files), warehouse)
    tables_before = list_scratch_tables()
    deliver(job, add_row_numbers((1, "9", "1", "1", code, ["400"]) for code in "12"))
    assert job.result().count() == 1 and list_scratch_tables() == tables_before


def test_archives_without_duplicates_are_not_shuffled(spark, warehouse):
    job = ArchiveLoader(make_small_panel(spark), warehouse)
    batch_df = materialize(
        inbox(spark, {"diarios/a/mon.zip": b"", "diarios/a/tue.zip": b""})
    )
    archives = job._new_archives(batch_df, job.table("loaded", "batch_id"), 0)
    assert (
        "hashpartitioning"
        not in archives._jdf.queryExecution().executedPlan().toString()
    )
    assert archives.count() == 2


def test_store_product_counts_accumulate_across_batches(spark, warehouse, deliver):
    job = FeedMonitor(make_small_panel(spark), warehouse)
    deliver(
        job,
        [
            make_feed_row(1, MONDAY, "1", "1", "9"),
            make_feed_row(2, MONDAY, "2", "1", "9"),
            make_feed_row(3, TUESDAY, "1", "1", "9"),
        ],
    )
    assert_rows_equal(job.result(), [(MONDAY, 9, 2, 0, 2, 0), (TUESDAY, 9, 1, 0, 1, 0)])

    second_batch = [
        make_feed_row(4, MONDAY, "1", "2", "9", "2024-09-01"),
        make_feed_row(5, MONDAY, "2", "1", "9"),
        make_feed_row(6, MONDAY, "2", "2", "4"),
    ]
    deliver(job, second_batch)
    job.apply(make_dataframe(spark, "daily_prices", second_batch), 1)
    assert_rows_equal(job.result(), [(MONDAY, 9, 5, 1, 2, 1), (TUESDAY, 9, 1, 0, 1, 0)])


def test_archive_loader_deduplicates_paths_and_quarantines_corrupt_archives(
    spark, warehouse, deliver
):
    job = ArchiveLoader(make_small_panel(spark), warehouse)
    arrived_at = utc_timestamp("2024-07-01")
    prices_csv = "id_comercio,id_producto,productos_precio_lista\n9,1,10\n9,2,0\nx,1,10"
    # The second inner archive is deliberately corrupt.
    content = make_zip(
        {"lote_9.zip": make_zip({"p.csv": prices_csv}), "lote_12.zip": b"PK"}
    )
    deliver(
        job,
        [("diarios/a/mon.zip", arrived_at, content)] * 2
        + [("maestros/a/mon.zip", arrived_at, content)],
    )
    second_batch = [
        ("diarios/a/mon.zip", arrived_at, content),
        ("diarios/b/mon.zip", arrived_at, content),
        ("diarios/a/tue.zip", arrived_at, b""),
    ]
    deliver(job, second_batch)
    job.apply(make_dataframe(spark, "inbox_files", second_batch), 1)

    assert_rows_equal(job.summary(), [("mon", 9, 2, 4, 2, 2), ("mon", -1, 2, 2, 1, 2)])
    assert_rows_equal(
        job.table("quarantine", "batch_id").read().select("file_path", "problem"),
        [
            ("diarios/a/mon.zip", "bad_inner"),
            ("diarios/b/mon.zip", "bad_inner"),
            ("diarios/a/tue.zip", "bad_outer"),
        ],
    )
