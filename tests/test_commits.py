"""Tests for atomic commits: after a writer crash, readers see the old or new snapshot, and a retry leaves no stale data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from shelfindex.errors import UnmanagedDirectoryError, MissingInput
from shelfindex.jobs import stored_baskets
from shelfindex.storage import filesystem
from tests.building import STORE_KEY_SCHEMA, make_dataframe
from tests.comparing import assert_rows_equal

ROW_SCHEMA = "amount bigint, semester string"
OLD = [(1, "2023A"), (2, "2023B"), (3, "2024A")]
NEW_ROWS = [(1, "2023A"), (20, "2023B"), (40, "2024B")]


@contextmanager
def crash_on_renaming_to(fragment: str) -> Iterator[None]:
    original_rename = filesystem.rename

    def failing_rename(spark, path: str, new_path: str) -> None:
        if fragment in new_path:
            raise OSError("made-up crash")
        original_rename(spark, path, new_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(filesystem, "rename", failing_rename)
        yield


@pytest.mark.parametrize(
    "step, visible",
    [("/_commits/", OLD), (".history/", NEW_ROWS)],
    ids=["switching", "retiring"],
)
def test_crash_during_commit_leaves_consistent_snapshot_and_retry_cleans_up(
    spark, warehouse, step, visible
):
    table = stored_baskets.get_semester_table(warehouse)
    table.replace_partitions(make_dataframe(spark, ROW_SCHEMA, OLD))
    unchanged_files = table.read(["2023A"]).inputFiles()
    with crash_on_renaming_to(step):
        table.replace_partitions(
            make_dataframe(spark, ROW_SCHEMA, NEW_ROWS[1:]), ["2024A"]
        )
    assert_rows_equal(table.read(), visible)
    assert table.partitions() == [semester for _, semester in visible]

    table.replace_partitions(make_dataframe(spark, ROW_SCHEMA, NEW_ROWS[1:]), ["2024A"])
    assert_rows_equal(table.read(), NEW_ROWS)
    assert_rows_equal(
        spark.read.parquet(table.path).select("amount", "semester"), NEW_ROWS
    )
    assert table.read(["2023A"]).inputFiles() == unchanged_files and unchanged_files[
        0
    ].endswith(".snappy.parquet")
    assert_rows_equal(table.read(version=1), OLD)


def test_first_successful_commit_creates_table_even_when_empty(spark, warehouse):
    table = stored_baskets.get_semester_table(warehouse)
    with crash_on_renaming_to("/_commits/"):
        table.replace_partitions(make_dataframe(spark, ROW_SCHEMA, OLD))
    with pytest.raises(MissingInput, match="no table"):
        table.read()
    table.replace_partitions(make_dataframe(spark, ROW_SCHEMA, []))
    assert (
        table.read().isEmpty()
        and table.read().columns == ["amount", "semester"]
        and table.versions() == [2]
    )
    with pytest.raises(MissingInput, match="no version 1"):
        table.read(version=1)


def test_write_to_unmanaged_directory_raises_and_preserves_files(spark, warehouse):
    notes_path = Path(warehouse.path("report"), "edition-1", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("someone's own file")
    with pytest.raises(UnmanagedDirectoryError):
        warehouse.bundle("report").write({})
    assert notes_path.exists()


def test_bundle_directory_contains_only_current_edition(spark, warehouse):
    bundle = warehouse.bundle("report", "csv")
    old_df = make_dataframe(spark, ROW_SCHEMA, OLD)
    new_df = make_dataframe(spark, ROW_SCHEMA, NEW_ROWS)
    bundle.write({"kept": old_df, "emptied": old_df})
    with crash_on_renaming_to("/_commits/"):
        bundle.write({"never published": new_df})
    assert bundle.names() == ["kept", "emptied"]

    bundle.write({"kept": new_df, "emptied": new_df.limit(0)})
    assert {file.parent for file in Path(bundle.path).rglob("*.csv")} == {
        Path(bundle.path, "edition-3", "kept")
    }
    assert bundle.editions() == [1, 3]
    assert_rows_equal(bundle.read("kept"), NEW_ROWS)
    assert_rows_equal(bundle.read("emptied", edition=1), OLD)


def test_get_latest_changes_diffs_last_two_versions(spark, warehouse):
    table = stored_baskets.get_basket_table(warehouse)

    def write_and_get_changes(totals: dict[int, float]):
        rows = [
            (9, 1, store_id, "2024-01", total) for store_id, total in totals.items()
        ]
        table.replace_partitions(
            make_dataframe(
                spark, f"{STORE_KEY_SCHEMA}, month string, basket_total double", rows
            )
        )
        return stored_baskets.get_latest_changes(table).select("store_id", "revision")

    assert_rows_equal(
        write_and_get_changes({1: 10.0, 2: 20.0, 3: 30.0}),
        [(store_id, "added") for store_id in (1, 2, 3)],
    )
    assert_rows_equal(
        write_and_get_changes({2: 20.001, 3: 30.01, 4: 1.0}),
        [(1, "removed"), (2, "unchanged"), (3, "revised"), (4, "added")],
    )
