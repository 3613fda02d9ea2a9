"""Tests that archive loading avoids redundant decompression and uses all cores. All archives are synthetic."""

from __future__ import annotations

import io
from collections import Counter
from threading import Barrier
from zipfile import ZIP_STORED, ZipFile

import pytest

from shelfindex.jobs import daily_archives
from shelfindex.sources import daily, unpack
from tests.building import inbox, make_zip
from tests.comparing import assert_rows_equal

MERCHANT_CSV = "id_comercio|id_bandera|razon_social\n9|1|Sur"


def unpack_blocks(content: bytes) -> list[dict]:
    part = {"part_name": "lote_9.zip", "damage": None, "entry": None}
    return list(
        unpack.inner_archive(part, lambda: io.BytesIO(content), unpack.BLOCK_BYTES)
    )


def test_members_within_buffer_limit_are_decompressed_once(monkeypatch):
    content = make_zip({f"{name}.csv": MERCHANT_CSV for name in "abc"})
    open_counts = Counter()
    original_open = ZipFile.open

    def counting_open(archive: ZipFile, name: str):
        open_counts[name] += 1
        return original_open(archive, name)

    monkeypatch.setattr(ZipFile, "open", counting_open)
    monkeypatch.setattr(unpack, "HELD_BYTES", 2 * len(MERCHANT_CSV))
    assert [block["text"] for block in unpack_blocks(content)] == ["9|1|Sur"] * 3
    assert open_counts == {"a.csv": 1, "b.csv": 1, "c.csv": 2}


@pytest.mark.parametrize("held_bytes", [0, unpack.HELD_BYTES])
def test_corrupt_member_invalidates_archive_whether_buffered_or_streamed(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(unpack, "HELD_BYTES", held_bytes)
    # Inject corruption into a member that produces no rows itself.
    content = make_zip(
        {"a.csv": MERCHANT_CSV, "notes.txt": "intact"}, ZIP_STORED
    ).replace(b"intact", b"broken")
    assert [block["status"] for block in unpack_blocks(content)] == [unpack.BAD_INNER]


def test_partition_count_rounds_up_to_multiple_of_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    archives_df = inbox(
        spark, {"mon.zip": make_zip({"lote_9.zip": make_zip({"m.csv": MERCHANT_CSV})})}
    )
    for n_splits, n_waves in ((1, 1), (n_cores, 1), (n_cores + 1, 2)):
        assert (
            daily.read_blocks(archives_df.repartition(n_splits)).rdd.getNumPartitions()
            == n_waves * n_cores
        )


def test_routed_rows_are_counted_and_written_concurrently(
    spark, warehouse, monkeypatch
):
    barrier = Barrier(2, timeout=30)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for name in ("_replace_archives", "materialize"):
        monkeypatch.setattr(
            daily_archives, name, with_barrier(getattr(daily_archives, name))
        )
    archives_df = inbox(
        spark,
        {
            "mon.zip": make_zip(
                {
                    "lote_9.zip": make_zip(
                        {"m.csv": MERCHANT_CSV, "x.csv": "a|b|c\n1|2|3"}
                    )
                }
            )
        },
    )
    routes_df = daily_archives.route_archive_members(archives_df, warehouse)
    assert_rows_equal(
        routes_df.select("kind", "n_rows"), [("merchants", 1), ("ignored", 1)]
    )
    assert_rows_equal(
        daily_archives.get_daily_table(warehouse, "raw_merchants")
        .read()
        .select("razon_social"),
        [("Sur",)],
    )
