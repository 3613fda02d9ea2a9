"""Tests that a load writes a bounded number of partitions per day and that each archive can still be replaced."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfindex.jobs import daily_archives, importing
from shelfindex.storage.archive_folders import FOLDERS_PER_DAY
from tests.building import inbox, make_small_panel, make_zip
from tests.comparing import assert_rows_equal

STORE_KEY_HEADER = "id_comercio|id_bandera|id_sucursal"
SENDERS = [str(sender) for sender in range(10, 10 + 3 * FOLDERS_PER_DAY)]


def sender_archive_path(sender: str) -> str:
    return f"diarios/{sender}/2024-07-01.zip"


def make_delivery(
    spark: SparkSession, senders: Iterable[str], label: str | None
) -> DataFrame:
    """Build a DataFrame with one synthetic archive per sender.

    ``label`` is used as the product ID, store name and merchant name. If it is None, the archives contain no rows.
    """

    def make_archive(sender: str) -> bytes:
        members = {
            "p.csv": f"{STORE_KEY_HEADER}|id_producto\n9|1|{sender}|{label}",
            "s.csv": f"{STORE_KEY_HEADER}|sucursales_nombre|sucursales_latitud\n9|1|1|{label}|-34",
            "m.csv": f"id_comercio|id_bandera|razon_social\n9|1|{label}",
        }
        return make_zip({"lote_9.zip": make_zip(members if label else {})})

    return inbox(
        spark, {sender_archive_path(sender): make_archive(sender) for sender in senders}
    )


def count_partition_folders(table_path: str) -> int:
    return len(list(Path(table_path).glob("*/archive=*")))


def test_feed_archives_share_partitions_and_reload_rewrites_only_one(spark, warehouse):
    def load_feed(senders: list[str], label: str) -> list[tuple]:
        importing.import_daily_feed(make_delivery(spark, senders, label), warehouse)
        feed_df = importing.read_imported_tables(warehouse)["daily_prices"]
        return [(row.id_sucursal, row.id_producto) for row in sorted(feed_df.collect())]

    assert load_feed(SENDERS, "old") == [(sender, "old") for sender in SENDERS]
    for table_name in ("daily_prices", "daily_archives"):
        assert (
            1
            < count_partition_folders(warehouse.path(f"inputs/{table_name}"))
            <= FOLDERS_PER_DAY
        )
    original_files = list(
        Path(warehouse.path("inputs/daily_prices")).rglob("*.parquet")
    )
    assert load_feed(SENDERS[:1], "new") == [
        (SENDERS[0], "new"),
        *((sender, "old") for sender in SENDERS[1:]),
    ]
    assert len({file.parent for file in original_files if not file.exists()}) == 1


def test_reloading_archive_as_empty_removes_its_merchants_from_shared_partition(
    spark, warehouse
):
    daily_archives.load_store_and_merchant_tables(
        make_delivery(spark, SENDERS, "old"), warehouse
    )
    assert (
        count_partition_folders(warehouse.path("daily/raw_merchants"))
        <= FOLDERS_PER_DAY
    )
    dimensions = daily_archives.load_store_and_merchant_tables(
        make_delivery(spark, SENDERS[:1], None), warehouse
    )
    assert_rows_equal(
        dimensions.table("merchants").read().select("razon_social", "n_copies"),
        [("old", len(SENDERS) - 1)],
    )


def test_store_is_not_double_counted_when_archive_moves_to_shared_partition(
    spark, warehouse
):
    daily_archives.load_store_and_merchant_tables(
        make_delivery(spark, SENDERS[:2], "old"), warehouse
    )
    stores_table = daily_archives.load_store_and_merchant_tables(
        make_delivery(spark, SENDERS[1:], "new"), warehouse
    ).table("stores")
    assert (
        count_partition_folders(warehouse.path("daily/raw_stores"))
        <= 2 + FOLDERS_PER_DAY
    )
    assert_rows_equal(
        stores_table.read().select("sucursales_nombre", "n_copies"),
        [("old", 1), ("new", len(SENDERS) - 1)],
    )


def test_routing_to_shared_partitions_preserves_existing_archives(spark, warehouse):
    senders_by_label = {"old": SENDERS[:-5], "new": SENDERS[5:]}
    for label, senders in senders_by_label.items():
        assert daily_archives.route_archive_members(
            make_delivery(spark, senders, label), warehouse
        ).count() == 3 * len(senders)
    products_table = daily_archives.get_daily_table(warehouse, "raw_products")
    assert count_partition_folders(products_table.path) <= FOLDERS_PER_DAY
    latest_label_by_path = {
        sender_archive_path(sender): label
        for label, senders in senders_by_label.items()
        for sender in senders
    }
    assert_rows_equal(
        products_table.read().select("file_path", "id_producto"),
        latest_label_by_path.items(),
    )


def test_metrics_are_reported_per_archive_in_shared_partitions(spark, warehouse):
    for senders in (SENDERS[:-5], SENDERS[5:]):
        metrics_df = daily_archives.process_archives(
            make_small_panel(spark), warehouse, make_delivery(spark, senders, "7")
        )
        assert_rows_equal(
            metrics_df.select("file_path", "n_rows"),
            [(sender_archive_path(sender), 1) for sender in senders],
        )
    assert (
        count_partition_folders(warehouse.path("daily/enriched_prices"))
        <= FOLDERS_PER_DAY
    )
