"""Load daily archives into tables partitioned by day (``label``) and ``archive``.

``archives`` holds rows of ``inbox_files``: a single archive, a directory of archives, or a streaming micro-batch.
Reloading an archive overwrites only its own rows; see :mod:`~shelfindex.storage.archive_folders`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, count_distinct, desc, lit

from shelfindex.columns import STORE_KEY
from shelfindex.operators import coverage, feed
from shelfindex.operators.lookups import broadcast_if_small, is_in_table
from shelfindex.operators.stores import STORE_ATTRIBUTES
from shelfindex.panel import Panel
from shelfindex.sources import daily
from shelfindex.storage.archive_folders import ArchivePartitioner
from shelfindex.storage.bundles import KeyedBundles
from shelfindex.storage.run_log import COMPLETED, FAILED
from shelfindex.storage.scratch import cached, materialize, run_concurrently
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.warehouse import Warehouse

JOB = "daily_archive"


def get_daily_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return a daily table by name: ``prices``, ``enriched_prices``, ``broken`` or ``raw_<kind>``."""
    return warehouse.table(
        f"daily/{name}", "label", "archive", cluster_by=("file_path",)
    )


def route_archive_members(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Route each CSV file's raw rows to ``raw_<kind>`` based on its header, and return each file's destination."""
    with cached(daily.read_blocks(archives)) as blocks:
        write = partial(
            _replace_archives,
            warehouse,
            archives,
            _build_raw_tables(blocks, list(daily.KNOWN_COLUMNS)),
        )
        _, routes = run_concurrently(
            warehouse.spark,
            [write, partial(materialize, daily.list_member_routes(blocks))],
        )
    return routes


def load_products(archives: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Write the archives' price lists to the typed table ``prices``."""
    _replace_archives(
        warehouse,
        archives,
        {"prices": daily.parse_product_rows(daily.read_blocks(archives))},
    )
    return get_daily_table(warehouse, "prices")


def load_store_and_merchant_tables(
    archives: DataFrame, warehouse: Warehouse
) -> KeyedBundles:
    """Rebuild the deduplicated ``stores`` and ``merchants`` for each affected day from all its loaded archives."""
    kinds = [daily.STORES, daily.MERCHANTS]
    with cached(
        daily.read_blocks(archives, with_prices=False).filter(col("kind").isin(kinds))
    ) as blocks:
        labels = _replace_archives(
            warehouse, archives, _build_raw_tables(blocks, kinds)
        ).archives.select("label")
    bundles = warehouse.bundles("directories", "label")
    raw_tables = {
        kind: get_daily_table(warehouse, f"raw_{kind}").read(labels) for kind in kinds
    }
    bundles.write(
        {kind: daily.deduplicate_rows(raw_tables[kind], kind) for kind in kinds}, labels
    )
    return bundles


def process_archives(
    panel: Panel, warehouse: Warehouse, archives: DataFrame, label: str | None = None
) -> DataFrame:
    """Extract and enrich the archives, log a run for each, and return one row of metrics per archive.

    Corrupt nested archives are recorded in ``broken`` and skipped. An archive fails only if it has
    no price rows at all. If a master table is missing, its attributes are null.
    """
    labelled_archives = _label_archives(archives, label)
    products = panel.product_lookup() if "product_master" in panel.tables else None
    stores = (
        panel.store_lookup(*STORE_ATTRIBUTES)
        if "store_master" in panel.tables
        else None
    )
    with (
        warehouse.run_log.running(
            JOB, labelled_archives.selectExpr("file_path AS subject")
        ) as run,
        cached(daily.read_blocks(archives, label)) as blocks,
    ):
        prices = daily.parse_product_rows(blocks)
        tables = {
            "enriched_prices": feed.enrich(
                prices.filter(~panel.is_excluded), products, stores
            ),
            "broken": daily.find_corrupt_archives(blocks),
            **_build_raw_tables(blocks, [daily.STORES, daily.MERCHANTS]),
        }
        partitioner = _replace_archives(warehouse, archives, tables, label)
        enriched = partitioner.read(get_daily_table(warehouse, "enriched_prices"))
        metrics = materialize(
            _compute_archive_metrics(labelled_archives, blocks, enriched)
        )
        run.outputs = [get_daily_table(warehouse, name).path for name in tables]
        failed = metrics.filter(col("status") == FAILED).selectExpr(
            "file_path AS subject"
        )
        run.fail(
            is_in_table("subject", failed), "the archive has no readable price row"
        )
    return metrics


def export_product_coverage(
    panel: Panel, warehouse: Warehouse, archives: DataFrame, day: str | None = None
) -> KeyedBundles:
    """Export the listed ``products`` (by descending row count) and ``provinces`` coverage for one day or all days."""
    if day is not None:
        archives = archives.filter(daily.archive_label() == day)
    rows = daily.parse_product_rows(daily.read_blocks(archives)).filter(
        ~panel.is_excluded
    )
    rows = materialize(rows.select("label", "product_id", *STORE_KEY))
    stores = panel.store_lookup("province", "chain")
    products = coverage.describe_products(
        coverage.product_reach(rows, stores, by=["label"]), panel.product_lookup()
    )
    provinces = coverage.province_coverage(rows, stores, by=["label"])
    exports = warehouse.bundles("product_universe", "label")
    order = {"products": [desc("n_rows"), asc("product_id")]}
    exports.write(
        {"products": products, "provinces": provinces},
        _label_archives(archives).select("label"),
        order,
    )
    return exports


def _label_archives(archives: DataFrame, label: str | None = None) -> DataFrame:
    return archives.select("file_path", daily.archive_label(label))


def _build_raw_tables(blocks: DataFrame, kinds: Sequence[str]) -> dict[str, DataFrame]:
    return {f"raw_{kind}": daily.align_rows_by_header(blocks, kind) for kind in kinds}


def _replace_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    tables: Mapping[str, DataFrame],
    label: str | None = None,
) -> ArchivePartitioner:
    """Overwrite the archives' rows in each named table, and return the partitioner that locates them."""
    partitioner = ArchivePartitioner.of(archives, daily.archive_label(label))
    writes = (
        partial(partitioner.replace, get_daily_table(warehouse, name), df)
        for name, df in tables.items()
    )
    run_concurrently(warehouse.spark, writes)
    return partitioner


def _compute_archive_metrics(
    labelled_archives: DataFrame, blocks: DataFrame, enriched: DataFrame
) -> DataFrame:
    counts = materialize(
        enriched.groupBy("file_path", "label").agg(
            count("*").alias("n_rows"),
            count_distinct("product_id").alias("n_products"),
            count_distinct(*STORE_KEY).alias("n_stores"),
            count("brand").alias("n_with_brand"),
            count("province").alias("n_with_province"),
        )
    )
    # Re-parse only archives with no enriched rows, since they may still contain prices from excluded merchants.
    unmatched = blocks.filter(col("kind") == daily.PRODUCTS).join(
        broadcast_if_small(counts), "file_path", "left_anti"
    )
    with_prices = (
        counts.select("file_path")
        .union(daily.list_member_routes(unmatched).select("file_path"))
        .distinct()
    )
    return (
        labelled_archives.join(
            with_prices.withColumn("status", lit(COMPLETED)), "file_path", "left"
        )
        .join(counts, ["file_path", "label"], "left")
        .fillna(FAILED, subset="status")
        .fillna(0)
    )
