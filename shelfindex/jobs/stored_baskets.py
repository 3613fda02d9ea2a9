"""Persist store baskets to a table and publish from it without rereading raw prices."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfindex.functions.dates import semester_of
from shelfindex.operators import baskets, maps, rankings
from shelfindex.operators.baskets import BASKET_COLUMNS
from shelfindex.panel import Panel
from shelfindex.storage.scratch import materialize
from shelfindex.storage.versioned import VersionedTable
from shelfindex.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RANKINGS = (rankings.CHAINS, rankings.METRO_CHAINS, rankings.NEIGHBOURHOODS)


def get_basket_table(warehouse: Warehouse) -> VersionedTable:
    """Return the store basket table, partitioned by month."""
    return warehouse.versioned_table("store_baskets", "month")


def get_semester_table(warehouse: Warehouse) -> VersionedTable:
    """Return the basket table partitioned for full-semester reloads. Each row records the load that wrote it."""
    return warehouse.versioned_table("semester_baskets", "semester")


def store_baskets(panel: Panel, warehouse: Warehouse) -> VersionedTable:
    """Compute basket values for every month in the panel and overwrite those partitions of the basket table."""
    table = get_basket_table(warehouse)
    table.replace_partitions(
        panel.store_baskets().select(*BASKET_COLUMNS), panel.months()
    )
    return table


def publish_rankings(
    panel: Panel, warehouse: Warehouse, month: str | None = None
) -> DataFrame:
    """Write and return a stored month's chain, metropolitan chain and neighbourhood rankings."""
    months = _resolve_months(warehouse, month)
    baskets_df = panel.locate(
        get_basket_table(warehouse).read(months), *rankings.attributes_for(RANKINGS)
    )
    table = warehouse.table("rankings", "month")
    table.replace_partitions(rankings.rank_baskets(baskets_df, RANKINGS), months)
    published_df = table.read(months)
    counts = dict(published_df.groupBy("report").count().collect())
    log.info(
        "groups ranked for %s: %s",
        months,
        {ranking.report: counts.get(ranking.report, 0) for ranking in RANKINGS},
    )
    return published_df


def publish_store_map(
    panel: Panel, warehouse: Warehouse, month: str | None = None
) -> DataFrame:
    """Write and return a stored month's map layer."""
    months = _resolve_months(warehouse, month)
    baskets_df = materialize(
        panel.locate(get_basket_table(warehouse).read(months), *maps.MAP_ATTRIBUTES)
    )
    table = warehouse.table("store_map", "month")
    table.replace_partitions(maps.store_layer(baskets_df), months)
    return table.read(months)


def load_semesters(
    panel: Panel,
    warehouse: Warehouse,
    load_no: int,
    semester: str | None = None,
    arrived_before: datetime | None = None,
) -> VersionedTable:
    """Overwrite one partition of the semester table, or by default every semester that has baskets.

    ``arrived_before`` reproduces a past load by ignoring later files. When a semester is given, only
    files with dates in it are read. Each row is tagged with ``load_no`` to identify the load that wrote it.
    """
    if arrived_before is not None:
        panel = panel.of_files(
            panel.tables["price_files"].filter(col("arrived_at") < arrived_before)
        )
    baskets_df = (
        panel.store_baskets()
        if semester is None
        else panel.store_baskets_in(semester_of("month") == semester)
    )
    output_df = baskets_df.select(
        *BASKET_COLUMNS,
        semester_of("month").alias("semester"),
        lit(load_no).cast("bigint").alias("load_no"),
    )
    table = get_semester_table(warehouse)
    table.replace_partitions(output_df, [] if semester is None else [semester])
    return table


def get_latest_changes(table: VersionedTable) -> DataFrame:
    """Return the diff between a basket table's last two versions. With only one version, every basket is new."""
    prior_versions = table.versions()[:-1]
    return baskets.revisions(
        table.read(version=prior_versions[-1]) if prior_versions else table.read([]),
        table.read(),
    )


def _resolve_months(warehouse: Warehouse, month: str | None) -> list[str]:
    """Return the given month as a list, falling back to the latest stored month, or ``[]`` if there is neither."""
    resolved_month = month or get_basket_table(warehouse).last_partition()
    return [resolved_month] if resolved_month else []
