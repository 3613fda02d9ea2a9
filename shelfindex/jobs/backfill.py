"""Backfill all available periods, resuming from the run log after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_distinct, sort_array

from shelfindex.columns import STORE_KEY
from shelfindex.jobs import period_series
from shelfindex.operators.lookups import collect_distinct_values
from shelfindex.panel import Panel
from shelfindex.sources import listing
from shelfindex.storage.run_log import COMPLETED
from shelfindex.storage.scratch import create_local_dataframe
from shelfindex.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def list_completed_periods(warehouse: Warehouse) -> list[str]:
    """Return the periods whose latest run completed, sorted by name."""
    completed_runs = warehouse.run_log.last_runs(period_series.JOB).filter(
        col("status") == COMPLETED
    )
    return collect_distinct_values(completed_runs, "subject")


def backfill(
    panel: Panel, warehouse: Warehouse, stop_after: int | None = None
) -> list[str]:
    """Process all periods not marked completed in the run log, in name order, and return those that complete.

    Interrupted or failed periods are reprocessed from scratch. ``stop_after`` ends the run
    once that many periods have completed, to spread a long backfill over several sessions.
    """
    pending = sorted(
        set(period_series.list_available_periods(panel))
        - set(list_completed_periods(warehouse))
    )
    target_count = len(pending) if stop_after is None else stop_after
    completed: list[str] = []
    while pending and (n_remaining := target_count - len(completed)) > 0:
        completed += _process_with_fallback(panel, warehouse, pending[:n_remaining])
        pending = pending[n_remaining:]
    return completed


def _process_with_fallback(
    panel: Panel, warehouse: Warehouse, periods: Sequence[str]
) -> list[str]:
    """Process periods as one batch. On error, retry each period individually to isolate the failure."""
    try:
        return period_series.process_periods(panel, warehouse, periods)
    except Exception:
        log.exception("processing %s failed", ", ".join(periods))
        if len(periods) == 1:
            return []
        return [
            period
            for period in periods
            if _process_with_fallback(panel, warehouse, [period])
        ]


def get_period_status(panel: Panel, warehouse: Warehouse) -> DataFrame:
    """Return each available period's latest run status (default ``pending``), file count and stored basket stats."""
    file_counts = (
        listing.with_period(panel.tables["price_files"])
        .groupBy("period")
        .agg(count("*").alias("n_files"))
    )
    runs = warehouse.run_log.last_runs(period_series.JOB).selectExpr(
        "subject AS period", "status"
    )
    basket_stats = (
        _read_stored_baskets(warehouse)
        .groupBy("period")
        .agg(
            count("*").alias("n_baskets"),
            count_distinct(*STORE_KEY).alias("n_stores"),
            sort_array(collect_set("month")).alias("months"),
        )
    )
    return (
        file_counts.join(runs, "period", "left")
        .join(basket_stats, "period", "left")
        .fillna(0)
        .fillna("pending", subset="status")
        .selectExpr(
            "period",
            "status",
            "n_files",
            "n_baskets",
            "n_stores",
            "coalesce(months, array()) AS months",
        )
    )


def _read_stored_baskets(warehouse: Warehouse) -> DataFrame:
    table = period_series.get_period_bundles(warehouse).table(
        period_series.BASKETS_TABLE
    )
    if table.exists():
        return table.read()
    key_schema = ", ".join(f"{name} bigint" for name in STORE_KEY)
    return create_local_dataframe(
        warehouse.spark, [], f"period string, {key_schema}, month string"
    )
