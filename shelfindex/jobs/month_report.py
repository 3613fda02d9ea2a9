"""Build a month's rankings, summary and store map from its two raw price files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from shelfindex.errors import MonthNotReportableError
from shelfindex.operators import dispersion, maps, rankings
from shelfindex.operators.lookups import collect_reference_rows, materialize_lookup
from shelfindex.panel import Panel
from shelfindex.sources import listing
from shelfindex.storage.bundles import KeyedBundles
from shelfindex.storage.scratch import (
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from shelfindex.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RANKINGS = (
    rankings.CHAINS,
    rankings.METRO_CHAINS,
    rankings.PROVINCES_AS_SPELLED,
    rankings.NEIGHBOURHOODS,
)

_SKIP_REASONS = {
    listing.NO_ARCHIVE: "neither its semester nor its year has an archive",
    listing.INCOMPLETE: f"its archive holds fewer than {listing.FILES_PER_MONTH} files for it",
    listing.READY: "no store has enough products for a basket",
}


def month_reports(warehouse: Warehouse) -> KeyedBundles:
    """Return the ``rankings``, ``summary`` and ``store_map`` tables, keyed by month."""
    return warehouse.bundles("month_reports", "month")


def report_month(panel: Panel, warehouse: Warehouse, month: str | None = None) -> str:
    """Write one month's report and return the month. Defaults to the calendar month before the latest delivery."""
    if month is None:
        months_df = listing.list_due_months(panel.tables["price_files"]).filter(
            "is_default"
        )
    else:
        months_df = create_local_dataframe(
            panel.spark, [{"month": month}], "month string"
        )
    skip_reasons = _report_months(panel, warehouse, months_df)
    if not skip_reasons:
        raise MonthNotReportableError("no month has been delivered yet")
    [(month, skip_reason)] = skip_reasons.items()
    if skip_reason:
        raise MonthNotReportableError(f"{month} cannot be reported: {skip_reason}")
    return month


def report_all_months(panel: Panel, warehouse: Warehouse) -> dict[str, str | None]:
    """Write reports for all due months in one pass. Return each month's skip reason, or None if it was reported."""
    skip_reasons = _report_months(
        panel, warehouse, listing.list_due_months(panel.tables["price_files"])
    )
    for month, skip_reason in skip_reasons.items():
        if skip_reason:
            log.warning("%s cannot be reported: %s", month, skip_reason)
    return skip_reasons


def _report_months(
    panel: Panel, warehouse: Warehouse, months_df: DataFrame
) -> dict[str, str | None]:
    panel.tables.require("store_master", "price_lines")
    files_df = panel.tables["price_files"]
    sources_df = materialize_lookup(
        listing.select_month_sources(files_df, materialize_lookup(months_df))
    )
    ready_panel = panel.of_files(
        listing.select_source_files(
            files_df, sources_df.filter(col("status") == listing.READY)
        )
    )

    # A file may contain dates from an adjacent month; exclude them so they do not leak into that month's report.
    prices_df = materialize(
        ready_panel.monthly_prices(basket_only=True, by=["named_month"]).filter(
            "month = named_month"
        )
    )
    attributes = dict.fromkeys(
        [*rankings.attributes_for(RANKINGS), *maps.MAP_ATTRIBUTES]
    )
    baskets_df = materialize(
        ready_panel.locate(ready_panel.value_baskets(prices_df), *attributes)
    )

    null_counts_df = materialize_lookup(
        baskets_df.groupBy("month").agg(
            count_if(isnull("province")).alias("n_no_province")
        )
    )
    reported_months = dict(collect_reference_rows(null_counts_df))
    summary_df, store_map_df = run_concurrently(
        panel.spark,
        [
            lambda: dispersion.month_summaries(baskets_df),
            lambda: maps.store_layer(baskets_df),
        ],
    )
    tables = {
        "rankings": rankings.rank_baskets(baskets_df, RANKINGS),
        "summary": summary_df.join(null_counts_df, "month"),
        "store_map": store_map_df,
    }
    month_reports(warehouse).write(tables, reported_months)
    log.info("baskets without a province, by month: %s", reported_months)
    return {
        month: None if month in reported_months else _SKIP_REASONS[status]
        for month, status in sorted(
            collect_reference_rows(sources_df.select("month", "status"))
        )
    }
