"""Merge the stored periods into one time series and compare it with the official price index."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfindex.errors import MissingInput
from shelfindex.jobs import period_series
from shelfindex.operators import rollups, series
from shelfindex.panel import Panel
from shelfindex.sources.cpi import cpi_series
from shelfindex.storage.bundles import Bundle
from shelfindex.storage.scratch import create_local_dataframe, materialize
from shelfindex.storage.warehouse import Warehouse

JOB = "consolidation"


def read_all_series(warehouse: Warehouse) -> DataFrame:
    """Read the series from all stored period bundles, skipping and reporting corrupt bundles and missing tables."""
    bundles = period_series.get_period_bundles(warehouse)
    periods = bundles.values()
    if not periods:
        raise MissingInput(f"no period bundle under {bundles.path}")
    problems = [
        {"period": period, "problem": "absent_table", "detail": name}
        for name in period_series.SERIES_TABLES
        for period in sorted(set(periods) - set(bundles.table(name).partitions()))
    ]
    readable, series_df = periods, _try_read_series(warehouse, periods)
    if series_df is None:
        readable = [
            period
            for period in periods
            if _try_read_series(warehouse, [period]) is not None
        ]
        problems += [
            {"period": period, "problem": "unreadable_bundle"}
            for period in periods
            if period not in readable
        ]
        series_df = period_series.read_series(warehouse, readable)
    problems_df = create_local_dataframe(
        warehouse.spark, problems, "period string, problem string, detail string"
    )
    warehouse.report_problems(JOB, problems_df)
    if not readable:
        raise MissingInput(f"no period bundle under {bundles.path} can be read")
    return series_df


def consolidate(
    panel: Panel, warehouse: Warehouse, base_month: str | None = None
) -> Bundle:
    """Write the consolidated bundle. Where periods overlap, the one whose name sorts last takes precedence.

    If the ``cpi_sheet`` table is missing, the series are still written but the comparison is skipped.
    """
    base_month = base_month or panel.method.base_month
    bundle = warehouse.bundle("consolidated")
    with warehouse.run_log.running(JOB, [base_month]) as run:
        history = materialize(
            series.deduplicate_by_latest_period(read_all_series(warehouse))
        )
        tables = {
            level: history.filter(col("area_level") == level)
            for level in period_series.SERIES_TABLES.values()
        }
        if "cpi_sheet" in panel.tables:
            national = tables[rollups.NATIONAL].selectExpr(
                "month", "source_period", "basket_value AS national_value"
            )
            tables["official_index"] = cpi_series(panel.tables["cpi_sheet"])
            tables["comparison"] = series.compare_with_cpi(
                national, tables["official_index"], base_month
            )
        tables["methodology"] = _build_methodology_table(panel, base_month)
        run.outputs = [bundle.table(name).path for name in bundle.write(tables)]
    return bundle


def _try_read_series(warehouse: Warehouse, periods: Sequence[str]) -> DataFrame | None:
    """Read the series for the given periods, or return None if a file is corrupt. Other errors propagate."""
    try:
        return materialize(period_series.read_series(warehouse, periods))
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return None


def _build_methodology_table(panel: Panel, base_month: str) -> DataFrame:
    method = panel.method
    notes = {
        "Index base": f"{base_month} = 100",
        "Prices": f"Monthly means of daily shelf prices of at least {method.price_floor:g} pesos",
        "Stores": f"Those with their own price for at least {method.min_own_products} basket products",
        "Missing products": "Valued at the month's mean price over all stores",
        "National value": "Province means weighted by their share of the whole population",
        "Overlapping periods": "The period with the greatest name wins",
        "Generated": datetime.now(timezone.utc).isoformat(timespec="seconds"),
    }
    records = [{"topic": topic, "note": note} for topic, note in notes.items()]
    return create_local_dataframe(panel.spark, records, "topic string, note string")
