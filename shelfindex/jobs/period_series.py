"""Compute and persist store baskets and province, region and national series from semester or year archives."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from shelfindex.errors import MissingInput
from shelfindex.operators import rollups, series
from shelfindex.operators.baskets import BASKET_COLUMNS
from shelfindex.operators.lookups import collect_distinct_values
from shelfindex.panel import Panel
from shelfindex.sources import listing
from shelfindex.storage.bundles import KeyedBundles
from shelfindex.storage.scratch import materialize
from shelfindex.storage.warehouse import Warehouse

JOB = "period_series"
BASKETS_TABLE = "store_baskets"
SERIES_TABLES = {
    f"{level}_series": level
    for level in (rollups.NATIONAL, rollups.REGION, rollups.PROVINCE)
}


def get_period_bundles(warehouse: Warehouse) -> KeyedBundles:
    """Return the per-period bundles of store baskets, basket definition, population weights and the three series."""
    return warehouse.bundles("periods", "period")


def list_available_periods(panel: Panel) -> list[str]:
    """Return the periods that have an archive, sorted by name."""
    return collect_distinct_values(
        listing.with_period(panel.tables["price_files"]), "period"
    )


def process_periods(
    panel: Panel, warehouse: Warehouse, periods: Sequence[str] | None = None
) -> list[str]:
    """Process the given periods (default: all), overwrite their bundles and return the periods that completed.

    Prices and imputation for a period use only that period's files, but all periods share a single scan
    of the price lines. A period with no baskets is logged as failed and does not stop the others.
    """
    available_periods = list_available_periods(panel)
    periods = available_periods if periods is None else sorted(set(periods))
    if missing_periods := [
        period for period in periods if period not in available_periods
    ]:
        raise MissingInput(f"no archive for the period(s) {', '.join(missing_periods)}")

    bundles = get_period_bundles(warehouse)
    with warehouse.run_log.running(JOB, periods) as run:
        panel.tables.require("price_lines")
        period_panel = panel.of_files(
            listing.with_period(panel.tables["price_files"]).filter(
                col("period").isin(periods)
            )
        )
        prices_df = materialize(
            period_panel.monthly_prices(basket_only=True, by=["period"])
        )
        baskets_df = materialize(
            period_panel.value_baskets(prices_df, ["period", "month"]).select(
                "period", *BASKET_COLUMNS
            )
        )
        completed_periods = collect_distinct_values(baskets_df, "period")

        tables = _build_bundle_tables(period_panel, baskets_df, completed_periods)
        bundles.write(tables, periods)
        run.outputs = [bundles.table(name).path for name in tables]
        run.fail(
            ~col("subject").isin(completed_periods),
            "no store has enough products for a basket",
        )
    return completed_periods


def read_series(
    warehouse: Warehouse, periods: Sequence[str] | None = None
) -> DataFrame:
    """Read the stored national, region and province series for the given periods (default: all)."""
    tables = [get_period_bundles(warehouse).table(name) for name in SERIES_TABLES]
    series_dfs = [table.read(periods) for table in tables if table.exists()]
    if not series_dfs:
        raise MissingInput(f"no period has been processed into {warehouse.root}")
    return reduce(DataFrame.unionByName, series_dfs)


def _build_bundle_tables(
    panel: Panel, baskets_df: DataFrame, periods: list[str]
) -> dict[str, DataFrame]:
    group_cols = ["period", "month"]
    areas_df = rollups.area_series(
        panel.by_province(baskets_df, group_cols), group_cols
    )
    areas_df = materialize(
        areas_df.select("period", *rollups.AREA_KEY, "month", "basket_value")
    )
    exploded_periods = explode(lit(periods).cast("array<string>"))

    def build_series(level: str) -> DataFrame:
        level_df = areas_df.filter(col("area_level") == level)
        if level == rollups.NATIONAL:
            return series.with_pct_change(level_df, "basket_value", by=["period"])
        return level_df.withColumn("change_pct", lit(None).cast("double"))

    return {
        BASKETS_TABLE: baskets_df,
        "basket_definition": panel.basket.withColumn("period", exploded_periods),
        "population_weights": rollups.population_weights(panel.provinces).withColumn(
            "period", exploded_periods
        ),
        **{name: build_series(level) for name, level in SERIES_TABLES.items()},
    }
