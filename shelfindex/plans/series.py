"""Queries for basket time series: area series, indices and the comparison with the official CPI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfindex.jobs import backfill, consolidation, full_report, period_series
from shelfindex.method import DEFAULT_METHOD, STRICT_METHOD
from shelfindex.operators import prices, rollups, series
from shelfindex.panel import Panel
from shelfindex.sources import cpi
from shelfindex.sources.catalog import Catalog
from shelfindex.storage.scratch import materialize
from shelfindex.storage.warehouse import Warehouse


def province_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean store basket cost per province and month, with the province's population weight."""
    return Panel.open(spark, data_dir).province_baskets()


def region_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly basket cost as the mean across its provinces."""
    return rollups.region_baskets(Panel.open(spark, data_dir).province_baskets())


def national_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline figure: the population-weighted national basket cost and its month-over-month change."""
    return series.with_pct_change(
        Panel.open(spark, data_dir).national_baskets(), "national_value"
    ).drop("n_stores")


def national_basket_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national series excluding online and mislocated stores, reweighted over the provinces with data."""
    national_baskets = Panel.open(spark, data_dir, STRICT_METHOD).national_baskets()
    return series.with_pct_change(
        national_baskets.select("month", "national_value", "n_stores"), "national_value"
    )


def daily_national_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted national basket cost for each observed day."""
    panel = Panel.open(spark, data_dir)
    group_cols = ["price_date"]
    observed_prices = prices.daily_prices(
        panel.clean_lines(basket_only=True), panel.basket_layouts
    )
    return rollups.national_baskets(
        panel.by_province(panel.value_baskets(observed_prices, group_cols), group_cols),
        group_cols,
    ).drop("n_provinces")


def chain_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean basket cost per chain and month."""
    panel = Panel.open(spark, data_dir)
    chain_means = rollups.mean_baskets(
        panel.locate(panel.store_baskets(), "chain"), ["chain", "month"]
    )
    return chain_means.select("chain", "month", "mean_basket", "n_stores")


def weighted_vs_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weighted national basket cost with the unweighted store mean, flagging monthly gaps above 2%."""
    panel = Panel.open(spark, data_dir)
    enriched_baskets = materialize(
        panel.locate(panel.store_baskets(), "province", "region")
    )
    return rollups.weighted_vs_simple(enriched_baskets, panel.provinces)


def cpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official headline and food CPI levels with their month-over-month changes."""
    return cpi.cpi_series(Catalog(spark, data_dir)["cpi_sheet"])


def cpi_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly series for each CPI division, with its change and its index rebased to the base month."""
    return cpi.cpi_divisions(
        Catalog(spark, data_dir).as_stored("cpi_sheet"), DEFAULT_METHOD.base_month
    )


def base_100_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase the national, region and province series to 100 at the base month, masking unstable initial changes."""
    panel = Panel.open(spark, data_dir)
    method = panel.method
    area_series = materialize(rollups.area_series(panel.province_baskets()))
    series.require_month(
        area_series.filter(col("area_level") == rollups.NATIONAL),
        method.base_month,
        "national series",
    )
    return series.rebase_to_100(
        area_series,
        "basket_value",
        method.base_month,
        rollups.AREA_KEY,
        method.masked_months,
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in national, region and province basket costs."""
    area_series = rollups.area_series(Panel.open(spark, data_dir).province_baskets())
    return series.year_over_year(area_series, "basket_value", rollups.AREA_KEY)


def compare_with_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national basket with headline and food CPI, using the base month of the published charts."""
    panel = Panel.open(spark, data_dir)
    national_baskets = materialize(
        panel.national_baskets().select("month", "national_value")
    )
    return series.compare_with_cpi(
        national_baskets, cpi_series(spark, data_dir), panel.method.chart_base_month
    )


def cumulative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative change in basket cost, headline CPI and food CPI since each base month."""
    panel = Panel.open(spark, data_dir)
    base_months = [panel.method.base_month, panel.method.chart_base_month]
    return series.cumulative_change(
        panel.national_baskets(), cpi_series(spark, data_dir), base_months
    )


def matched_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket index using only stores present in consecutive months."""
    panel = Panel.open(spark, data_dir)
    return series.matched_store_index(panel.store_baskets(), panel.method.base_month)


def semester_series_job(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Process one archive, or every archive independently, and read the series back from the output bundles."""
    return period_series.read_series(
        _process_periods(Panel.open(spark, data_dir), period)
    )


def semester_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that stops after one completed period, resume it and return the status of every period."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "backfill")
    backfill.backfill(panel, warehouse, stop_after=1)
    backfill.backfill(panel, warehouse)
    return backfill.get_period_status(panel, warehouse)


def consolidate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored series of all periods, reporting months where two archives have conflicting values."""
    return series.consolidate(
        consolidation.read_all_series(_process_periods(Panel.open(spark, data_dir)))
    )


def cpi_consolidation_job(
    spark: SparkSession, data_dir: str, base_month: str | None = None
) -> DataFrame:
    """Consolidate the stored periods into one national series and compare it with the official CPI."""
    panel = Panel.open(spark, data_dir)
    return consolidation.consolidate(panel, _process_periods(panel), base_month).read(
        "comparison"
    )


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven-table report as CSV and return control totals computed from the exported files."""
    report = full_report.export_report(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "report")
    )
    return full_report.compute_control_totals(report)


def _process_periods(panel: Panel, period: str | None = None) -> Warehouse:
    warehouse = Warehouse.fresh(panel.spark, "periods")
    period_series.process_periods(
        panel, warehouse, None if period is None else [period]
    )
    return warehouse
