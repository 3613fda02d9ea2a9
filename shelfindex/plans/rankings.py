"""Queries that rank chains, provinces, neighbourhoods, localities and stores."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfindex.jobs import month_report, stored_baskets
from shelfindex.operators import headlines, rankings, rollups, zoning
from shelfindex.operators.rankings import (
    CHAINS,
    METRO_CHAINS,
    NEIGHBOURHOODS,
    PROVINCES,
    Ranking,
)
from shelfindex.panel import Panel
from shelfindex.storage.scratch import materialize
from shelfindex.storage.warehouse import Warehouse


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by ascending basket cost per month."""
    return _build_single_ranking(spark, data_dir, PROVINCES)


def chain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chains by ascending basket cost per month, flagging those with enough stores to be representative."""
    is_representative = col("n_stores") >= rankings.REPRESENTATIVE_STORES
    return _build_single_ranking(spark, data_dir, CHAINS).withColumn(
        "is_representative", is_representative
    )


def metro_chain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chains in the metropolitan zone by ascending basket cost per month."""
    return _build_single_ranking(spark, data_dir, METRO_CHAINS)


def zone_chain_ranking(
    spark: SparkSession,
    data_dir: str,
    zones: Mapping[str, Collection[str]] | None = None,
    month: str | None = None,
) -> DataFrame:
    """Rank chains by ascending basket cost per zone (a named set of provinces) for one month (default: every month).

    By default, each region and each province is a zone. An empty set means nationwide.
    """
    panel = Panel.open(spark, data_dir)
    store_baskets = (
        panel.store_baskets() if month is None else panel.month_baskets(month)
    )
    zone_provinces = (
        zoning.standard_zones(panel.provinces)
        if zones is None
        else zoning.named_zones(zones, panel.provinces)
    )
    return zoning.rank_chains(
        panel.locate(store_baskets, *zoning.ATTRIBUTES), zone_provinces
    )


def neighbourhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the capital's neighbourhoods by descending basket cost per month."""
    return _build_single_ranking(spark, data_dir, NEIGHBOURHOODS)


def ranking_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the chain and province ranking charts."""
    ranked_groups = _build_rankings(spark, data_dir, CHAINS, METRO_CHAINS, PROVINCES)
    return rankings.highlights(ranked_groups, n_top=3).withColumnRenamed(
        "is_top", "is_top_three"
    )


def ranking_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most and five least expensive chains, provinces and neighbourhoods per month."""
    return rankings.top_and_bottom_groups(
        _build_rankings(spark, data_dir, CHAINS, PROVINCES, NEIGHBOURHOODS)
    )


def group_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the most and least expensive groups per ranking and month."""
    return rankings.spread(
        _build_rankings(
            spark, data_dir, CHAINS, METRO_CHAINS, PROVINCES, NEIGHBOURHOODS
        )
    )


def locality_basket(
    spark: SparkSession, data_dir: str, zones: DataFrame | None = None
) -> DataFrame:
    """Compare basket costs per locality, or named set of localities in ``zones``, with the unweighted national mean."""
    panel = Panel.open(spark, data_dir)
    return rollups.locality_baskets(
        materialize(panel.locate(panel.store_baskets(), "province", "locality")), zones
    )


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by basket cost per month, nationwide and within each province."""
    panel = Panel.open(spark, data_dir)
    return rankings.rank_stores(
        materialize(panel.locate(panel.store_baskets(), "province"))
    )


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly headline figures: panel size, national value and changes, and top- and bottom-ranked groups."""
    panel = Panel.open(spark, data_dir)
    enriched_baskets = materialize(
        panel.locate(panel.store_baskets(), *headlines.ATTRIBUTES)
    )
    return headlines.headline_figures(enriched_baskets, panel.provinces)


def month_report_job(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Build the report for one month, or every month with both half-month files, and return four rankings per month."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "month-reports")
    if month is None:
        month_report.report_all_months(panel, warehouse)
    else:
        month_report.report_month(panel, warehouse, month)
    return month_report.month_reports(warehouse).table("rankings").read()


def stored_rankings_job(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Write the basket table, then use it to publish the rankings for one month (default: latest)."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "rankings")
    stored_baskets.store_baskets(panel, warehouse)
    return stored_baskets.publish_rankings(panel, warehouse, month).select(
        "report", "name", "month", "n_stores", "mean_basket", "vs_mean_pct", "ranking"
    )


def _build_rankings(spark: SparkSession, data_dir: str, *specs: Ranking) -> DataFrame:
    panel = Panel.open(spark, data_dir)
    return rankings.rank_baskets(
        panel.locate(panel.store_baskets(), *rankings.attributes_for(specs)), specs
    )


def _build_single_ranking(
    spark: SparkSession, data_dir: str, spec: Ranking
) -> DataFrame:
    return (
        _build_rankings(spark, data_dir, spec)
        .drop("report")
        .withColumnRenamed("name", spec.group)
    )
