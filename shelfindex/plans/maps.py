"""Queries that build the source tables for the store and province maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfindex.jobs import full_report, stored_baskets
from shelfindex.operators import maps
from shelfindex.panel import Panel
from shelfindex.sources import geojson
from shelfindex.sources.catalog import Catalog
from shelfindex.storage.warehouse import Warehouse


def scan_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the province boundaries as one row per outer ring."""
    return geojson.extract_outer_rings(Catalog(spark, data_dir)["province_shapes"])


def polygon_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label coordinates for each province."""
    return maps.compute_label_points(scan_geojson(spark, data_dir))


def province_map_layer(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Publish each shape's value, deviation from the mean and colour scale position for one month (default: latest)."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "province-map")
    return full_report.publish_province_map(panel, warehouse, month).drop("rings")


def store_map_job(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Write the basket table, then publish colour-coded store points for one month (default: latest)."""
    panel = Panel.open(spark, data_dir)
    warehouse = Warehouse.fresh(spark, "store-map")
    stored_baskets.store_baskets(panel, warehouse)
    return stored_baskets.publish_store_map(panel, warehouse, month)
