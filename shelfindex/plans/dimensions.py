"""Queries that clean and audit the store and product masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfindex.columns import STORE_KEY
from shelfindex.jobs import masters
from shelfindex.operators import boundaries, stores
from shelfindex.panel import Panel
from shelfindex.sources import geojson
from shelfindex.storage.scratch import materialize
from shelfindex.storage.warehouse import Warehouse


def label_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed store master rows with province, region and chain, flagging online and mislocated stores."""
    panel = Panel.open(spark, data_dir)
    return stores.with_chain(
        panel.labelled_stores(), panel.tables["chain_names"]
    ).select(
        "row_id",
        *STORE_KEY,
        "lat",
        "lon",
        "province",
        "region",
        "chain",
        "is_web",
        "is_mislocated",
        "in_country",
    )


def assign_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a neighbourhood to each store master row in the capital based on its coordinates."""
    panel = Panel.open(spark, data_dir)
    capital_stores = stores.with_neighbourhood(
        panel.labelled_stores().filter("is_capital"),
        panel.tables["neighbourhood_boxes"],
    )
    return capital_stores.select("row_id", "lat", "lon", "neighbourhood", "n_boxes")


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per physical store with its province, region, chain, coordinates and neighbourhood."""
    return masters.publish_store_dimension(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "stores")
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product master by normalised barcode, keeping the first row."""
    return Panel.open(spark, data_dir).product_dimension()


def store_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merchant, report rejected store master rows by reason and accepted stores with missing attributes."""
    return stores.master_audit(label_stores(spark, data_dir))


def neighbourhood_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report neighbourhood coverage for stores in the capital and store names that suggest another neighbourhood."""
    panel = Panel.open(spark, data_dir)
    store_dim = materialize(
        panel.store_dimension("is_capital", "neighbourhood", "store_name")
    )
    return stores.neighbourhood_audit(store_dim, panel.tables["neighbourhood_boxes"])


def stated_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's neighbourhood in the store master with the one derived from its coordinates."""
    store_dim = Panel.open(spark, data_dir).store_dimension(
        "province", "neighbourhood", "stated_neighbourhood"
    )
    return store_dim.withColumn("agreement", stores.neighbourhood_agreement())


def store_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the province polygon containing each store to detect incorrect provinces and fill in missing ones."""
    panel = Panel.open(spark, data_dir)
    rings = geojson.rings(panel.tables["province_shapes"])
    return boundaries.validate_store_provinces(
        panel.store_dimension(*boundaries.ATTRIBUTES), rings, panel.provinces
    )
