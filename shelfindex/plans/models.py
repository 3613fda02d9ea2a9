"""Queries that fit a model to the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfindex.jobs import training
from shelfindex.models import price_levels
from shelfindex.panel import Panel
from shelfindex.storage.warehouse import Warehouse


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's monthly price level across all its products (typical store = 100)."""
    return price_levels.store_price_levels(Panel.open(spark, data_dir).monthly_prices())


def learned_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model and return held-out basket prices with predictions and the national mean baseline."""
    return training.train_price_model(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "price-model")
    )


def learned_product_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for every product with a description, including those with no department in the master."""
    return training.train_department_model(
        Panel.open(spark, data_dir), Warehouse.fresh(spark, "department-model")
    )
