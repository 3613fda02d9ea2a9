"""Fit, save, reload and evaluate the ML models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfindex.models import departments, imputation
from shelfindex.operators.baskets import line_items
from shelfindex.panel import Panel
from shelfindex.storage.scratch import materialize, run_concurrently
from shelfindex.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_price_model(panel: Panel, warehouse: Warehouse) -> DataFrame:
    """Fit the price model on 90% of the observed prices and return its predictions for the holdout set.

    Also writes the error metrics and a predicted price for every basket line that is currently imputed.
    """
    observed_df = panel.own_prices
    is_holdout = imputation.is_held_out(panel.basket)
    train_df = observed_df.filter(~is_holdout)
    model = imputation.PriceModel(warehouse)
    model.fit(train_df)

    def evaluate() -> DataFrame:
        predictions_df = model.predict(
            imputation.with_baseline(observed_df.filter(is_holdout), train_df)
        )
        predictions_df = warehouse.publish("held_out_prices", predictions_df)
        metrics_df = warehouse.publish(
            "price_model_errors", imputation.evaluate_errors(predictions_df)
        )
        log.info("price model: %s", metrics_df.first())
        return predictions_df

    def impute_missing_prices() -> DataFrame:
        missing_df = line_items(observed_df, panel.basket, panel.method).filter(
            "is_imputed"
        )
        return warehouse.publish("imputed_prices", model.predict(missing_df))

    return run_concurrently(panel.spark, [evaluate, impute_missing_prices])[0]


def train_department_model(panel: Panel, warehouse: Warehouse) -> DataFrame:
    """Fit the department model, then write and return its prediction for every product with a description."""
    products_df = materialize(
        departments.with_train_test_split(panel.product_dimension())
    )
    model = departments.DepartmentModel(warehouse.table("department_model"))
    model.fit(products_df.filter(col("split") == departments.TRAIN))
    predictions_df = model.predict(products_df).drop("description", "brand")
    published_df = warehouse.publish("proposed_departments", predictions_df)
    accuracy_df = warehouse.publish(
        "department_accuracy", departments.evaluate_accuracy(published_df)
    )
    log.info("department model: %s", accuracy_df.first())
    return published_df
