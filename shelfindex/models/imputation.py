"""Impute a store's missing basket prices with a model that improves on the national mean baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    pmod,
    sort_array,
)

from shelfindex.columns import STORE_KEY
from shelfindex.functions.dates import month_number
from shelfindex.operators.lookups import (
    to_literal_array,
    broadcast_if_small,
    materialize_lookup,
)
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Effect:
    """A model term with one offset per ``key``, shrunk toward zero by ``prior`` pseudo-observations."""

    name: str
    key: tuple[str, ...]
    prior: float = 0.0


EFFECTS = (
    Effect("product_month", ("product_id", "month")),
    Effect("store_month", (*STORE_KEY, "month"), prior=2.0),
    Effect(
        "banner_product_month",
        ("merchant_id", "banner_id", "product_id", "month"),
        prior=4.0,
    ),
    Effect("store_product", (*STORE_KEY, "product_id"), prior=2.0),
)


@dataclass(frozen=True)
class PriceModel:
    """Additive model of log price, where each effect is fitted to the residuals of the previous effects.

    The model grows with the number of stores, so it is stored in the warehouse as one table per effect.
    Both fitting and prediction run as joins and aggregations.
    """

    warehouse: Warehouse
    effects: Sequence[Effect] = EFFECTS

    def fit(self, observed_prices: DataFrame) -> None:
        """Fit the model to observed monthly prices and overwrite any saved model."""
        for n_fitted, effect in enumerate(self.effects):
            # Decimal sums are order-independent, which keeps the fit deterministic.
            residual = (log("mean_price") - col("log_price")).cast("decimal(8, 5)")
            offset = F.sum(residual).cast("double") / (count("*") + effect.prior)
            fitted = self._with_log_price(observed_prices, self.effects[:n_fitted])
            self._table(effect).overwrite(
                fitted.groupBy(*effect.key).agg(offset.alias("offset"))
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` from the saved model. It is null if the product has no training price that month."""
        predicted = self._with_log_price(df, self.effects)
        return predicted.select(*df.columns, exp("log_price").alias("predicted_price"))

    def _with_log_price(self, df: DataFrame, effects: Sequence[Effect]) -> DataFrame:
        df = df.withColumn("log_price", lit(0.0))
        for effect in effects:
            # Unseen keys default to zero only for effects with a prior; other effects have no sensible default.
            offset = coalesce("offset", lit(0.0)) if effect.prior else col("offset")
            df = df.join(
                broadcast_if_small(self._table(effect).read()), list(effect.key), "left"
            )
            df = df.withColumn("log_price", col("log_price") + offset).drop("offset")
        return df

    def _table(self, effect: Effect) -> StoredTable:
        return self.warehouse.table(f"price_model/{effect.name}")


def is_held_out(basket: DataFrame, n_folds: int = 10) -> Column:
    """Return a predicate that holds out one in ``n_folds`` observed prices, evenly across stores, products and months."""
    product_no = array_position(
        sort_array(to_literal_array(basket.select("product_id")).product_id),
        col("product_id"),
    )
    return pmod(col("store_id") + product_no + month_number("month"), lit(n_folds)) == 0


def with_baseline(held_out: DataFrame, training: DataFrame) -> DataFrame:
    """Return held-out prices as ``actual_price``, with the training set's national mean as ``baseline_price``."""
    national_means = materialize_lookup(
        training.groupBy("product_id", "month").agg(
            avg("mean_price").alias("baseline_price")
        )
    )
    return held_out.join(
        broadcast_if_small(national_means), ["product_id", "month"], "left"
    ).selectExpr(
        *STORE_KEY,
        "product_id",
        "month",
        "mean_price AS actual_price",
        "baseline_price",
    )


def evaluate_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute relative error of the model and the baseline, over rows with a baseline."""
    return predictions.dropna(subset="baseline_price").selectExpr(
        "count(*) AS n_prices",
        "avg(abs(predicted_price / actual_price - 1)) AS model_error",
        "avg(abs(baseline_price / actual_price - 1)) AS baseline_error",
    )
