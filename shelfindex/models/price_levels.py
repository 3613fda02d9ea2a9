"""Estimate comparable price levels for stores with different assortments, using all products and no imputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from shelfindex.columns import STORE_KEY
from shelfindex.operators.hot_keys import skew_join
from shelfindex.operators.lookups import broadcast_if_small, materialize_lookup
from shelfindex.storage.scratch import cached, materialize, run_concurrently

PRICES_PER_SLOT = 100_000

_STORE = [*STORE_KEY, "month"]
_PRODUCT = ["product_id", "month"]


@dataclass(frozen=True)
class PartitionedPrices:
    """A store-month or product-month dimension, with all prices partitioned by its surrogate key.

    To limit skew, a member with many prices is split into several ``salt`` buckets (slots) across partitions.
    """

    name: str
    members: DataFrame
    prices: DataFrame

    def refit(self, other: PartitionedPrices, effects: DataFrame) -> DataFrame:
        """Fit the other dimension's effects given this one's. The join moves only the effects, not the prices."""
        salt = explode(sequence(lit(0), col(f"{self.name}_slots") - 1)).alias("salt")
        salted_effects = broadcast_if_small(
            effects.select(self.name, "effect", salt), bounded_by=self.members
        )
        grouped = self.prices.join(salted_effects, [self.name, "salt"]).groupBy(
            other.name, f"{other.name}_slots"
        )
        return grouped.agg(expr("avg(log_price - effect) AS effect"))


def store_price_levels(monthly_prices: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Estimate each store's monthly ``price_level``, normalised to a geometric mean of 100.

    Log price is fitted as a product effect plus a store effect by alternating least squares. Prices are
    partitioned once per dimension and cached; lost partitions are recomputed from the materialized table.
    Each iteration materializes only the effects, which also truncates the lineage.
    """
    stores, products = partition_prices(monthly_prices)
    store_effects = stores.members.withColumn("effect", lit(0.0))
    with cached(stores.prices), cached(products.prices):
        run_concurrently(
            monthly_prices.sparkSession, [stores.prices.count, products.prices.count]
        )
        for _ in range(n_iterations):
            store_effects = materialize(
                products.refit(stores, stores.refit(products, store_effects))
            )

    fitted = stores.members.join(store_effects.select("store", "effect"), "store")
    mean_effects = materialize_lookup(
        fitted.groupBy("month").agg(avg("effect").alias("centre"))
    )
    return fitted.join(broadcast_if_small(mean_effects), "month").selectExpr(
        *_STORE, "count AS n_products", "100 * exp(effect - centre) AS price_level"
    )


def partition_prices(
    monthly_prices: DataFrame, prices_per_slot: int = PRICES_PER_SLOT
) -> tuple[PartitionedPrices, PartitionedPrices]:
    """Return the prices partitioned by store and by product. Surrogate keys keep the price table narrow."""
    spark = monthly_prices.sparkSession
    prices = materialize(
        monthly_prices.select(
            *_STORE, "product_id", log("mean_price").alias("log_price")
        )
    )

    def build_dimension(key: Sequence[str], name: str) -> DataFrame:
        n_slots = ceil(col("count") / prices_per_slot).cast("int")
        columns = {name: monotonically_increasing_id(), f"{name}_slots": n_slots}
        return materialize(prices.groupBy(*key).count().withColumns(columns))

    stores, products = run_concurrently(
        spark,
        [
            lambda: build_dimension(_STORE, "store"),
            lambda: build_dimension(_PRODUCT, "product"),
        ],
    )
    price_facts = skew_join(prices, stores, _STORE, ["product_id"], "inner")
    price_facts = skew_join(price_facts, products, _PRODUCT, ["store"], "inner")
    price_facts = materialize(
        price_facts.select(
            "store", "store_slots", "product", "product_slots", "log_price"
        )
    )
    n_partitions = max(
        price_facts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )

    def partition_by_dimension(
        name: str, other_name: str, members: DataFrame
    ) -> PartitionedPrices:
        salted = price_facts.withColumn(
            "salt", pmod(F.hash(other_name), col(f"{name}_slots"))
        ).drop(f"{name}_slots")
        return PartitionedPrices(
            name,
            members,
            salted.repartition(n_partitions, name, "salt").sortWithinPartitions(
                name, "salt"
            ),
        )

    return partition_by_dimension("store", "product", stores), partition_by_dimension(
        "product", "store", products
    )
