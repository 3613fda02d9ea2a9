"""Approximate distinct counts and quantiles across all products, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from shelfindex.columns import NO_MERCHANT, STORE_KEY
from shelfindex.operators.task_sizes import with_sized_shuffles

ALL_MONTHS = "all"

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
_QUANTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
_DISTINCT_COUNT_KEYS = {
    "products": ["product_id"],
    "stores": STORE_KEY,
    "listings": [*STORE_KEY, "product_id"],
}


def assortment_sketches(priced_lines: DataFrame) -> DataFrame:
    """Count prices and build HyperLogLog sketches of products, stores and listings per month and merchant."""
    return (
        priced_lines.dropna(subset=_DISTINCT_COUNT_KEYS["listings"])
        .groupBy("month", "merchant_id")
        .agg(
            F.sum("n_prices").alias("n_prices"),
            *(
                hll_sketch_agg(xxhash64(*key), _LOG_REGISTERS).alias(name)
                for name, key in _DISTINCT_COUNT_KEYS.items()
            ),
        )
    )


def assortment_counts(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into approximate distinct counts per month and merchant, with subtotals and a grand total."""
    return (
        sketches.cube("month", "merchant_id")
        .agg(
            F.sum("n_prices").alias("n_prices"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in _DISTINCT_COUNT_KEYS
            ),
        )
        .fillna({"month": ALL_MONTHS, "merchant_id": NO_MERCHANT})
    )


def price_quantiles(prices: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate price quantiles per product and month.

    Every quantile is an observed price. Sketches are built map-side, so a widely sold product's prices are never
    shuffled to one task. A reducer holds all the sketches it merges in memory, so the reducer count scales with the input.
    """
    estimates = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_sized_shuffles(prices)
        .groupBy("product_id", "month")
        .agg(
            count("*").alias("n_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
