"""Compute the cost of the fixed basket.

``observed_prices`` holds the stores' own prices for basket products: one ``mean_price`` per store, product
and period. ``period_cols`` defines the period, so the same functions handle months, days, or months within
separately processed archives. ``observed_prices`` is scanned twice, so it should be a materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfindex.columns import STORE_KEY
from shelfindex.functions.dates import month_ordinal
from shelfindex.functions.ratios import percent_change, percent_of
from shelfindex.method import DEFAULT_METHOD, Method
from shelfindex.operators.lookups import (
    to_literal_array,
    broadcast_if_small,
    collect_reference_rows,
    materialize_lookup,
)

BASKET_COLUMNS = [*STORE_KEY, "month", "basket_total", "n_own", "n_imputed"]
_HALF_CENT = 0.005


def basket_definition(basket_items: DataFrame) -> DataFrame:
    """Select the ``basket_items`` columns and rename them to the project's standard names."""
    return basket_items.select(
        col("ean").alias("product_id"),
        col("nombre").alias("name"),
        col("categoria").alias("category"),
        col("cantidad").alias("quantity"),
        "is_anchor",
    )


def basket_composition(basket: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich the basket with product master attributes. Barcodes with no master rows are unverified."""
    product_master = products.select(
        "product_id",
        "n_master_rows",
        col("description").alias("master_description"),
        col("brand").alias("master_brand"),
    )
    return basket.join(product_master, "product_id", "left").fillna(
        0, subset="n_master_rows"
    )


def national_prices(
    observed_prices: DataFrame,
    basket: DataFrame,
    period_cols: Sequence[str] = ("month",),
) -> DataFrame:
    """Compute each product's unweighted mean price across stores, and the basket's ``period_total`` at those prices."""
    period_window = Window.partitionBy(*period_cols)
    return (
        observed_prices.groupBy("product_id", *period_cols)
        .agg(count("*").alias("n_stores"), avg("mean_price").alias("national_price"))
        .join(broadcast_if_small(basket.select("product_id", "quantity")), "product_id")
        .withColumn("subtotal", col("national_price") * col("quantity"))
        .withColumns(
            {
                "period_total": F.sum("subtotal").over(period_window),
                "n_priced": count("*").over(period_window),
            }
        )
    )


def store_baskets(
    observed_prices: DataFrame,
    basket: DataFrame,
    method: Method = DEFAULT_METHOD,
    period_cols: Sequence[str] = ("month",),
) -> DataFrame:
    """Compute the basket cost for each store and period with enough observed prices.

    ``own_total`` covers the products with observed prices; ``basket_total`` also imputes missing products
    at national prices. The imputed amount is the national total minus the national cost of the observed
    products, which avoids a cross join of stores and products.
    """
    national_means = broadcast_if_small(
        materialize_lookup(national_prices(observed_prices, basket, period_cols))
    )
    n_own = count("*")
    own_total = F.sum(col("mean_price") * col("quantity"))
    imputed_total = when(
        n_own < F.max("n_priced"), F.max("period_total") - F.sum("subtotal")
    ).otherwise(0.0)
    return (
        observed_prices.join(national_means, ["product_id", *period_cols])
        .groupBy(*STORE_KEY, *period_cols)
        .agg(
            (own_total + imputed_total).alias("basket_total"),
            own_total.alias("own_total"),
            n_own.alias("n_own"),
        )
        .filter(col("n_own") >= method.min_own_products)
        .withColumn("n_imputed", len(collect_reference_rows(basket)) - col("n_own"))
    )


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots and label each basket as ``added``, ``removed``, ``revised`` or ``unchanged``."""
    join_key = [*STORE_KEY, "month"]
    previous_total = col("previous_total")
    current_total = col("basket_total")
    joined = before.select(*join_key, current_total.alias("previous_total")).join(
        after.select(*join_key, current_total), join_key, "full"
    )
    revision = (
        when(previous_total.isNull(), "added")
        .when(current_total.isNull(), "removed")
        .when(F.abs(current_total - previous_total) >= _HALF_CENT, "revised")
        .otherwise("unchanged")
    )
    return joined.withColumn("revision", revision)


def own_price_share(baskets: DataFrame) -> DataFrame:
    """Return each basket's cost without imputation and the share of its total that comes from observed prices."""
    return baskets.select(
        *STORE_KEY,
        "month",
        "own_total",
        "n_own",
        col("n_imputed").alias("n_missing"),
        try_divide("own_total", "basket_total").alias("own_share"),
    )


def line_items(
    observed_prices: DataFrame, basket: DataFrame, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Return one row per product in each monthly store basket, with its price, subtotal and imputation flag."""
    # The map is bounded: it holds at most one entry per basket product.
    price_map = map_from_entries(collect_list(struct("product_id", "mean_price")))
    store_price_maps = observed_prices.groupBy(*STORE_KEY, "month").agg(
        price_map.alias("shelf")
    )
    national_means = observed_prices.groupBy("product_id", "month").agg(
        avg("mean_price").alias("national_price")
    )
    observed_price = try_element_at("shelf", "product_id")
    price = coalesce(observed_price, "national_price")
    return (
        store_price_maps.filter(size("shelf") >= method.min_own_products)
        .select(
            "*",
            inline(
                to_literal_array(basket.select("product_id", "category", "quantity"))
            ),
        )
        .join(
            broadcast_if_small(materialize_lookup(national_means)),
            ["product_id", "month"],
            "left",
        )
        .select(
            *STORE_KEY,
            "month",
            "product_id",
            "category",
            "quantity",
            price.alias("price"),
            coalesce(price * col("quantity"), lit(0.0)).alias("subtotal"),
            observed_price.isNull().alias("is_imputed"),
        )
    )


def category_costs(items: DataFrame) -> DataFrame:
    """Aggregate :func:`line_items` by month and category: mean cost, basket share, imputed share and percent change."""
    per_product = items.groupBy("month", "category", "product_id").agg(
        avg("subtotal").alias("cost"),
        count_if("is_imputed").alias("n_imputed"),
        count("*").alias("n_lines"),
    )
    per_category = per_product.groupBy("month", "category").agg(
        F.sum("cost").alias("mean_cost"),
        percent_of(F.sum("n_imputed"), F.sum("n_lines")).alias("imputed_pct"),
    )
    previous_cost = lag("mean_cost").over(
        Window.partitionBy("category").orderBy("month")
    )
    return per_category.select(
        "month",
        "category",
        "mean_cost",
        percent_of(
            "mean_cost", F.sum("mean_cost").over(Window.partitionBy("month"))
        ).alias("share_pct"),
        "imputed_pct",
        percent_change(previous_cost, "mean_cost").alias("change_pct"),
    )


def product_inflation(national_means: DataFrame) -> DataFrame:
    """Compute each product's national price change since the previous month with data, and its basket contribution in points."""
    prior_months_window = Window.orderBy(month_ordinal("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    history_window = Window.partitionBy("product_id").orderBy("month")
    last_seen = lag(struct("month", "national_price", "subtotal", "period_total")).over(
        history_window
    )
    previous = col("previous")
    return national_means.withColumn(
        "previous",
        when(last_seen.month == F.max("month").over(prior_months_window), last_seen),
    ).select(
        "product_id",
        "month",
        "national_price",
        percent_change(previous.national_price, "national_price").alias("change_pct"),
        percent_of(col("subtotal") - previous.subtotal, previous.period_total).alias(
            "contribution_pp"
        ),
    )
