"""Transformations for the daily feed, which has one row per store, product and day, with prices already in pesos."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when

from shelfindex.columns import NO_MERCHANT, STORE_KEY, with_columns_evaluated_once
from shelfindex.functions.ratios import percent_of
from shelfindex.functions.text import (
    has_store_key,
    parse_store_key,
    to_barcode,
    to_number,
    trim_whitespace,
)
from shelfindex.method import DEFAULT_METHOD, Method
from shelfindex.operators.hot_keys import skew_join
from shelfindex.operators.lookups import is_in_table
from shelfindex.operators.products import PRODUCT_ATTRIBUTES
from shelfindex.operators.stores import STORE_ATTRIBUTES


def cast_feed_columns(daily_prices: DataFrame) -> DataFrame:
    """Cast the feed's keys and prices. Unparseable values become null and their rows are kept."""
    return with_columns_evaluated_once(
        daily_prices, **parse_store_key(), product_id=to_barcode("id_producto")
    ).select(
        "row_id",
        col("fecha").alias("price_date"),
        *STORE_KEY,
        "product_id",
        to_number("productos_precio_lista").alias("list_price"),
        col("productos_descripcion").alias("wording"),
        "received_at",
        to_number("productos_precio_promo").alias("promo_price"),
        col("productos_leyenda_promo").alias("promo_terms"),
    )


def offers(feed: DataFrame, method: Method = DEFAULT_METHOD) -> DataFrame:
    """Return rows with a promo price or terms, adding ``discount_pct`` where neither price is a placeholder."""
    list_price = col("list_price")
    promo_price = col("promo_price")
    both_valid = (list_price >= method.price_floor) & (
        promo_price >= method.price_floor
    )
    on_offer = feed.filter(
        promo_price.isNotNull() | (trim_whitespace("promo_terms") != "")
    )
    return on_offer.withColumn(
        "discount_pct",
        when(both_valid, percent_of(list_price - promo_price, list_price)),
    )


def filter_valid_prices(feed: DataFrame, method: Method = DEFAULT_METHOD) -> DataFrame:
    """Keep rows with a store key, a product ID and a list price at or above the price floor."""
    return feed.filter(
        has_store_key()
        & col("product_id").isNotNull()
        & (col("list_price") >= method.price_floor)
    )


def own_prices(
    feed: DataFrame, basket: DataFrame, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Return the last valid price per store, basket product and day as ``mean_price``."""
    return (
        filter_valid_prices(feed.filter(is_in_table("product_id", basket)), method)
        .groupBy(*STORE_KEY, "product_id", "price_date")
        .agg(max_by("list_price", "row_id").alias("mean_price"))
    )


def enrich(
    df: DataFrame, products: DataFrame | None, stores: DataFrame | None
) -> DataFrame:
    """Join product and store attributes, preserving the row count. A missing dimension yields null columns."""
    with_products = _join_dimension(
        df, products, ["product_id"], dict.fromkeys(PRODUCT_ATTRIBUTES, "string")
    )
    enriched = _join_dimension(with_products, stores, STORE_KEY, STORE_ATTRIBUTES)
    return enriched.select(*df.columns, *PRODUCT_ATTRIBUTES, *STORE_ATTRIBUTES)


def _join_dimension(
    df: DataFrame,
    dimension: DataFrame | None,
    key: Sequence[str],
    types: Mapping[str, str],
) -> DataFrame:
    if dimension is None:
        return df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in types.items()}
        )
    bigint_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
    return skew_join(
        df, dimension.select(*key, *types), key, ["product_id", *bigint_cols], "left"
    )


def match_audit(feed: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Report how well the feed matches the product and store masters, per day and merchant.

    Rows are pre-aggregated by product and by store, so neither join sees a hot key.
    """
    key = ["price_date", "merchant_id"]
    n_rows = col("count")
    match_flag = lit(True).alias("known")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, n_rows).otherwise(0))

    by_product = (
        feed.groupBy(*key, "product_id")
        .count()
        .join(products.select("product_id", "brand", match_flag), "product_id", "left")
        .fillna(NO_MERCHANT, subset="merchant_id")
        .groupBy(*key)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            percent_of(count_rows_where(col("brand").isNotNull()), F.sum(n_rows)).alias(
                "brand_match_pct"
            ),
            count_if(col("product_id").isNotNull() & col("known").isNull()).alias(
                "n_unknown_products"
            ),
        )
    )
    by_store = (
        feed.groupBy("price_date", *STORE_KEY)
        .count()
        .join(stores.select(*STORE_KEY, "province", match_flag), STORE_KEY, "left")
        .withColumn("is_unknown", has_store_key() & col("known").isNull())
        .fillna(NO_MERCHANT, subset="merchant_id")
        .groupBy(*key)
        .agg(
            count_rows_where(col("province").isNull()).alias("n_no_province"),
            count_if("is_unknown").alias("n_unknown_stores"),
        )
    )
    return by_product.join(by_store, key).select(
        *key,
        "n_rows",
        "brand_match_pct",
        "n_no_province",
        "n_unknown_products",
        "n_unknown_stores",
    )
