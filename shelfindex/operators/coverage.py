"""Product, store and date coverage: exact counts over the daily feed and the price history.

``prices`` holds typed price rows and ``stores`` is a store lookup with ``province`` and ``chain``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    map_from_entries,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfindex.columns import STORE_KEY
from shelfindex.functions.dates import day_bitmask_to_dates
from shelfindex.functions.text import has_store_key
from shelfindex.operators.hot_keys import skew_join
from shelfindex.operators.lookups import (
    to_literal_array,
    collect_reference_rows,
    is_in_table,
    materialize_lookup,
)

_MASTER_COLUMNS = ["description", "brand", "department", "category"]
_REACH_COLUMNS = ["n_provinces", "n_chains", "n_stores"]


def product_reach(
    prices: DataFrame, stores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows and the distinct provinces, chains and stores for each barcode."""
    listings = (
        prices.dropna(subset="product_id")
        .groupBy(*by, "product_id", *STORE_KEY)
        .count()
    )
    return (
        skew_join(listings, stores, STORE_KEY, ["product_id"], "left")
        .groupBy(*by, "product_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("province").alias("n_provinces"),
            count_distinct("chain").alias("n_chains"),
            count_if(has_store_key()).alias("n_stores"),
        )
    )


def most_frequent_descriptions(prices: DataFrame) -> DataFrame:
    """Return each barcode's most frequent merchant description, breaking ties in ascending order.

    Descriptions are pre-aggregated so that no task has to hold all of a barcode's descriptions in memory.
    """
    counts = (
        prices.dropna(subset=["product_id", "wording"])
        .groupBy("product_id", "wording")
        .count()
    )
    return counts.groupBy("product_id").agg(
        min_by("wording", struct(-col("count"), "wording")).alias("usual_description")
    )


def describe_products(reach: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich :func:`product_reach` rows with the product master's description, brand, department and category."""
    return reach.join(
        products.select("product_id", *_MASTER_COLUMNS), "product_id", "left"
    ).select(*reach.drop(*_REACH_COLUMNS).columns, *_MASTER_COLUMNS, *_REACH_COLUMNS)


def top_products(
    prices: DataFrame, products: DataFrame, n_products: int = 10
) -> DataFrame:
    """Return the most reported barcodes. Stores are counted in a second pass, for those barcodes only."""
    order = [desc("n_rows"), "product_id"]
    counts = (
        prices.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(count("*").alias("n_rows"))
    )
    is_top_product = is_in_table(
        "product_id", materialize_lookup(counts.orderBy(*order).limit(n_products))
    )
    return (
        prices.filter(is_top_product)
        .groupBy("product_id")
        .agg(count("*").alias("n_rows"), count_distinct(*STORE_KEY).alias("n_stores"))
        .join(products.filter(is_top_product), "product_id", "left")
        .withColumn("ranking", row_number().over(Window.orderBy(*order)).cast("bigint"))
        .select("ranking", "product_id", "n_rows", "n_stores", "description", "brand")
    )


def universe_summary(
    reach: DataFrame, in_basket: Column, widespread_provinces: int = 20
) -> DataFrame:
    """Return one row with the total, basket and widespread product counts and the mean chains per product."""
    return reach.withColumn("in_basket", in_basket).agg(
        count("*").alias("n_products"),
        count_if("in_basket").alias("n_in_basket"),
        count_if(col("n_provinces") >= widespread_provinces).alias("n_widespread"),
        avg("n_chains").alias("mean_chains"),
    )


def province_coverage(
    prices: DataFrame, stores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct products, distinct chains and rows per province, ranked by product count."""
    rank_window = Window.partitionBy(*by).orderBy(desc("n_products"), "province")
    return (
        _join_store_attributes(prices, stores, "province")
        .groupBy(*by, "province")
        .agg(
            count_distinct("product_id").alias("n_products"),
            count_distinct("chain").alias("n_chains"),
            count("*").alias("n_rows"),
        )
        .withColumn("ranking", row_number().over(rank_window).cast("bigint"))
    )


def chain_coverage(
    prices: DataFrame, stores: DataFrame, in_basket: Column
) -> DataFrame:
    """Count distinct products, basket products, stores and provinces per chain."""
    # Grouping sets list each chain's products and stores in one pass; the other set's columns are null.
    store_cols = ["province", *STORE_KEY]
    return (
        _join_store_attributes(prices, stores, "chain")
        .groupingSets(
            [["chain", "product_id"], ["chain", *store_cols]],
            "chain",
            "product_id",
            *store_cols,
        )
        .count()
        .withColumn("in_basket", in_basket)
        .groupBy("chain")
        .agg(
            count("product_id").alias("n_products"),
            count_if("in_basket").alias("n_basket_products"),
            count("store_id").alias("n_stores"),
            count_distinct("province").alias("n_provinces"),
        )
    )


def _join_store_attributes(
    df: DataFrame, stores: DataFrame, required: str
) -> DataFrame:
    return skew_join(
        df.dropna(subset="product_id"),
        stores.dropna(subset=required),
        STORE_KEY,
        ["product_id"],
        "inner",
    )


def chain_province_cells(
    prices: DataFrame, stores: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Count reporting stores for every pair of reporting chain and listed province, with a 0/1 ``presence`` flag."""
    reporting = (
        prices.select(*STORE_KEY)
        .distinct()
        .join(stores.dropna(subset="chain"), STORE_KEY)
    )
    listed = provinces.selectExpr("provincia AS province")
    counts = (
        reporting.groupBy("chain", "province")
        .count()
        .withColumn("is_listed", is_in_table("province", listed))
    )
    # A chain's map holds at most one entry per listed province.
    counts_by_province = map_from_entries(
        collect_list(when(col("is_listed"), struct("province", "count")))
    )
    return (
        counts.groupBy("chain")
        .agg(counts_by_province.alias("present"))
        .select("*", inline(to_literal_array(listed)))
        .selectExpr(
            "chain",
            "province",
            "coalesce(try_element_at(present, province), 0) AS n_stores",
        )
        .selectExpr("*", "bigint(n_stores > 0) AS presence")
    )


def chain_province_matrix(
    cells: DataFrame, provinces: DataFrame, value_col: str
) -> DataFrame:
    """Pivot one column of :func:`chain_province_cells` to a row per chain and a column per province."""
    province_names = sorted(
        row.provincia for row in collect_reference_rows(provinces.select("provincia"))
    )
    return cells.groupBy("chain").pivot("province", province_names).sum(value_col)


def temporal_coverage(cleaned: DataFrame, basket: DataFrame) -> DataFrame:
    """Count the days and stores with a price for every basket product and month of the cleaned basket lines."""
    per_store = cleaned.groupBy("product_id", "month", *STORE_KEY).agg(
        *_price_and_day_aggregates()
    )
    per_product = per_store.groupBy("product_id", "month").agg(
        struct(*_price_and_day_aggregates(), count("*").alias("n_stores")).alias(
            "figures"
        )
    )
    # A month's map holds at most one entry per basket product.
    metrics_by_product = map_from_entries(collect_list(struct("product_id", "figures")))
    days = day_bitmask_to_dates("month", "figures.priced_days")
    return (
        per_product.groupBy("month")
        .agg(metrics_by_product.alias("priced"))
        .select("*", inline(to_literal_array(basket.select("product_id"))))
        .withColumn("figures", try_element_at("priced", "product_id"))
        .select(
            "product_id",
            "month",
            size(days).cast("bigint").alias("n_days"),
            "figures.n_stores",
            "figures.n_prices",
            array_min(days).alias("first_date"),
            array_max(days).alias("last_date"),
        )
        .fillna(0)
    )


def dataset_profile(cleaned: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarise the full history of cleaned lines in one row, using a single pass."""
    # One row per product, one per store and one per month; the columns of the other two grouping sets are null.
    grouped = cleaned.groupingSets(
        [["product_id"], STORE_KEY, ["month"]], "product_id", *STORE_KEY, "month"
    )
    aggregated = grouped.agg(*_price_and_day_aggregates()).join(
        stores, STORE_KEY, "left"
    )
    days = when(isnotnull("month"), day_bitmask_to_dates("month", "priced_days"))
    return aggregated.agg(
        expr("coalesce(sum(n_prices) FILTER (WHERE month IS NOT NULL), 0)").alias(
            "n_rows"
        ),
        count("product_id").alias("n_products"),
        count("store_id").alias("n_stores"),
        count_distinct("province").alias("n_provinces"),
        count_distinct("chain").alias("n_chains"),
        F.min(array_min(days)).alias("first_date"),
        F.max(array_max(days)).alias("last_date"),
        sort_array(collect_set("month")).alias("months"),
    )


def _price_and_day_aggregates() -> list[Column]:
    return [
        F.sum("n_prices").alias("n_prices"),
        bit_or("priced_days").alias("priced_days"),
    ]
