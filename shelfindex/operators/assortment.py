"""Measure inflation across all products with a chained matched-price index, without a basket or imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    isnull,
    lag,
    lit,
    log,
    when,
)

from shelfindex.columns import STORE_KEY
from shelfindex.operators.lookups import collect_distinct_values
from shelfindex.storage.scratch import materialize

GROUP_KEY = ["group_level", "group_name"]


def product_price_relatives(monthly_prices: DataFrame) -> DataFrame:
    """Per product and month, count the stores matched to the previous month (``n_pairs``) and average their ``log_ratio``.

    The previous month is the latest earlier month with any price, skipping gaps. Prices are pre-aggregated by the month
    the store last priced the product, so they are scanned only once even though the months are not known up front.
    """
    history_window = Window.partitionBy(*STORE_KEY, "product_id").orderBy("month")
    log_ratio = log(col("mean_price") / lag("mean_price").over(history_window))
    changes = monthly_prices.select(
        "product_id",
        "month",
        lag("month").over(history_window).alias("since"),
        log_ratio.alias("step"),
    )
    changes = changes.groupBy("product_id", "month", "since").agg(
        count("*").alias("n"), avg("step").alias("step")
    )
    changes = materialize(changes)

    months = lit(collect_distinct_values(changes, "month")).cast("array<string>")
    is_consecutive = (
        array_position(months, col("month")) == array_position(months, col("since")) + 1
    )
    return changes.groupBy("product_id", "month").agg(
        F.sum(when(is_consecutive, col("n")).otherwise(0)).alias("n_pairs"),
        F.max(when(is_consecutive, col("step"))).alias("log_ratio"),
    )


def chained_index(price_relatives: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the chained index overall and per department, starting at 100 in each group's first month.

    A month's ``link`` is the unweighted geometric mean of the products' price relatives. A later month with
    no matched products has no link, so the index is null from that month on.
    """
    groups = expr("stack(2, 'total', 'total', 'department', department)").alias(
        *GROUP_KEY
    )
    with_groups = price_relatives.join(products, "product_id", "left").select(
        "month", "n_pairs", "log_ratio", groups
    )
    monthly_links = (
        with_groups.dropna(subset="group_name")
        .groupBy(*GROUP_KEY, "month")
        .agg(
            count("log_ratio").alias("n_products"),
            F.sum("n_pairs").alias("n_pairs"),
            avg("log_ratio").alias("step"),
        )
    )
    # A group's first month never has a link, since none of its products has an earlier price.
    cumulative_window = Window.partitionBy(*GROUP_KEY).orderBy("month")
    is_unbroken = count_if(isnull("step")).over(cumulative_window) == 1
    index = when(
        is_unbroken, 100 * exp(coalesce(F.sum("step").over(cumulative_window), lit(0)))
    )
    return monthly_links.withColumns(
        {"link": exp("step"), "chained_index": index}
    ).drop("step")
