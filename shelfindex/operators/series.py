"""Percent changes, indices and comparisons for monthly time series.

A series has one row per month, so every window here is bounded by the number of months. Gaps are
never filled: unless documented otherwise, a change is measured from the previous row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    max_by,
    product,
    when,
)

from shelfindex.columns import STORE_KEY
from shelfindex.errors import MissingBaseMonthError
from shelfindex.functions.dates import month_ordinal
from shelfindex.functions.ratios import round_money, percent_change, percent_of
from shelfindex.operators.lookups import keep_last
from shelfindex.operators.rollups import AREA_KEY


def require_month(series: DataFrame, month: str, series_name: str) -> None:
    """Raise ``MissingBaseMonthError`` if the series has no row for the given base month."""
    if series.filter(col("month") == month).isEmpty():
        raise MissingBaseMonthError(
            f"the {series_name} has no row for the base month {month}"
        )


def with_pct_change(
    series: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``change_pct``, the percent change of ``value_col`` within each series."""
    previous_value = lag(value_col).over(Window.partitionBy(*by).orderBy("month"))
    return series.withColumn("change_pct", percent_change(previous_value, value_col))


def rebase_to_100(
    series: DataFrame,
    value_col: str,
    base_month: str,
    by: Sequence[str] = (),
    masked_months: Sequence[str] = (),
) -> DataFrame:
    """Return each series from the base month onward, with ``basket_index`` (base = 100) and ``change_pct``.

    A masked month has a null ``change_pct``, but its value is still used for the next month's change.
    """
    since_base = with_pct_change(
        series.filter(col("month") >= base_month), value_col, by
    )
    return since_base.select(
        *series.drop("change_pct").columns,
        _rebase(value_col, base_month, by).alias("basket_index"),
        when(~col("month").isin(list(masked_months)), col("change_pct")).alias(
            "change_pct"
        ),
    )


def _rebase(value_col: str, base_month: str, by: Sequence[str] = ()) -> Column:
    return percent_of(
        value_col,
        _value_at_month(value_col, lit(base_month)).over(Window.partitionBy(*by)),
    )


def _value_at_month(value_col: str, month: Column) -> Column:
    return F.max(when(col("month") == month, col(value_col)))


def compare_with_cpi(
    national: DataFrame,
    cpi: DataFrame,
    base_month: str,
    masked_months: Sequence[str] = (),
) -> DataFrame:
    """Compare the national basket with the official headline and food CPI, all rebased to ``base_month``.

    The official changes are computed before earlier months are filtered out, so the base month has
    them too. ``national`` is read twice, so it should be materialized.
    """
    require_month(national, base_month, "national series")
    require_month(cpi, base_month, "official price index")
    rebased_cpi = cpi.select(
        "month",
        _rebase("cpi_level", base_month).alias("cpi_index"),
        _rebase("food_level", base_month).alias("food_index"),
        "cpi_change_pct",
        "food_change_pct",
    )
    return (
        rebase_to_100(
            national, "national_value", base_month, masked_months=masked_months
        )
        .join(rebased_cpi, "month", "left")
        .withColumn("index_gap", col("basket_index") - col("cpi_index"))
        .withColumn("change_gap", col("change_pct") - col("cpi_change_pct"))
    )


def year_over_year(
    series: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the value from exactly twelve calendar months earlier, if any, and the year-over-year percent change."""
    year_ago_window = (
        Window.partitionBy(*by).orderBy(month_ordinal("month")).rangeBetween(-12, -12)
    )
    return series.withColumn(
        "year_ago_value", F.max(value_col).over(year_ago_window)
    ).withColumn("yoy_pct", percent_change("year_ago_value", value_col))


def cumulative_change(
    national: DataFrame, cpi: DataFrame, from_months: Sequence[str]
) -> DataFrame:
    """Compute the change in the basket and both official indices from each start month to their latest common month."""
    basket_levels = national.selectExpr(
        "month", "'basket' AS series", "national_value AS level"
    )
    cpi_levels = cpi.selectExpr(
        "month", "stack(2, 'cpi', cpi_level, 'food', food_level) AS (series, level)"
    )
    in_all_series = count("level").over(Window.partitionBy("month")) == 3
    return (
        basket_levels.unionByName(cpi_levels)
        .withColumn("common_month", when(in_all_series, col("month")))
        .withColumn("to_month", F.max("common_month").over(Window.partitionBy()))
        .withColumn("from_month", explode(lit(sorted(set(from_months)))))
        .filter("from_month <= to_month")
        .groupBy("series", "from_month", "to_month")
        .agg(
            _value_at_month("level", col("from_month")).alias("from_value"),
            _value_at_month("level", col("to_month")).alias("to_value"),
        )
        .withColumn("cumulative_pct", percent_change("from_value", "to_value"))
    )


def consolidate(period_series: DataFrame) -> DataFrame:
    """Merge the series across periods, deduplicating equal values and flagging differing ones as conflicts."""
    key = [*AREA_KEY, "month"]
    return (
        period_series.groupBy(*key, round_money("basket_value").alias("amount"))
        .agg(
            F.max("period").alias("source_period"),
            max_by("basket_value", "period").alias("basket_value"),
            count("*").alias("n_periods"),
        )
        .withColumn("is_conflict", count("*").over(Window.partitionBy(*key)) > 1)
        .drop("amount")
    )


def deduplicate_by_latest_period(period_series: DataFrame) -> DataFrame:
    """Keep one value per area and month, from the period whose name sorts last (recorded as ``source_period``)."""
    values = period_series.select(
        *AREA_KEY, "month", col("period").alias("source_period"), "basket_value"
    )
    return keep_last(values, [*AREA_KEY, "month"], "source_period")


def matched_store_index(baskets: DataFrame, base_month: str) -> DataFrame:
    """Chain-link an index over stores present in consecutive months, so panel churn is not counted as inflation."""
    store_window = Window.partitionBy(*STORE_KEY).orderBy("month")
    # Aggregate by month and by the month in which each store was previously observed.
    transitions = (
        baskets.filter(col("month") >= base_month)
        .withColumns(
            {
                "last_seen": lag("month").over(store_window),
                "total_then": lag("basket_total").over(store_window),
            }
        )
        .groupBy("month", "last_seen")
        .agg(
            count("*").alias("n"),
            F.sum("basket_total").alias("total"),
            F.sum("total_then").alias("total_then"),
        )
    )
    running_window = Window.orderBy(month_ordinal("month"))
    previous_month = F.max("month").over(
        running_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    monthly_links = (
        transitions.withColumn("matched", col("last_seen") == previous_month)
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_stores"),
            expr("sum(if(matched, n, 0))").alias("n_matched"),
            expr(
                "try_divide(sum(if(matched, total, 0)), sum(if(matched, total_then, 0)))"
            ).alias("link"),
        )
    )
    has_all_links = (
        count("link").over(running_window) == count("*").over(running_window) - 1
    )
    return monthly_links.select(
        "month",
        "n_stores",
        "n_matched",
        (lag("n_stores", default=0).over(running_window) - col("n_matched")).alias(
            "n_left"
        ),
        "link",
        when(
            has_all_links,
            100 * product(coalesce("link", lit(1.0))).over(running_window),
        ).alias("chained_index"),
    )
