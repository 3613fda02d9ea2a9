"""Headline metrics for the monthly press release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from shelfindex.functions.text import blank_to_null, trim_whitespace
from shelfindex.operators import rankings, rollups, series
from shelfindex.operators.rankings import CHAINS, METRO_CHAINS, NEIGHBOURHOODS, Ranking

_RANKINGS = (CHAINS, METRO_CHAINS, NEIGHBOURHOODS)
ATTRIBUTES = ["province", "region", "locality", *rankings.attributes_for(_RANKINGS)]


def headline_figures(baskets: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return one row per month with the panel size, the national value and its changes, and the ranking extremes.

    ``baskets`` is a materialized table that includes :data:`ATTRIBUTES`.
    """

    def get_report_value(ranking: Ranking, column: str) -> Column:
        return F.max(when(col("report") == ranking.report, col(column)))

    panel = baskets.groupBy("month").agg(
        count("*").alias("n_stores"),
        count_distinct("chain").alias("n_chains"),
        count_distinct(when(isnotnull("region"), col("province"))).alias("n_provinces"),
        count_distinct("province", blank_to_null(trim_whitespace("locality"))).alias(
            "n_localities"
        ),
    )
    national = rollups.national_baskets(
        rollups.province_baskets(baskets, provinces)
    ).select("month", "national_value")
    changes = series.year_over_year(
        series.with_pct_change(national, "national_value"), "national_value"
    )
    spreads = rankings.spread(rankings.rank_baskets(baskets, _RANKINGS))
    extremes = spreads.groupBy("month").agg(
        get_report_value(CHAINS, "cheapest").alias("cheapest_chain"),
        get_report_value(CHAINS, "dearest").alias("dearest_chain"),
        get_report_value(CHAINS, "spread_pct").alias("chain_spread_pct"),
        get_report_value(METRO_CHAINS, "spread_pct").alias("metro_spread_pct"),
        get_report_value(NEIGHBOURHOODS, "cheapest").alias("cheapest_neighbourhood"),
        get_report_value(NEIGHBOURHOODS, "dearest").alias("dearest_neighbourhood"),
    )
    return panel.join(changes.drop("year_ago_value"), "month", "left").join(
        extremes, "month", "left"
    )
