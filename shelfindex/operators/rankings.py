"""Rankings of chains, provinces, neighbourhoods and individual stores.

Ranks run 1..n without ties: amounts are compared at four decimal places, and ties are broken by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from shelfindex.columns import STORE_KEY
from shelfindex.functions.ratios import MONEY_TOLERANCE, round_money, percent_change
from shelfindex.operators.lookups import broadcast_if_small, materialize_lookup
from shelfindex.operators.ordering import ordered_slices, with_rank
from shelfindex.operators.rollups import mean_baskets


@dataclass(frozen=True)
class Ranking:
    """Definition of a ranking, named ``report``, that groups stores by the attribute ``group``."""

    report: str
    group: str
    # A boolean store attribute that filters which stores are included.
    only: str | None = None
    min_stores: int = 1
    dearest_first: bool = False


CHAINS = Ranking("chain", "chain")
METRO_CHAINS = Ranking("metro_chain", "chain", only="is_metro")
PROVINCES = Ranking("province", "province", only="is_listed")
PROVINCES_AS_SPELLED = Ranking("province", "province")
NEIGHBOURHOODS = Ranking(
    "neighbourhood", "neighbourhood", min_stores=2, dearest_first=True
)

# Minimum number of stores for a chain's mean to be considered representative.
REPRESENTATIVE_STORES = 10


def attributes_for(rankings: Sequence[Ranking]) -> list[str]:
    """Return the store attributes that :func:`rank_baskets` requires for these rankings."""
    return sorted(
        {name for ranking in rankings for name in (ranking.group, ranking.only) if name}
    )


def rank_baskets(
    baskets: DataFrame, rankings: Sequence[Ranking], by: Sequence[str] = ("month",)
) -> DataFrame:
    """Compute several rankings in one pass, returning one row per period, ``report`` and group ``name``.

    ``vs_mean_pct`` compares a group with the unweighted mean of its report's groups.
    """
    memberships = array(
        *(
            struct(
                lit(ranking.report).alias("report"),
                when(expr(ranking.only or "true"), col(ranking.group)).alias("name"),
                lit(ranking.min_stores).alias("min_stores"),
                lit(-1 if ranking.dearest_first else 1).alias("direction"),
            )
            for ranking in rankings
        )
    )
    exploded = baskets.select("*", inline(memberships))
    group_means = mean_baskets(
        exploded, [*by, "report", "name", "min_stores", "direction"]
    )
    report_window = Window.partitionBy(*by, "report")
    return group_means.filter("n_stores >= min_stores").select(
        *by,
        "report",
        "name",
        "n_stores",
        "mean_basket",
        percent_change(avg("mean_basket").over(report_window), "mean_basket").alias(
            "vs_mean_pct"
        ),
        row_number()
        .over(report_window.orderBy(_sort_key(col("direction"))))
        .cast("bigint")
        .alias("ranking"),
    )


def _sort_key(direction: Column) -> Column:
    return struct(round_money("mean_basket") * direction, "name")


def highlights(ranked: DataFrame, n_top: int = 3) -> DataFrame:
    """Return ranking chart data: values in thousands, with flags for the top groups and those at or below the mean."""
    peer_mean = avg("mean_basket").over(Window.partitionBy("month", "report"))
    return ranked.select(
        "month",
        "report",
        "name",
        "ranking",
        (col("mean_basket") / 1000).alias("thousands"),
        peer_mean.alias("peer_mean"),
        (col("ranking") <= n_top).alias("is_top"),
        (col("mean_basket") <= peer_mean + MONEY_TOLERANCE).alias("at_or_below_mean"),
    )


def top_and_bottom_groups(ranked: DataFrame, n_places: int = 5) -> DataFrame:
    """Return the ``n_places`` cheapest and most expensive groups per month and report; a group may be in both lists."""
    side_window = Window.partitionBy("month", "report", "side").orderBy(
        _sort_key(col("direction"))
    )
    return (
        ranked.selectExpr(
            "*", "explode(map('cheapest', 1, 'dearest', -1)) AS (side, direction)"
        )
        .withColumn("place", row_number().over(side_window))
        .filter(col("place") <= n_places)
        .select(
            "month",
            "report",
            "side",
            col("place").cast("bigint"),
            "name",
            "mean_basket",
            "vs_mean_pct",
        )
    )


def spread(ranked: DataFrame) -> DataFrame:
    """Compute the spread between the cheapest and the most expensive group per month and report."""
    return ranked.groupBy("month", "report").agg(
        count("*").alias("n_groups"),
        min_by("name", _sort_key(lit(1))).alias("cheapest"),
        min_by("name", _sort_key(lit(-1))).alias("dearest"),
        F.min("mean_basket").alias("min_value"),
        F.max("mean_basket").alias("max_value"),
        percent_change(F.min("mean_basket"), F.max("mean_basket")).alias("spread_pct"),
    )


def rank_stores(baskets: DataFrame) -> DataFrame:
    """Rank stores per month, nationally and within their province, without sending a whole month to one task."""
    order = [round_money("basket_total"), *STORE_KEY]
    slices = ordered_slices(
        baskets.select(*STORE_KEY, "month", "province", "basket_total"),
        ["month", *order],
    )
    province_means = materialize_lookup(mean_baskets(slices, ["month", "province"]))
    ranked = with_rank(slices, "national_ranking", ["month"], order)
    ranked = with_rank(ranked, "province_ranking", ["month", "province"], order)
    return ranked.join(
        broadcast_if_small(province_means), ["month", "province"], "left"
    ).select(
        *STORE_KEY,
        "month",
        "province",
        "basket_total",
        "national_ranking",
        "province_ranking",
        percent_change("mean_basket", "basket_total").alias("vs_province_pct"),
    )
