"""Price the basket from the daily feed, without waiting for the month's wide files."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from shelfindex.operators import feed, rankings
from shelfindex.panel import Panel
from shelfindex.storage.scratch import materialize
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.warehouse import Warehouse


def rank_provinces(
    panel: Panel, warehouse: Warehouse, day: date | None = None
) -> StoredTable:
    """Overwrite the province ranking partition for ``day``, or for every day in the feed by default."""
    prices = panel.daily_feed()
    group_cols = ["price_date"]
    reports = [rankings.PROVINCES]
    if day is not None:
        prices = prices.filter(col("price_date") == day)
    observed_prices = materialize(
        panel.accepted(feed.own_prices(prices, panel.basket, panel.method))
    )
    baskets = panel.locate(
        panel.value_baskets(observed_prices, group_cols),
        *rankings.attributes_for(reports),
    )
    ranked = (
        rankings.rank_baskets(baskets, reports, group_cols)
        .drop("report")
        .withColumnRenamed("name", "province")
    )

    table = warehouse.table("daily_province_baskets", "price_date")
    table.replace_partitions(ranked, [] if day is None else [day])
    return table
