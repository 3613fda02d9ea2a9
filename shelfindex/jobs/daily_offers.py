"""Publish each day's offers from the daily feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from shelfindex.columns import STORE_KEY
from shelfindex.operators import feed
from shelfindex.operators.hot_keys import skew_join
from shelfindex.panel import Panel
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.warehouse import Warehouse

_PRODUCT_COLUMNS = ["product_id", "description", "brand", "department"]
_STORE_COLUMNS = ["chain", "province"]
_OFFER_COLUMNS = ["list_price", "promo_price", "promo_terms", "discount_pct"]


def publish_offers(
    panel: Panel, warehouse: Warehouse, day: date | None = None
) -> StoredTable:
    """Overwrite the offers partition for ``day``, or for every day in the feed by default.

    The feed is filtered to offers before it is joined with the master tables.
    """
    prices = panel.daily_feed()
    if day is not None:
        prices = prices.filter(col("price_date") == day)
    offers = feed.offers(prices, panel.method)
    offers = skew_join(
        offers,
        panel.product_lookup().select(*_PRODUCT_COLUMNS),
        ["product_id"],
        ["row_id"],
        "left",
    )
    offers = skew_join(
        offers, panel.store_lookup(*_STORE_COLUMNS), STORE_KEY, ["row_id"], "left"
    )
    offers = offers.select(
        "row_id",
        "price_date",
        *STORE_KEY,
        *_PRODUCT_COLUMNS,
        *_STORE_COLUMNS,
        *_OFFER_COLUMNS,
    )

    table = warehouse.table("daily_offers", "price_date")
    table.replace_partitions(
        offers,
        [day] if day else panel.tables["daily_prices"].select("fecha").distinct(),
    )
    return table
