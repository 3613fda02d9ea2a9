"""Base tables shared by most analyses, built from one set of inputs and one method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfindex.columns import STORE_KEY
from shelfindex.method import DEFAULT_METHOD, Method
from shelfindex.operators import baskets, cleaning, feed, prices, rollups, scale, stores
from shelfindex.operators.layouts import file_headers, month_layouts
from shelfindex.operators.lookups import (
    broadcast_if_small,
    collect_distinct_values,
    filter_by_partitions,
    is_in_table,
    materialize_lookup,
    filter_by_ids,
)
from shelfindex.operators.products import product_dimension
from shelfindex.sources.catalog import Catalog
from shelfindex.storage.scratch import materialize


@dataclass(frozen=True)
class Panel:
    """Panel data of prices by store and product, and the baskets derived from them.

    Basket analyses scan the price lines once; for imported lines, they read only the pages with basket products.
    Analyses of all products need an extra scan to detect price units, unless the lines were imported.
    A panel caches the units and the basket's lines and prices, so open a new one when the inputs change.
    """

    tables: Catalog
    method: Method = DEFAULT_METHOD

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, method: Method = DEFAULT_METHOD
    ) -> Panel:
        """Create a panel from a directory of input tables."""
        return cls(Catalog(spark, data_dir), method)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def replacing(self, **tables: DataFrame) -> Panel:
        """Return a new panel with the given input tables replaced."""
        return Panel(self.tables.replacing(**tables), self.method)

    def with_prices(self, price_lines: DataFrame, price_files: DataFrame) -> Panel:
        """Return a panel over different price files, reusing any cached basket definition and merchant exclusions."""
        panel = self.replacing(price_lines=price_lines, price_files=price_files)
        vars(panel).update(
            {
                name: value
                for name, value in vars(self).items()
                if name in ("basket", "is_excluded")
            }
        )
        return panel

    def of_files(self, files: DataFrame) -> Panel:
        """Return a panel restricted to the given ``price_files`` rows. The scan skips lines from other files."""
        lines = self.tables["price_lines"]
        if self.is_imported:
            return self.with_prices(
                filter_by_partitions(lines, "file_id", files), files
            )
        file_listing = materialize_lookup(files)
        return self.with_prices(
            filter_by_ids(lines, "file_id", file_listing), file_listing
        )

    @cached_property
    def is_imported(self) -> bool:
        """Whether the price lines were written by a job, which partitions them by file and sorts them by barcode."""
        return "price_lines" in self.tables and cleaning.has_barcode(
            self.tables["price_lines"]
        )

    # Definitions and dimensions

    @cached_property
    def basket(self) -> DataFrame:
        """The basket definition: ``product_id``, ``name``, ``category``, ``quantity`` and ``is_anchor``."""
        return self.spark.createDataFrame(
            baskets.basket_definition(self.tables["basket_items"]).toArrow()
        )

    @cached_property
    def in_basket(self) -> Column:
        """Whether the row's ``product_id`` is a basket product."""
        return is_in_table("product_id", self.basket, is_clustered=self.is_imported)

    @cached_property
    def is_anchor(self) -> Column:
        """Whether the row's ``product_id`` is an anchor product, a staple used to detect the price unit."""
        return is_in_table(
            "product_id", self.basket.filter("is_anchor"), is_clustered=self.is_imported
        )

    @cached_property
    def is_excluded(self) -> Column:
        """Whether the row's ``merchant_id`` is an excluded (non-supermarket) merchant; false if it is null."""
        return is_in_table(
            "merchant_id", stores.excluded_merchants(self.tables["chain_names"])
        )

    @cached_property
    def provinces(self) -> DataFrame:
        return self.tables["provinces"]

    def labelled_stores(self) -> DataFrame:
        """Return all store master rows with typed columns and validation flags."""
        return stores.label_stores(
            self.tables["store_master"], self.provinces, self.method
        )

    def store_dimension(self, *attributes: str) -> DataFrame:
        """Return one row per physical store with the requested attributes, reading only the lookups they need."""
        dimension = stores.physical_stores(self.labelled_stores())
        if "chain" in attributes:
            dimension = stores.with_chain(dimension, self.tables["chain_names"])
        if "neighbourhood" in attributes:
            dimension = stores.with_neighbourhood(
                dimension, self.tables["neighbourhood_boxes"]
            )
        return dimension.select(*STORE_KEY, *attributes)

    def store_lookup(self, *attributes: str) -> DataFrame:
        """Return the store dimension, with a broadcast hint if it is small enough."""
        return broadcast_if_small(
            self.store_dimension(*attributes), bounded_by=self.tables["store_master"]
        )

    def locate(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Left join store attributes on the store key; they are all null for unmatched stores."""
        return df.join(self.store_lookup(*attributes), STORE_KEY, "left")

    def accepted(self, df: DataFrame) -> DataFrame:
        """Drop rows from rejected stores if the method requires it. Stores missing from the master are always kept."""
        if not self.method.drop_rejected_stores:
            return df
        rejected_keys = stores.rejected_stores(self.labelled_stores())
        return df.join(
            broadcast_if_small(rejected_keys, bounded_by=self.tables["store_master"]),
            STORE_KEY,
            "left_anti",
        )

    def product_dimension(self) -> DataFrame:
        """Return one row per barcode in the product master."""
        return product_dimension(self.tables["product_master"])

    def product_lookup(self) -> DataFrame:
        """Return the product dimension, with a broadcast hint if it is small enough."""
        return broadcast_if_small(
            self.product_dimension(), bounded_by=self.tables["product_master"]
        )

    # Prices

    @cached_property
    def lines(self) -> DataFrame:
        """The raw price lines with their ``product_id``."""
        return cleaning.with_barcode(self.tables["price_lines"])

    @cached_property
    def headers(self) -> DataFrame:
        """The file listing with the date of each price column."""
        return file_headers(self.tables["price_files"])

    @cached_property
    def basket_lines(self) -> DataFrame:
        """The price lines of basket products, materialized on first use unless the scan can skip other products."""
        lines = self.lines.filter(self.in_basket)
        return lines if self.is_imported else materialize(lines.drop("id_producto"))

    def anchor_prices(self, lines: DataFrame | None = None) -> DataFrame:
        """Return the raw supermarket prices of anchor products in ``lines``, which defaults to all price lines."""
        anchor_lines = (self.lines if lines is None else lines).filter(self.is_anchor)
        return cleaning.unpivot_prices(anchor_lines, self.headers).filter(
            ~self.is_excluded
        )

    @cached_property
    def layouts(self) -> DataFrame:
        """The file layouts with their scale ``factor``, detected on first use unless the file listing provides it."""
        return self._layouts(self.lines)

    @cached_property
    def basket_layouts(self) -> DataFrame:
        """Same as :attr:`layouts` but computed from basket lines only, since every anchor is a basket product."""
        return self._layouts(self.basket_lines)

    def _layouts(self, lines: DataFrame) -> DataFrame:
        layouts = month_layouts(self.headers)
        if "factor" not in layouts.columns:
            layouts = scale.with_scale_factor(
                layouts, self.anchor_prices(lines), self.method
            )
        return materialize_lookup(layouts)

    def months(self) -> list[str]:
        """Return the months for which at least one file has a daily price column."""
        return collect_distinct_values(month_layouts(self.headers), "month")

    def clean_lines(
        self, basket_only: bool = False, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the cleaned prices in wide format; see :func:`~shelfindex.operators.cleaning.clean_lines`."""
        lines, layouts = (
            (self.basket_lines, self.basket_layouts)
            if basket_only
            else (self.lines, self.layouts)
        )
        # A store's few basket products fit in one partition; its full assortment may be too large for one task.
        partition_key = STORE_KEY if basket_only else cleaning.STORE_PRODUCT_KEY
        return self.accepted(
            cleaning.clean_lines(
                lines, layouts, self.is_excluded, self.method, by, partition_key
            )
        )

    def clean_prices(self, basket_only: bool = False) -> DataFrame:
        """Return one price in pesos per file, store, product and day."""
        layouts = self.basket_layouts if basket_only else self.layouts
        return cleaning.clean_prices(self.clean_lines(basket_only), layouts)

    def monthly_prices(
        self, basket_only: bool = False, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return monthly mean prices, additionally grouped by the file listing columns in ``by``."""
        return prices.monthly_prices(self.clean_lines(basket_only, by), by)

    def daily_feed(self) -> DataFrame:
        """Return the daily feed with typed columns, excluding merchants that are not supermarkets."""
        return feed.cast_feed_columns(self.tables["daily_prices"]).filter(
            ~self.is_excluded
        )

    # Baskets

    @cached_property
    def own_prices(self) -> DataFrame:
        """The monthly prices of basket products, materialized on first use and reused by later analyses."""
        return materialize(self.monthly_prices(basket_only=True))

    def value_baskets(
        self, store_prices: DataFrame, by: Sequence[str] = ("month",)
    ) -> DataFrame:
        """Compute store baskets from any materialized store-level prices, such as daily or filtered prices."""
        return baskets.store_baskets(store_prices, self.basket, self.method, by)

    def store_baskets(self) -> DataFrame:
        """Return the basket cost per store and month, the base table for all series and rankings."""
        return self.value_baskets(self.own_prices)

    def store_baskets_in(self, month_filter: Column) -> DataFrame:
        """Return the baskets for months matching ``month_filter``, reading only the files that cover those months."""
        matching_layouts = month_layouts(self.headers).filter(month_filter)
        filtered_panel = self.of_files(
            self.tables["price_files"].join(
                matching_layouts.select("file_id"), "file_id", "left_semi"
            )
        )
        return filtered_panel.value_baskets(
            materialize(
                filtered_panel.monthly_prices(basket_only=True).filter(month_filter)
            )
        )

    def month_baskets(self, month: str | None = None) -> DataFrame:
        """Materialize one month's baskets, defaulting to the latest non-empty month. Earlier files are not read."""
        *later_months, earliest_month = (
            [month] if month else self.months()[::-1] or [None]
        )
        for candidate_month in later_months:
            basket_totals = materialize(
                self.store_baskets_in(col("month") == candidate_month)
            )
            if not basket_totals.isEmpty():
                return basket_totals
        return materialize(self.store_baskets_in(col("month") == earliest_month))

    def by_province(
        self, basket_totals: DataFrame, by: Sequence[str] = ("month",)
    ) -> DataFrame:
        """Roll up store baskets to the listed provinces."""
        province_values = rollups.province_baskets(
            self.locate(basket_totals, "province", "region"), self.provinces, by
        )
        return (
            rollups.rescale_weights(province_values, by)
            if self.method.rescale_weights
            else province_values
        )

    def province_baskets(self) -> DataFrame:
        """Return the mean basket total and population weight per listed province and month."""
        return self.by_province(self.store_baskets())

    def national_baskets(self) -> DataFrame:
        """Return the population-weighted national basket value per month."""
        return rollups.national_baskets(self.province_baskets())
