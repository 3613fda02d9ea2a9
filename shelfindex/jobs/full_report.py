"""Export a panel's full report and publish its assortment index, province map and chain-by-province matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct

from shelfindex.columns import STORE_KEY
from shelfindex.operators import assortment, coverage, maps, prices, rollups, series
from shelfindex.operators.task_sizes import in_bounded_tasks
from shelfindex.panel import Panel
from shelfindex.sources import geojson
from shelfindex.storage.bundles import Bundle
from shelfindex.storage.scratch import (
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from shelfindex.storage.warehouse import Warehouse

# Maps each report table to the column summed for its control total.
CONTROL_COLUMNS = {
    "temporal_coverage": "n_prices",
    "daily_national_basket": "national_value",
    "province_basket": "province_value",
    "region_basket": "region_value",
    "national_basket": "national_value",
    "basket_definition": "quantity",
    "population_weights": "weight",
}


def export_report(
    panel: Panel, warehouse: Warehouse, file_format: str = "csv"
) -> Bundle:
    """Overwrite the seven report tables. Prices are cleaned once and reused across tables."""
    cleaned_df = in_bounded_tasks(
        materialize(panel.clean_lines(basket_only=True)), STORE_KEY
    )

    def compute_province_values(prices_df: DataFrame, period_col: str) -> DataFrame:
        return materialize(
            panel.by_province(
                panel.value_baskets(prices_df, [period_col]), [period_col]
            )
        )

    monthly_df, daily_df = run_concurrently(
        panel.spark,
        [
            lambda: compute_province_values(
                materialize(prices.monthly_prices(cleaned_df)), "month"
            ),
            lambda: compute_province_values(
                prices.daily_prices(cleaned_df, panel.basket_layouts), "price_date"
            ),
        ],
    )
    national_df = series.with_pct_change(
        rollups.national_baskets(monthly_df), "national_value"
    )
    bundle = warehouse.bundle("report", file_format)
    bundle.write(
        {
            "temporal_coverage": coverage.temporal_coverage(cleaned_df, panel.basket),
            "daily_national_basket": rollups.national_baskets(
                daily_df, ["price_date"]
            ).drop("n_provinces"),
            "province_basket": monthly_df,
            "region_basket": rollups.region_baskets(monthly_df),
            "national_basket": national_df.drop("n_stores"),
            "basket_definition": panel.basket,
            "population_weights": rollups.population_weights(panel.provinces),
        }
    )
    return bundle


def compute_control_totals(report: Bundle) -> DataFrame:
    """Read back an exported report and return the row count and control sum of each table."""
    totals_df = create_local_dataframe(
        report.spark, [], "table_name string, n_rows bigint, control_sum double"
    )
    for name in report.names():
        control_sum = F.sum(CONTROL_COLUMNS[name]).cast("double")
        totals_df = totals_df.union(
            report.read(name).agg(lit(name), count("*"), control_sum)
        )
    return totals_df


def publish_assortment_index(
    panel: Panel, warehouse: Warehouse, first_month: str | None = None
) -> DataFrame:
    """Write and return the chained index, overall and per department. Starts at the base month by default."""
    monthly_df = panel.monthly_prices().filter(
        col("month") >= (first_month or panel.method.base_month)
    )
    index_df = assortment.chained_index(
        assortment.product_price_relatives(monthly_df), panel.product_lookup()
    )
    return warehouse.publish("assortment_index", index_df)


def publish_province_map(
    panel: Panel, warehouse: Warehouse, month: str | None = None
) -> DataFrame:
    """Write and return a month's province map layer, including each shape's outer ``rings``."""
    rings_df = materialize(geojson.extract_outer_rings(panel.tables["province_shapes"]))
    layer_df = maps.province_layer(
        maps.compute_label_points(rings_df),
        panel.province_baskets(),
        panel.provinces,
        month,
    )
    outlines_df = rings_df.groupBy("feature_id").agg(
        sort_array(collect_list(struct("polygon_no", "lons", "lats"))).alias("rings")
    )
    return warehouse.publish("province_map", layer_df.join(outlines_df, "feature_id"))


def publish_chain_matrices(panel: Panel, warehouse: Warehouse) -> DataFrame:
    """Write the store count and presence matrices to the ``chain_province`` bundle; return them in long format."""
    stores_df = panel.store_lookup("province", "chain")
    cells_df = materialize(
        coverage.chain_province_cells(panel.daily_feed(), stores_df, panel.provinces)
    )
    matrices = {
        name: coverage.chain_province_matrix(cells_df, panel.provinces, name)
        for name in ("n_stores", "presence")
    }
    warehouse.bundle("chain_province").write(matrices)
    return cells_df
