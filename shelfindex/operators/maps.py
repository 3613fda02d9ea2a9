"""Map layer tables, ready for rendering by an external tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct, try_divide, when

from shelfindex.columns import STORE_KEY
from shelfindex.functions.geometry import array_mean, interpolate_colour
from shelfindex.functions.ratios import MONEY_TOLERANCE, clamp, percent_change
from shelfindex.operators.lookups import (
    broadcast_if_small,
    keep_last,
    materialize_lookup,
)
from shelfindex.operators.ordering import exact_percentiles
from shelfindex.operators.rollups import mean_baskets
from shelfindex.operators.stores import with_province
from shelfindex.storage.scratch import materialize

UNKNOWN_CHAIN = "Desconocida"
_LABELS = ["store_name", "locality", "province", "region"]
MAP_ATTRIBUTES = ["in_country", "lat", "lon", "chain", *_LABELS]


def store_layer(baskets: DataFrame) -> DataFrame:
    """Return one coloured, labelled point per basket for stores inside the country.

    ``baskets`` must include :data:`MAP_ATTRIBUTES`. The colour ramp spans the month's 5th to 95th
    percentile, so that a few outlier stores do not distort the scale.
    """
    points = baskets.filter("in_country")
    ramp_bounds = exact_percentiles(
        points, "basket_total", ["month"], {"p5": 0.05, "p95": 0.95}
    )
    monthly_stats = materialize_lookup(
        mean_baskets(points, ["month"]).join(ramp_bounds, "month")
    )
    ramp_width = col("p95") - col("p5")
    position = clamp((col("basket_total") - col("p5")) / ramp_width, 0.0, 1.0)
    return (
        points.join(broadcast_if_small(monthly_stats), "month")
        .fillna({"chain": UNKNOWN_CHAIN, **dict.fromkeys(_LABELS, "")})
        .withColumn(
            "ramp_position", when(ramp_width < MONEY_TOLERANCE, 0.5).otherwise(position)
        )
        .select(
            *STORE_KEY,
            "month",
            "lat",
            "lon",
            "chain",
            *_LABELS,
            "basket_total",
            "n_own",
            "n_imputed",
            "ramp_position",
            interpolate_colour(col("ramp_position")).alias("colour"),
            "n_stores",
            "mean_basket",
        )
    )


def compute_label_points(rings: DataFrame) -> DataFrame:
    """Place each feature's label at the vertex mean (not the centroid) of its first ring with the most vertices."""
    candidates = rings.withColumns(
        {"label_lon": array_mean("lons"), "label_lat": array_mean("lats")}
    )
    sort_key = struct("n_vertices", -col("polygon_no"))
    label_rings = keep_last(candidates, ["feature_id"], sort_key)
    return label_rings.select(
        "feature_id", "name", "polygon_no", "label_lon", "label_lat"
    )


def province_layer(
    labels: DataFrame,
    province_values: DataFrame,
    provinces: DataFrame,
    month: str | None = None,
) -> DataFrame:
    """Return each feature with its province's value and colour scale position for a month (by default the latest).

    The scale is 0 at the cheapest province, 0.5 at the mean and 1 at the most expensive. Features
    without a value are kept, so the map has no gaps.
    """
    values = materialize(province_values)
    month = month or values.agg(F.max("month")).first()[0]
    value = col("province_value")
    low, mean, high = (
        agg_fn(value).over(Window.partitionBy("month"))
        for agg_fn in (F.min, avg, F.max)
    )
    span = when(value <= mean, mean - low).otherwise(high - mean)
    position = when(high - low < MONEY_TOLERANCE, 0.5).otherwise(
        0.5 + 0.5 * try_divide(value - mean, span)
    )
    scaled_values = values.filter(col("month") == month).select(
        "province",
        value,
        percent_change(mean, value).alias("vs_mean_pct"),
        position.alias("colour_position"),
    )
    return (
        with_province(labels, "name", provinces)
        .join(scaled_values, "province", "left")
        .select(
            "feature_id",
            lit(month).cast("string").alias("month"),
            "province",
            "label_lon",
            "label_lat",
            "province_value",
            "vs_mean_pct",
            "colour_position",
        )
    )
