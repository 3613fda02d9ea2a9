"""Validate each store's reported province against the province boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    exists,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from shelfindex.columns import STORE_KEY, with_columns_evaluated_once
from shelfindex.functions.ratios import clamp
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.operators.stores import with_province
from shelfindex.storage.scratch import materialize

ATTRIBUTES = ["province", "is_listed", "lat", "lon"]

_BAND_DEGREES = 0.05


def validate_store_provinces(
    stores: DataFrame, rings: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Find the first feature containing each store, and add a ``status`` comparing its province to the reported one.

    ``stores`` must include :data:`ATTRIBUTES`. The point-in-polygon test includes boundary points and
    excludes holes. Each store is tested only against the edges that intersect its narrow latitude band.
    """
    spatial_index = materialize(
        _polygons_by_band(with_province(rings, "name", provinces))
    )
    candidates = stores.withColumn("band", _latitude_band(col("lat"))).join(
        broadcast_if_small(spatial_index), "band", "left"
    )
    containing_shapes = transform(
        F.filter("polygons", _contains_point), lambda polygon: polygon["shape"]
    )
    shape = col("shape")
    status = (
        when(isnull("lat") | isnull("lon"), "no_coordinates")
        .when(shape.isNull(), "outside")
        .when(~col("is_listed"), "unlabelled")
        .when(col("province") == shape["province"], "match")
        .otherwise("mismatch")
    )
    location_cols = [
        shape["feature_id"].alias("feature_id"),
        shape["province"].alias("located_province"),
    ]
    located_stores = with_columns_evaluated_once(
        candidates, shape=array_min(containing_shapes)
    )
    return located_stores.select(
        *STORE_KEY, "province", "lat", "lon", *location_cols, status.alias("status")
    )


def _polygons_by_band(rings: DataFrame) -> DataFrame:
    """Index ``polygons`` by latitude band, each with its ``shape`` and the edges of each ring that intersect the band."""

    def build_edge(lon: Column, index: Column) -> Column:
        next_index = (index + 1) % size("lons")
        endpoints = {
            "x1": lon,
            "y1": get("lats", index),
            "x2": get("lons", next_index),
            "y2": get("lats", next_index),
        }
        return struct(*(value.alias(name) for name, value in endpoints.items()))

    shape = struct("feature_id", "province").alias("shape")
    return (
        rings.select(
            shape,
            "polygon_no",
            "ring_no",
            explode(transform("lons", build_edge)).alias("edge"),
        )
        .withColumn(
            "band",
            explode(
                sequence(_latitude_band(col("edge.y1")), _latitude_band(col("edge.y2")))
            ),
        )
        .groupBy("band", "shape", "polygon_no", "ring_no")
        .agg(collect_list("edge").alias("edges"))
        .groupBy("band", "shape", "polygon_no")
        .agg(collect_list(struct("ring_no", "edges")).alias("rings"))
        .groupBy("band")
        .agg(collect_list(struct("shape", "rings")).alias("polygons"))
    )


def _latitude_band(lat: Column) -> Column:
    return floor(clamp(lat, -90.0, 90.0) / _BAND_DEGREES)


def _contains_point(polygon: Column) -> Column:
    is_on_edge = exists(
        polygon["rings"], lambda ring: exists(ring["edges"], _is_point_on_edge)
    )
    enclosing_rings = F.filter(
        polygon["rings"],
        lambda ring: size(F.filter(ring["edges"], _crosses_east_ray)) % 2 == 1,
    )
    return is_on_edge | (enclosing_rings["ring_no"] == array(lit(0)))


def _cross_product(edge: Column) -> Column:
    """Return the 2D cross product: positive if the row's point is left of the edge, zero if collinear."""
    return (edge.x2 - edge.x1) * (col("lat") - edge.y1) - (edge.y2 - edge.y1) * (
        col("lon") - edge.x1
    )


def _is_point_on_edge(edge: Column) -> Column:
    in_lon_range = col("lon").between(
        least(edge.x1, edge.x2), greatest(edge.x1, edge.x2)
    )
    in_lat_range = col("lat").between(
        least(edge.y1, edge.y2), greatest(edge.y1, edge.y2)
    )
    return (_cross_product(edge) == 0) & in_lon_range & in_lat_range


def _crosses_east_ray(edge: Column) -> Column:
    """Check whether the edge crosses a ray cast east from the row's point."""
    spans_lat = (edge.y1 > col("lat")) != (edge.y2 > col("lat"))
    return spans_lat & ((_cross_product(edge) > 0) == (edge.y2 > edge.y1))
