"""Read province boundaries from GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    expr,
    from_json,
    get,
    posexplode,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfindex.columns import with_columns_evaluated_once
from shelfindex.errors import MissingInput
from shelfindex.sources import feature_stream, inbox
from shelfindex.storage.scratch import materialize

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_features(
    files: DataFrame, read_characters: int = feature_stream.READ_CHARACTERS
) -> DataFrame:
    """Read FeatureCollection ``files`` into one row per feature, plus a ``problem`` row for each malformed file.

    Files are streamed, so they can be any size. Features are repartitioned so they can be parsed in parallel.
    """
    options = {"read_characters": read_characters}
    features = inbox.decode(
        files, feature_stream.features, feature_stream.FEATURE_SCHEMA, **options
    )
    return features.repartition(
        inbox.estimate_task_count(files), "file_path", "feature_id"
    )


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a FeatureCollection file as a ``province_shapes`` table: one row per feature, numbered from 1."""
    features = materialize(read_features(inbox.read_file(spark, path)))
    if error_row := features.dropna(subset="problem").first():
        raise MissingInput(
            f"{path} is not a readable FeatureCollection: {error_row.detail}"
        )
    return features.select("feature_id", "feature")


def rings(shapes: DataFrame) -> DataFrame:
    """Return one row per ring with its ``lons`` and ``lats``; ``ring_no`` 0 is the outer ring and the rest are holes.

    Elevations are ignored. Non-polygon geometries and empty or malformed rings are dropped.
    """
    # Coordinate nesting depth depends on the geometry type. Variants distinguish arrays from JSON-encoded strings.
    geometry_type = try_variant_get("parsed", "$.geometry.type", "string")
    coordinates = try_variant_get("parsed", "$.geometry.coordinates", "variant")
    polygons = when(
        geometry_type == "MultiPolygon", _to_variant_array(coordinates)
    ).when(geometry_type == "Polygon", array(coordinates))
    name = try_variant_get("parsed", "$.properties.name", "string").alias("name")
    exploded_rings = (
        with_columns_evaluated_once(shapes, parsed=try_parse_json("feature"))
        .select("feature_id", name, posexplode(polygons).alias("position", "polygon"))
        .select("*", posexplode(_to_variant_array("polygon")).alias("ring_no", "ring"))
    )

    def extract_coordinates(axis: int) -> Column:
        return transform("vertices", lambda vertex: get(vertex, axis))

    return (
        with_columns_evaluated_once(
            exploded_rings,
            vertices=from_json(
                to_json("ring"), "array<array<double>>", _STRICT_JSON_OPTIONS
            ),
        )
        .select(
            "feature_id",
            expr("bigint(position + 1) AS polygon_no"),
            "ring_no",
            "name",
            array_size("vertices").cast("bigint").alias("n_vertices"),
            extract_coordinates(0).alias("lons"),
            extract_coordinates(1).alias("lats"),
        )
        .filter(
            "n_vertices > 0 AND array_size(array_compact(concat(lons, lats))) = 2 * n_vertices"
        )
    )


def extract_outer_rings(shapes: DataFrame) -> DataFrame:
    """Return one row per polygon with its outer ring, excluding holes."""
    return rings(shapes).filter("ring_no = 0").drop("ring_no")


def _to_variant_array(value: Column | str) -> Column:
    return try_variant_get(value, "$", "array<variant>")
