"""Coordinate, bounding box and colour expressions for the map layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    format_string,
    lit,
    size,
    try_divide,
    when,
)

from shelfindex.method import BoundingBox

# Store map colour stops for low, medium and high prices.
RAMP_COLOURS = ("#2ecc71", "#f1c40f", "#e74c3c")


def inside(box: BoundingBox | Column) -> Column:
    """Check whether ``lat`` and ``lon`` fall within a bounding box, given as a constant or a struct column."""
    return col("lat").between(box.lat_min, box.lat_max) & col("lon").between(
        box.lon_min, box.lon_max
    )


def array_mean(values: Column | str) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def interpolate_colour(
    position: Column, colours: tuple[str, str, str] = RAMP_COLOURS
) -> Column:
    """Linearly interpolate a three-colour ramp at a position in [0, 1] and return the colour as ``#rrggbb``."""
    channels = [
        when(position <= 0.5, low + (mid - low) * 2 * position).otherwise(
            mid + (high - mid) * (2 * position - 1)
        )
        for low, mid, high in zip(*(bytes.fromhex(colour[1:]) for colour in colours))
    ]
    return format_string(
        "#%02x%02x%02x", *(F.round(channel).cast("int") for channel in channels)
    )
