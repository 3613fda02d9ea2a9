"""Infer each file's price unit from the median price of the anchor products, a few cheap staples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shelfindex.method import DEFAULT_METHOD, Method
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.operators.ordering import exact_percentiles


def with_scale_factor(
    files: DataFrame, anchor_prices: DataFrame, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Add ``factor``, the divisor that converts a file's prices to pesos (1 if it has no anchor prices).

    The factor depends only on whether the median exceeds each band threshold, which counts can determine.
    The result is exact but needs no sort and only a few aggregates per file, regardless of file size.
    """
    if not method.scale_bands:
        return files.withColumn("factor", lit(1).cast("bigint"))
    factors = anchor_prices.groupBy("file_id").agg(
        _scale_factor(_median_exceeds, method).alias("factor")
    )
    return files.join(
        broadcast_if_small(factors, bounded_by=files), "file_id", "left"
    ).fillna(1, subset="factor")


def scale_report(
    anchor_prices: DataFrame, files: DataFrame, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Report each listed file's anchor count, exact median and factor, setting ``problem`` if the unit is uncertain."""
    medians = exact_percentiles(
        anchor_prices, "raw_price", ["file_id"], {"anchor_median": 0.5}
    )
    median = col("anchor_median")
    problem = when(median.isNull(), "no_anchor_prices").when(
        ~median.between(*method.plausible_medians), "median_fits_no_unit"
    )
    return files.join(medians, "file_id", "left").select(
        *files.columns,
        coalesce("n_values", lit(0)).alias("n_anchor_prices"),
        median,
        _scale_factor(lambda edge: median > edge, method).alias("factor"),
        problem.alias("problem"),
    )


def _scale_factor(median_exceeds: Callable[[float], Column], method: Method) -> Column:
    band_factors = [
        when(median_exceeds(band.above) & ~median_exceeds(band.up_to), band.factor)
        for band in method.scale_bands
    ]
    return coalesce(*band_factors, lit(1)).cast("bigint")


def _median_exceeds(edge: float) -> Column:
    """Build an aggregate expression that tests whether the median ``raw_price`` exceeds ``edge``.

    The median lies on the side of the threshold with more prices. If the counts are tied, it is
    the mean of the nearest price on each side.
    """
    count_diff = f"2 * count_if(raw_price > {edge}) - count(raw_price)"
    nearest_below = f"max(raw_price) FILTER (WHERE raw_price <= {edge})"
    nearest_above = f"min(raw_price) FILTER (WHERE raw_price > {edge})"
    return expr(
        f"if({count_diff} = 0, ({nearest_below} + {nearest_above}) / 2 > {edge}, {count_diff} > 0)"
    )
