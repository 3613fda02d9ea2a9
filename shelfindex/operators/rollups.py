"""Aggregate store baskets into province, region, chain, locality and national series.

``enriched_baskets`` are store baskets joined to their store attributes, which are all null for an unknown store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    lit,
    try_divide,
    when,
)

from shelfindex.functions.ratios import percent_change
from shelfindex.functions.text import blank_to_null, trim_whitespace
from shelfindex.operators.lookups import broadcast_if_small

NATIONAL = "national"
REGION = "region"
PROVINCE = "province"
AREA_KEY = ["area_level", "area"]


def population_weights(provinces: DataFrame) -> DataFrame:
    """Return each province's population and ``weight``, its share of the national population."""
    return provinces.select(
        col("provincia").alias("province"),
        col("poblacion").alias("population"),
        try_divide("poblacion", provinces.agg(F.sum("poblacion")).scalar()).alias(
            "weight"
        ),
    )


def mean_baskets(enriched_baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the basket count and mean total per group, dropping groups with a null in the grouping key."""
    group_stats = enriched_baskets.groupBy(*by).agg(
        count("*").alias("n_stores"), avg("basket_total").alias("mean_basket")
    )
    return group_stats.dropna(subset=list(by))


def province_baskets(
    enriched_baskets: DataFrame, provinces: DataFrame, by: Sequence[str] = ("month",)
) -> DataFrame:
    """Return the mean basket total (``province_value``) and population weight per listed province and period."""
    weights = broadcast_if_small(
        population_weights(provinces).drop("population"), provinces
    )
    means = mean_baskets(
        enriched_baskets, ["province", *by, "region"]
    ).withColumnRenamed("mean_basket", "province_value")
    return means.join(weights, "province")


def rescale_weights(
    province_values: DataFrame, by: Sequence[str] = ("month",)
) -> DataFrame:
    """Normalize the province weights to sum to one within each period."""
    return province_values.withColumn(
        "weight", try_divide("weight", F.sum("weight").over(Window.partitionBy(*by)))
    )


def region_baskets(
    province_values: DataFrame, by: Sequence[str] = ("month",)
) -> DataFrame:
    """Average the province values per region and period, without weighting by store count or population."""
    return province_values.groupBy("region", *by).agg(
        avg("province_value").alias("region_value"),
        count("*").alias("n_provinces"),
        F.sum("n_stores").alias("n_stores"),
    )


def national_baskets(
    province_values: DataFrame, by: Sequence[str] = ("month",)
) -> DataFrame:
    """Return the weighted ``national_value`` per period. Missing provinces lower it, as ``weight_covered`` shows."""
    return province_values.groupBy(*by).agg(
        _weighted_sum().alias("national_value"),
        F.sum("weight").alias("weight_covered"),
        count("*").alias("n_provinces"),
        F.sum("n_stores").alias("n_stores"),
    )


def area_series(
    province_values: DataFrame, by: Sequence[str] = ("month",)
) -> DataFrame:
    """Compute the national, region and province ``basket_value`` series in long format, in a single pass."""
    areas = create_map(
        lit(NATIONAL),
        lit(NATIONAL),
        lit(REGION),
        col("region"),
        lit(PROVINCE),
        col("province"),
    )
    basket_value = when(col("area_level") == NATIONAL, _weighted_sum()).otherwise(
        avg("province_value")
    )
    return (
        province_values.select("*", explode(areas).alias(*AREA_KEY))
        .groupBy(*AREA_KEY, *by)
        .agg(basket_value.alias("basket_value"))
    )


def _weighted_sum() -> Column:
    return F.sum(col("province_value") * col("weight"))


def weighted_vs_simple(
    enriched_baskets: DataFrame, provinces: DataFrame, tolerance_pct: float = 2.0
) -> DataFrame:
    """Compare each month's weighted national value with the unweighted mean of all stores and flag divergence."""
    weighted = national_baskets(province_baskets(enriched_baskets, provinces))
    gap_pct = percent_change("mean_basket", "national_value")
    return (
        mean_baskets(enriched_baskets, ["month"])
        .join(weighted.drop("n_stores"), "month", "left")
        .select(
            "month",
            "n_stores",
            col("mean_basket").alias("simple_value"),
            col("national_value").alias("weighted_value"),
            "weight_covered",
            gap_pct.alias("gap_pct"),
            (gap_pct.isNull() | (F.abs(gap_pct) > tolerance_pct)).alias("is_flagged"),
        )
    )


def locality_baskets(
    enriched_baskets: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Compare each locality's monthly mean basket with the unweighted mean of all stores nationwide.

    If ``zones`` (columns ``zone``, ``province``, ``locality``) is given, aggregate by zone
    instead. A locality may belong to several zones.
    """
    baskets = enriched_baskets.withColumn(
        "locality", blank_to_null(trim_whitespace("locality"))
    )
    group_key = ["province", "locality"]
    if zones is not None:
        zone_members = zones.select(
            "zone", "province", trim_whitespace("locality").alias("locality")
        ).distinct()
        baskets = baskets.join(broadcast_if_small(zone_members, zones), group_key)
        group_key = ["zone"]
    country_means = enriched_baskets.groupBy("month").agg(
        avg("basket_total").alias("country_mean")
    )
    return (
        mean_baskets(baskets, ["month", *group_key])
        .join(country_means, "month")
        .withColumn("vs_country_pct", percent_change("country_mean", "mean_basket"))
        .drop("country_mean")
    )
