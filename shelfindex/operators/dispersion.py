"""Dispersion of basket cost across stores. Baskets are read twice, so pass a materialized table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, stddev_samp, try_divide

from shelfindex.operators.ordering import exact_percentiles

_QUANTILES = {
    "p5": 0.05,
    "p10": 0.1,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
}


def basket_statistics(baskets: DataFrame) -> DataFrame:
    """Compute the monthly count, mean, min, max, sample standard deviation, exact percentiles, CV and P90/P10 gap."""
    stats = baskets.groupBy("month").agg(
        count("*").alias("n_stores"),
        avg("basket_total").alias("mean_basket"),
        stddev_samp("basket_total").alias("std_basket"),
        F.min("basket_total").alias("min_basket"),
        F.max("basket_total").alias("max_basket"),
    )
    percentiles = exact_percentiles(
        baskets, "basket_total", ["month"], _QUANTILES
    ).drop("n_values")
    return stats.join(percentiles, "month").withColumns(
        {
            "cv": try_divide("std_basket", "mean_basket"),
            "p90_p10_gap": try_divide("p90", "p10") - 1,
        }
    )


def month_summaries(baskets: DataFrame) -> DataFrame:
    """Return monthly statistics for publication: whole pesos and CV as a percentage, rounded half to even."""
    return basket_statistics(baskets).select(
        "month",
        "n_stores",
        *(
            bround(name).alias(name)
            for name in ("mean_basket", "min_basket", "max_basket")
        ),
        bround("p50").alias("median_basket"),
        bround(col("cv") * 100, 2).alias("cv_pct"),
    )
