"""Exact ranks and percentiles for groups too large for one task.

A window or ``percentile`` sends a whole group to one task. Here the rows are first range-partitioned
into slices of roughly equal size; a row's rank in its group is then its rank in its slice
plus the group's row count in the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    when,
)

from shelfindex.storage.scratch import materialize

SLICE_COLUMN = "slice_no"


def ordered_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as a non-decreasing slice number.

    Range boundaries are sampled, so the result is materialized to keep them stable. Sums of doubles must
    come from a materialized table: if recomputed after a failure, a value could cross a boundary.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_running_total(
    slices: DataFrame,
    name: str,
    by: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add the running total of ``amount`` within each group, sorted by ``order``; null for a null group key.

    ``slices`` must come from :func:`ordered_slices` with a sort order consistent with ``order`` within each group.
    """
    preceding_slices = (
        Window.partitionBy(*by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        slices.groupBy(*by, SLICE_COLUMN)
        .agg(F.sum(amount).alias("slice_total"))
        .select(
            *by,
            SLICE_COLUMN,
            coalesce(F.sum("slice_total").over(preceding_slices), lit(0)).alias(name),
        )
    )
    window = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return slices.join(offsets, [*by, SLICE_COLUMN], "left").withColumn(
        name, col(name) + F.sum(amount).over(window)
    )


def with_rank(
    slices: DataFrame, name: str, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ranks 1..n within each group, sorted by ``order``."""
    return with_running_total(slices, name, by, order, lit(1))


def exact_percentiles(
    df: DataFrame, value_col: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and one linearly interpolated percentile column per named quantile for each group.

    Equal values are pre-aggregated into one row, so a price shared by many stores does not cause skew.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("n_equal"))
    )
    slices = ordered_slices(counts, [*by, value_col])
    group_sizes = slices.groupBy(*by).agg(F.sum("n_equal").alias("n_values"))
    cumulative = with_running_total(
        slices, "n_up_to", by, [value_col], col("n_equal")
    ).join(group_sizes, list(by))

    def value_at(index: Column) -> Column:
        return F.min(when(col("n_up_to") > index, col(value_col)))

    def percentile(quantile: float) -> Column:
        position = (col("n_values") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position - floor(position))
        )

    return cumulative.groupBy(*by, "n_values").agg(
        *(percentile(q).alias(name) for name, q in quantiles.items())
    )
