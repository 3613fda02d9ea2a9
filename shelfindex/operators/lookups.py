"""Lookup table helpers that check a table's size before applying a small-table optimisation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, from_json, lit, max_by, min_by
from pyspark.sql.types import ArrayType

from shelfindex.functions.text import is_true
from shelfindex.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.shelfindex.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
MAX_LOCAL_ROWS = 50_000
MAX_LITERAL_KEYS = 500
# Spark pushes a longer IN list down to Parquet as one predicate, which only skips pages outside its min/max range.
_MAX_PUSHDOWN_KEYS = 10


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a join side if its underlying files fit the broadcast limit.

    Spark overestimates the size of join results, and would shuffle the other side before learning the
    actual size. ``bounded_by`` is a stored table that bounds the size of ``df``. Above the limit
    the join shuffles, and adaptive query execution splits its skewed partitions.
    """
    return broadcast(df) if is_small(df if bounded_by is None else bounded_by) else df


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` fits the broadcast limit."""
    return estimated_bytes(df) <= _broadcast_limit(df)


def has_small_sources(df: DataFrame) -> bool:
    """Return whether the combined size of the source tables of ``df`` fits the broadcast limit."""
    return sum(source_sizes(df)) <= _broadcast_limit(df)


def source_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each stored or local source table of ``df``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]


def estimated_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate, which for a stored table is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize_lookup(summary: DataFrame) -> DataFrame:
    """Eagerly compute a lookup that is expected to be small, such as one row per file or per basket product.

    A small result becomes a local table, which truncates its lineage in downstream plans.
    A large one is written to shared scratch storage. Either way its size is known afterwards.
    """
    head = summary.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if head.num_rows > MAX_LOCAL_ROWS or head.nbytes > _broadcast_limit(summary):
        return materialize(summary)
    return summary.sparkSession.createDataFrame(head, summary.schema)


def is_in_table(name: str, lookup: DataFrame, is_clustered: bool = False) -> Column:
    """Return whether the value of column ``name`` appears in the same column of ``lookup``; false for null.

    A few keys become a literal filter that can be pushed down; many become a join. If the data is stored
    sorted by the column, set ``is_clustered`` so the scan also skips the pages between the keys.
    """
    column = col(name)
    keys = lookup.select(column).dropna()
    head = keys.take(MAX_LITERAL_KEYS + 1)
    if len(head) > MAX_LITERAL_KEYS:
        # Negating a bare IN would produce a null-aware anti join, which Spark broadcasts regardless of size.
        return is_true(column.isin(keys))
    values = [row[0] for row in head]
    batch_size = _MAX_PUSHDOWN_KEYS if is_clustered else len(head) + 1
    predicates = (
        column.isin(values[i : i + batch_size])
        for i in range(0, max(len(values), 1), batch_size)
    )
    return column.isNotNull() & reduce(or_, predicates)


def filter_by_partitions(rows: DataFrame, name: str, lookup: DataFrame) -> DataFrame:
    """Keep rows whose partition column ``name`` has a value in ``lookup``, using dynamic partition pruning.

    The values are never collected. Spark reuses the join's broadcast to prune the scan, but only if a filter on
    a stored table feeds that join. Above the broadcast limit (a few million values), all partitions are read.
    """
    partition_values = materialize(lookup.select(name, lit(1).alias("wanted"))).filter(
        "wanted = 1"
    )
    return rows.join(broadcast_if_small(partition_values), name, "left_semi").select(
        *rows.columns
    )


def filter_by_ids(rows: DataFrame, name: str, lookup: DataFrame) -> DataFrame:
    """Keep rows whose integer ``name`` is in ``lookup``. Short ID lists are pushed down; long ones use a semi join."""
    ids = lookup.select(name).dropna()
    head = ids.take(MAX_LOCAL_ROWS + 1)
    if len(head) > MAX_LOCAL_ROWS:
        return rows.join(broadcast_if_small(ids), name, "left_semi").select(
            *rows.columns
        )
    return rows.filter(
        f"{name} IN ({', '.join(str(row[0]) for row in head) or 'NULL'})"
    )


def collect_reference_rows(reference_df: DataFrame) -> list[Row]:
    """Collect a reference table that does not grow with the price data, such as the basket, provinces or months."""
    return reference_df.collect()


def collect_distinct_values(rows: DataFrame, name: str) -> list:
    """Collect the sorted, distinct non-null values of a calendar column, such as days, months or periods."""
    return sorted(row[0] for row in rows.select(name).dropna().distinct().collect())


def to_literal_array(reference_df: DataFrame) -> Column:
    """Convert a manually maintained reference table to a literal array of structs, for rows that need every entry."""
    entries = json.dumps([row.asDict() for row in collect_reference_rows(reference_df)])
    return from_json(lit(entries), ArrayType(reference_df.schema))


def keep_first(
    rows: DataFrame, key: Sequence[str], order: str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate to the row with the smallest ``order`` per key, plus any extra aggregates. ``order`` must not tie.

    Unlike a window, this partially aggregates duplicates before the shuffle, so hot keys do not cause skew.
    """
    value_aggs = (
        min_by(name, order).alias(name) for name in rows.columns if name not in key
    )
    return rows.groupBy(*key).agg(*value_aggs, *extra_aggs)


def keep_last(rows: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate to the row with the greatest ``order`` per key; see :func:`keep_first`."""
    return rows.groupBy(*key).agg(
        *(max_by(name, order).alias(name) for name in rows.columns if name not in key)
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
