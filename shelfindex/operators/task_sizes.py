"""Size partitions so that per-task memory stays bounded as the input grows."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfindex.operators.lookups import source_sizes

TASK_BYTES_SETTING = "spark.shelfindex.taskInputBytes"
# A price line takes about ten bytes in Parquet but several hundred in an aggregation's hash table.
DEFAULT_TASK_BYTES = 4 * 1024 * 1024
# The size Spark reports for a source whose size it cannot estimate.
_UNKNOWN_BYTES = 2**63 - 1
# Up to this many shuffle partitions, a map task streams its output. Above it, the task buffers all its rows in memory.
_STREAMED_TASKS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_STREAMED_TASKS = 200
_PIECES_PER_SPLIT = 64
_SHUFFLE_TASKS_SETTING = "spark.sql.shuffle.partitions"
_COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def in_bounded_tasks(df: DataFrame, partition_key: Sequence[str]) -> DataFrame:
    """Repartition by ``partition_key``, deriving the partition count from the size of the source tables.

    A high-cardinality aggregation holds a whole input split in memory before its shuffle, and a fixed fraction
    of all rows after it. After repartitioning, any aggregation or window whose keys include ``partition_key``
    runs on these partitions without another shuffle. Input that fits in one task is returned unchanged.

    A shuffle above the bypass merge threshold would itself buffer a whole split, at about 20 times its size on disk.
    In that case, rows are first rebalanced into a few partitions, which AQE splits to its advisory size.
    """
    spark = df.sparkSession
    n_partitions = _task_count(df)
    if n_partitions is None:
        return df
    if n_partitions > int(
        spark.sparkContext.getConf().get(
            _STREAMED_TASKS_SETTING, str(_DEFAULT_STREAMED_TASKS)
        )
    ):
        df = df.hint("rebalance", _PIECES_PER_SPLIT, *partition_key)
    return df.repartition(n_partitions, *partition_key)


def with_sized_shuffles(df: DataFrame) -> DataFrame:
    """Return the same rows with the downstream shuffle partition count scaled to the size of the source tables.

    Use this when large groups need map-side partial aggregation, which repartitioning by key would prevent.
    Spark reads the partition count for such shuffles only from the session config, so large inputs move to a
    cloned session. The clone has its own temporary views, and other queries keep their settings.
    """
    spark = df.sparkSession
    n_partitions = _task_count(df)
    if n_partitions is None:
        return df
    cloned_session = _clone_session(spark)
    cloned_session.conf.set(
        _SHUFFLE_TASKS_SETTING,
        max(n_partitions, int(spark.conf.get(_SHUFFLE_TASKS_SETTING))),
    )
    cloned_session.conf.set(_COALESCE_SETTING, "false")
    # A union runs in the session of its left side. The optimizer removes the empty relation.
    return cloned_session.createDataFrame([], df.schema).limit(0).union(df)


def _task_count(df: DataFrame) -> int | None:
    """Return the task count for the source size, rounded up to a multiple of the cores, or None if one task suffices."""
    spark = df.sparkSession
    n_bytes = sum(size for size in source_sizes(df) if size < _UNKNOWN_BYTES)
    n_tasks = n_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    n_cores = spark.sparkContext.defaultParallelism
    return ceil(n_tasks / n_cores) * n_cores if n_tasks > 1 else None


def _clone_session(spark: SparkSession) -> SparkSession:
    cloned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to static configs, which already apply to the whole application.
        with suppress(AnalysisException):
            cloned_session.conf.set(name, value)
    return cloned_session
