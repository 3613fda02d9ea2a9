"""Partitioning helpers that balance rows across tasks regardless of file layout or key skew."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from shelfindex.llm.arrays import release_memory
from shelfindex.operators.lookups import estimated_bytes, is_small

_SMALL_FILE_BYTES = 16 << 20
_MAX_TASKS = 1 << 17
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def spread(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores, ahead of work that costs far more than the shuffle.

    Also sets a small Arrow batch size limit on the session unless one is already configured, because
    default-sized batches are held in several copies off-heap and in each Python worker.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_SETTING, "4m")
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        estimated_bytes(df) < cores * _SMALL_FILE_BYTES
        and 0 < len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if is_underpartitioned else df


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors to release unused heap to the OS.

    Otherwise the heap stays at its peak size from earlier jobs and competes with Python workers for memory.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        cores = spark.sparkContext.defaultParallelism
        spark.range(cores, numPartitions=cores).selectExpr(
            "reflect('java.lang.System', 'gc')"
        ).collect()


def bucket_count(spark: SparkSession, total: int, bucket_size: int) -> int:
    """Return the number of buckets needed to hold about ``bucket_size`` each, with at least one per core."""
    return max(math.ceil(total / bucket_size), spark.sparkContext.defaultParallelism)


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group rows by zero-based ``bucket``, with one task per bucket. Above ``_MAX_TASKS``, buckets share tasks."""
    return df.repartitionById(min(n_buckets, _MAX_TASKS), "bucket").groupBy("bucket")


def apply_per_bucket(
    df: DataFrame, n_buckets: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket as an Arrow table, releasing working memory after each call."""

    def apply(bucket: pa.Table) -> pa.Table:
        result = func(bucket)
        release_memory()
        return result

    return group_by_bucket(df, n_buckets).applyInArrow(apply, schema)


def with_salt(df: DataFrame, *cols: str) -> DataFrame:
    """Add a ``salt`` column: the hash of ``cols`` modulo the number of shuffle partitions."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(xxhash64(*cols), lit(n_salts)))


def task_id_offset() -> int:
    """Return this task's first row id. Materialize rows before using the ids, as a retry may assign different ones."""
    return TaskContext.get().partitionId() << 32


def with_group_min_max(
    df: DataFrame, key: str, value: Column, salt_by: str
) -> DataFrame:
    """Add ``least`` and ``greatest``, the min and max of ``value`` over rows with the same non-null key.

    Groups are salted with a hash of ``salt_by`` and pre-aggregated to one row per salt, so even a
    heavily skewed key is distributed across all tasks.
    """
    salted = with_salt(df, salt_by)
    partial_aggs = salted.groupBy(key, "salt").agg(
        F.min(value).alias("least"), F.max(value).alias("greatest")
    )
    window = Window.partitionBy(key)
    min_max = partial_aggs.withColumns(
        {
            "least": F.min("least").over(window),
            "greatest": F.max("greatest").over(window),
        }
    )
    return salted.join(min_max, [key, "salt"]).drop("salt")


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, using a broadcast join if it is small and a salted join otherwise."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    salted = with_salt(df, salt_by)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")
