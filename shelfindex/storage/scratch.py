"""Materialize reused intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfindex.errors import MissingInput
from shelfindex.storage import filesystem

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Cleanup callbacks for the tables and broadcasts created in the innermost active scratch_scope.
_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate tables. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise MissingInput(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfindex-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID to simplify cleanup of finished runs."""
    return f"{get_shared_folder(spark)}/shelfindex-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table in the shared directory and read it back.

    This truncates the lineage and provides accurate size statistics for join planning.
    The table is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is none.
    """
    return _write_scratch(
        rows.sparkSession, _active_scope.get(), rows, **parquet_options
    )


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size and unpersist it when the enclosing scope exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    scope = _active_scope.get()
    if scope is not None:
        scope.callback(broadcast_var.unpersist)
    return broadcast_var


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, clean up the tables and broadcasts that :func:`materialize` and :func:`share` created in the block.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    materialize_in_parent = partial(_write_scratch, spark, _active_scope.get())
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield materialize_in_parent


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Intended for jobs that materialize every step."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING).lower() == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _write_scratch(
    spark: SparkSession,
    scope: ExitStack | None,
    rows: DataFrame,
    **parquet_options: str,
) -> DataFrame:
    path = new_scratch_path(spark, "scratch")
    rows.write.options(**parquet_options).parquet(path, mode="errorifexists")
    if scope is None:
        filesystem.delete_on_exit(spark, path)
    else:
        scope.callback(filesystem.discard, spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as log entries. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block for reuse across several writes. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
