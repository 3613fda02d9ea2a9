"""List input files as DataFrame rows and decode them on the executors."""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil
from typing import IO
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnull,
    lit,
    split,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfindex.errors import MissingInput
from shelfindex.sources.stored_file import StoredFile
from shelfindex.storage import filesystem
from shelfindex.storage.scratch import create_local_dataframe, materialize

_FILE_SCHEMA = "file_path string, arrived_at timestamp, content binary, location string"
# Schema of a directory listing entry; n_bytes is null for subdirectories.
_ENTRY_SCHEMA = "file_path string, arrived_at timestamp, n_bytes bigint"
_BYTES_PER_TASK = 128 * 1024 * 1024
_READ_AHEAD_BYTES = 1024 * 1024
_BATCH_BYTES = 16 * 1024 * 1024

# Arrow S3 options mapped to the equivalent Hadoop config keys used by Spark.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}

Decoder = Callable[..., Iterator[dict]]


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files, regardless of size or name, as an ``inbox_files`` table with relative paths.

    Spark's built-in readers skip empty files and names that start with a dot or an underscore, and a binary value
    is limited to 2 GB. Each file therefore has a ``location`` instead of its ``content``, and a task streams only
    the member it needs. Folders are listed breadth-first on the executors, and each level is materialized.
    """
    root = _resolve_existing_path(spark, folder)
    resolve_fs = _make_filesystem_resolver(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            fs, path = resolve_fs(f"{root}/{prefix}".removesuffix("/"))
            entries = [
                {
                    "file_path": prefix + info.base_name,
                    "arrived_at": info.mtime,
                    "n_bytes": info.size,
                }
                for info in fs.get_file_info(pyarrow.fs.FileSelector(path))
                if info.type
                in (pyarrow.fs.FileType.File, pyarrow.fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    folders = create_local_dataframe(spark, [{"prefix": ""}], "prefix string")
    n_folders = 1
    file_listings = []
    n_files = 0
    n_bytes = 0
    n_cores = spark.sparkContext.defaultParallelism
    while n_folders:
        listing = materialize(
            folders.repartition(min(n_folders, n_cores)).mapInArrow(
                list_folders, _ENTRY_SCHEMA
            )
        )
        n_folders, *file_stats = listing.agg(
            count_if(isnull("n_bytes")), count("n_bytes"), F.sum("n_bytes")
        ).first()
        n_files = n_files + file_stats[0]
        n_bytes = n_bytes + (file_stats[1] or 0)
        file_listings.append(listing.dropna(subset="n_bytes"))
        folders = listing.where("n_bytes IS NULL").selectExpr(
            "file_path || '/' AS prefix"
        )
    location = concat(lit(f"{root}/"), "file_path").alias("location")
    files = reduce(DataFrame.union, file_listings).select(
        "file_path", "arrived_at", expr("binary(NULL) content"), location
    )
    return files.repartition(max(1 + n_bytes // _BYTES_PER_TASK, min(n_files, n_cores)))


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Return a single-row DataFrame for one file, with the same schema as :func:`read_folder`."""
    return create_local_dataframe(
        spark,
        [{"file_path": path, "location": _resolve_existing_path(spark, path)}],
        _FILE_SCHEMA,
    )


def rename_files(files: DataFrame, new_location: Column) -> None:
    """Rename files listed by :func:`read_folder` on the executors. Retried tasks skip files already renamed."""
    resolve_fs = _make_filesystem_resolver(files.sparkSession)

    def rename_partition_files(moves: Iterator[Row]) -> None:
        for move in moves:
            (fs, source_path), (_, target_path) = map(resolve_fs, move)
            if fs.get_file_info(source_path).is_file:
                fs.move(source_path, target_path)

    files.select("location", new_location).foreachPartition(rename_partition_files)


def _resolve_existing_path(spark: SparkSession, path: str) -> str:
    if not filesystem.exists(spark, path):
        raise MissingInput(f"{path} does not exist")
    return filesystem.qualify_path(spark, path)


def _make_filesystem_resolver(
    spark: SparkSession,
) -> Callable[[str], tuple[pyarrow.fs.FileSystem, str]]:
    """Build an executor-side function that resolves a URI to a filesystem and path using the session's config."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    s3_options = {
        option: value
        for option, key in _S3_SETTINGS.items()
        if (value := hadoop_conf.get(key))
    }
    spark_conf = spark.sparkContext.getConf().getAll()
    overrides = {
        key.removeprefix("spark.hadoop."): value
        for key, value in spark_conf
        if "spark.hadoop." in key
    }

    def resolve_fs(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, authority = urlsplit(location)[:2]
        path = location.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if scheme in ("s3", "s3a"):
            return pyarrow.fs.S3FileSystem(**s3_options), authority + path
        if scheme in ("hdfs", "viewfs"):
            return (
                pyarrow.fs.HadoopFileSystem(
                    f"{scheme}://{authority}", 0, extra_conf=overrides
                ),
                path,
            )
        fs, root = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return fs, root.rstrip("/") + path

    return resolve_fs


def at(source: str) -> Column:
    """Return a predicate matching the file at ``source`` or any file under that folder."""
    path = col("file_path")
    return (
        path.startswith(source)
        if source.endswith("/")
        else (path == source) | path.startswith(f"{source}/")
    )


def count_errors_by_sender(errors: DataFrame) -> DataFrame:
    """Count errors and affected files by ``problem``, feed and sender (the first two segments of ``file_path``)."""
    segments = split("file_path", "/")
    return errors.groupBy(
        get(segments, 0).alias("feed"), get(segments, 1).alias("sender"), "problem"
    ).agg(count("*").alias("n_cases"), count_distinct("file_path").alias("n_files"))


def estimate_task_count(files: DataFrame) -> int:
    """Round the files' partition count up to a multiple of the core count, to avoid idle cores in the last wave."""
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    return max(ceil(files.rdd.getNumPartitions() / n_cores), 1) * n_cores


def decode(
    files: DataFrame,
    decoder: Decoder,
    schema: str,
    batch_records: int = 256,
    **options: object,
) -> DataFrame:
    """Run ``decoder(row, open_file, **options)`` on each row and return its records with ``file_path`` prepended."""
    # Ship the decoder's code with the tasks, so that executors do not need this package installed.
    for dependency in (decoder, StoredFile, *filter(callable, options.values())):
        cloudpickle.register_pickle_by_value(sys.modules[dependency.__module__])
    resolve_fs = _make_filesystem_resolver(files.sparkSession)
    output_schema = StructType.fromDDL(f"file_path string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def open_file(row: dict) -> IO[bytes]:
        if row["content"] is not None:
            return io.BytesIO(row["content"])
        return io.BufferedReader(
            StoredFile(*resolve_fs(row["location"])), _READ_AHEAD_BYTES
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for record in decoder(row, partial(open_file, row), **options):
                records.append({"file_path": row["file_path"], **record})
                n_bytes += sum(map(sys.getsizeof, record.values()))
                if n_bytes >= _BATCH_BYTES or len(records) >= batch_records:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return files.drop("arrived_at").mapInArrow(decode_batches, output_schema)
