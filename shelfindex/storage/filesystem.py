"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

from shelfindex.errors import UnmanagedDirectoryError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Check that a directory is safe to overwrite and mark it as managed output.

    It must be new or empty, or have a sibling marker file showing that a job created it.
    """
    parent, _, name = folder.rpartition("/")
    marker_path = f"{parent}/_{name}.output"
    if exists(spark, marker_path):
        return
    if list_names(spark, folder):
        raise UnmanagedDirectoryError(
            f"{folder} holds files that no job wrote; choose another place for the output"
        )
    write_text(spark, marker_path, "")


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a directory just created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named scratch directory created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
