"""Versioned tables with atomic partition overwrites and time travel."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfindex.errors import MissingInput
from shelfindex.storage import filesystem
from shelfindex.storage.commits import (
    CommitLog,
    resolve_folder_location,
    move_to_history,
)
from shelfindex.storage.tables import StoredTable

_VERSION_COLUMN = "version"


@dataclass(frozen=True)
class VersionedTable:
    """A Snappy Parquet table stored as ``<path>/<key>=<value>/version=<n>/``, partitioned by calendar period.

    Spark's built-in overwrite deletes a partition before moving the new one in, so a crash in between loses both.
    This table leaves the old files untouched until the new ones are committed; see :class:`CommitLog`.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: str

    def exists(self) -> bool:
        return bool(self.versions())

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._commits.versions()

    def partitions(self) -> list[str]:
        """Return the key values of non-empty partitions in ascending order."""
        return sorted(self._folders())

    def last_partition(self) -> str | None:
        return max(self.partitions(), default=None)

    def read(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions as of ``version``, which defaults to the latest."""
        manifest = self._commits.contents(version)
        if manifest is None:
            raise MissingInput(f"no table is stored at {self.path}")
        folders = manifest["folders"]
        schema = StructType.fromJson(manifest["schema"])
        paths_by_base = {}
        for value in (
            folders if partitions is None else folders.keys() & map(str, partitions)
        ):
            base_path = resolve_folder_location(self.spark, self.path, folders[value])
            paths_by_base.setdefault(base_path, []).append(
                f"{base_path}/{folders[value]}"
            )
        dfs = (
            self.spark.read.load(paths, "parquet", schema, basePath=base_path).select(
                *schema.names
            )
            for base_path, paths in (paths_by_base or {self.path: []}).items()
        )
        return reduce(DataFrame.union, dfs)

    def replace_partitions(self, df: DataFrame, partitions: Iterable = ()) -> None:
        """Atomically overwrite the partitions in ``df``, drop any others in ``partitions`` and keep the rest."""
        version = self._commits.begin()
        partitions_to_clear = set(map(str, partitions))
        data_table = StoredTable(self.spark, self.path, (self.key, _VERSION_COLUMN))
        data_table.replace_partitions(df.withColumn(_VERSION_COLUMN, lit(version)))

        all_folders = [
            (value, f"{folder.removeprefix(f'{self.path}/')}/{name}")
            for value, folder in data_table.partition_folders().items()
            for name in filesystem.list_names(self.spark, folder)
            if name.startswith(f"{_VERSION_COLUMN}=")
        ]
        folders = {
            value: folder
            for value, folder in self._folders().items()
            if value not in partitions_to_clear
        }
        folders |= {
            value: folder
            for value, folder in all_folders
            if folder.endswith(f"/{_VERSION_COLUMN}={version}")
        }
        self._commits.publish(
            version, {"folders": folders, "schema": df.schema.jsonValue()}
        )
        # Move unreferenced directories to history, including any orphaned by failed writes.
        for folder in {folder for _, folder in all_folders} - {*folders.values()}:
            move_to_history(self.spark, self.path, folder)

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _folders(self) -> dict[str, str]:
        return (self._commits.contents() or {}).get("folders", {})
