"""Bundles of named tables that are published together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from shelfindex.errors import MissingInput
from shelfindex.storage import filesystem
from shelfindex.storage.commits import (
    CommitLog,
    resolve_folder_location,
    move_to_history,
)
from shelfindex.storage.scratch import materialize, run_concurrently
from shelfindex.storage.tables import Partitions, StoredTable

_EDITION_PREFIX = "edition-"


@dataclass(frozen=True)
class Bundle:
    """A report that is replaced atomically. Each run writes a new version (edition) to ``<path>/edition-<n>/<table>/``.

    Readers always see a complete edition; see :class:`~shelfindex.storage.commits.CommitLog`. Once an edition
    is published, the previous one is moved to the bundle's history, so no stale tables remain in the directory.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def write(self, tables: Mapping[str, DataFrame]) -> list[str]:
        """Publish the non-empty tables as the new edition, and return their names."""
        materialized = run_concurrently(
            self.spark,
            (partial(_materialize_if_nonempty, rows) for rows in tables.values()),
        )
        nonempty_tables = {
            name: rows for name, rows in zip(tables, materialized) if rows is not None
        }
        edition = self._commits.begin()
        folder = f"{self.path}/{_EDITION_PREFIX}{edition}"
        run_concurrently(
            self.spark,
            (
                partial(self._table(folder, name).overwrite, rows)
                for name, rows in nonempty_tables.items()
            ),
        )
        self._commits.publish(edition, {"tables": list(nonempty_tables)})
        for name in filesystem.list_names(self.spark, self.path):
            if (
                name.startswith(_EDITION_PREFIX)
                and name != f"{_EDITION_PREFIX}{edition}"
            ):
                move_to_history(self.spark, self.path, name)
        return list(nonempty_tables)

    def editions(self) -> list[int]:
        """Return the published edition numbers in ascending order."""
        return self._commits.versions()

    def names(self, edition: int | None = None) -> list[str]:
        """Return the table names in an edition, defaulting to the latest."""
        return (self._commits.contents(edition) or {}).get("tables", [])

    def table(self, name: str, edition: int | None = None) -> StoredTable:
        """Return the named table from an edition, defaulting to the latest."""
        edition = edition or max(self.editions(), default=None)
        if name not in self.names(edition):
            raise MissingInput(f"the bundle at {self.path} has no table {name}")
        folder = f"{_EDITION_PREFIX}{edition}"
        return self._table(
            f"{resolve_folder_location(self.spark, self.path, folder)}/{folder}", name
        )

    def read(self, name: str, edition: int | None = None) -> DataFrame:
        return self.table(name, edition).read()

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _table(self, folder: str, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{folder}/{name}", file_format=self.file_format)


@dataclass(frozen=True)
class KeyedBundles:
    """Bundles partitioned by period, month or day, stored as ``<path>/<table>/<key>=<value>/``.

    This layout lets one write per table cover any number of bundles. A table with no rows
    for a key value is omitted from that bundle.
    """

    spark: SparkSession
    path: str
    key: str

    def write(
        self,
        tables: Mapping[str, DataFrame],
        partition_values: Partitions,
        sort_orders: Mapping[str, Sequence[Column]] | None = None,
    ) -> None:
        """Overwrite the bundles for the given key values. Every table needs the key column; sorting is optional."""
        write_tasks = (
            partial(
                self.table(name).replace_partitions,
                rows,
                partition_values,
                (sort_orders or {}).get(name, ()),
            )
            for name, rows in tables.items()
        )
        run_concurrently(self.spark, write_tasks)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", (self.key,))

    def values(self) -> list[str]:
        """Return the key values that have rows in any table, in ascending order."""
        table_names = [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if not name.startswith("_")
        ]
        return sorted(
            {value for name in table_names for value in self.table(name).partitions()}
        )


def _materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    materialized = materialize(rows)
    return None if materialized.isEmpty() else materialized
