"""Partition daily archive rows as ``<day>=.../archive=.../`` so that each archive can be replaced independently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    sha2,
    substring,
    when,
    xxhash64,
)

from shelfindex.operators.lookups import (
    broadcast_if_small,
    is_in_table,
    is_small,
    materialize_lookup,
)
from shelfindex.storage.tables import StoredTable

FOLDERS_PER_DAY = 8


@dataclass(frozen=True)
class ArchivePartitioner:
    """Assigns the archives of one load to partitions in tables partitioned by day and ``archive``.

    The Spark driver moves and lists directories sequentially, so a load fills at most ``FOLDERS_PER_DAY`` partitions
    per day. Up to that limit, each archive gets a dedicated partition; above it, archives are hashed by path into
    shared partitions. When an archive is added to or removed from a shared partition, that partition is rewritten,
    preserving the rows of its other archives. All other partitions are left untouched.
    """

    archives: DataFrame
    day: str
    folder: Column
    is_small: bool

    @classmethod
    def of(cls, files: DataFrame, day: Column) -> ArchivePartitioner:
        """Build a partitioner from ``inbox_files`` rows. ``day`` must be named after the first partition column."""
        archives = materialize_lookup(files.select(day, "file_path").dropna())
        day_column = archives.columns[0]
        days_over_limit = (
            archives.groupBy(day_column).count().filter(col("count") > FOLDERS_PER_DAY)
        )
        partition_expr = when(
            is_in_table(day_column, days_over_limit), _shared_partition()
        ).otherwise(_dedicated_partition())
        return cls(
            archives, day_column, partition_expr.alias("archive"), is_small(files)
        )

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        """Replace these archives' rows in ``table`` with ``df``, whichever partitions earlier loads wrote them to."""
        df = df.select("*", self.folder)
        affected_partitions = self._partitions(self.folder)
        if table.exists() and (
            shared_folders := table.folders_of(self._partitions(_shared_partition()))
        ):
            existing_rows = self._matched(
                table.read_folders(shared_folders), "left_semi"
            )
            affected_partitions = materialize_lookup(
                affected_partitions.union(
                    existing_rows.select(*affected_partitions.columns)
                ).distinct()
            )
            shared_rows = table.read_folders(
                sorted({*shared_folders} & {*table.folders_of(affected_partitions)})
            )
            df = df.unionByName(self._matched(shared_rows, "left_anti"))
        table.replace_partitions(
            df,
            affected_partitions.union(self._partitions(_dedicated_partition())),
            is_small=self.is_small,
        )

    def read(self, table: StoredTable) -> DataFrame:
        """Read the rows that this load wrote to ``table``."""
        return self._matched(table.read(self._partitions(self.folder)), "left_semi")

    def _partitions(self, partition_expr: Column) -> DataFrame:
        return self.archives.select(
            self.day, partition_expr.alias("archive")
        ).distinct()

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast_if_small(self.archives), self.archives.columns, how)


def _dedicated_partition() -> Column:
    return substring(sha2("file_path", 256), 1, 32)


def _shared_partition() -> Column:
    return concat(
        lit("shared-"), pmod(xxhash64("file_path"), lit(FOLDERS_PER_DAY)).cast("string")
    )
