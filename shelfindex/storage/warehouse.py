"""The warehouse directory that holds job tables, bundles, the run log and streaming checkpoints."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfindex.storage.bundles import Bundle, KeyedBundles
from shelfindex.storage.run_log import RunLog
from shelfindex.storage.scratch import new_scratch_path
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Resolves named outputs under a root directory. Each job writes only to its own subdirectories."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, prefix))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, *partition_by: str, cluster_by: tuple[str, ...] = ()
    ) -> StoredTable:
        return StoredTable(
            self.spark, self.path(name), partition_by, cluster_by=cluster_by
        )

    def versioned_table(self, name: str, key: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key)

    def bundle(self, name: str, file_format: str = "parquet") -> Bundle:
        return Bundle(self.spark, self.path(name), file_format)

    def bundles(self, name: str, key: str) -> KeyedBundles:
        return KeyedBundles(self.spark, self.path(name), key)

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("run_log"))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def report_problems(self, name: str, problems_df: DataFrame) -> dict[str, int]:
        """Write the rows to ``problems/<name>``, then log and return the row count per ``problem`` code."""
        counts = dict(
            self.publish(f"problems/{name}", problems_df)
            .groupBy("problem")
            .count()
            .collect()
        )
        if counts:
            summary = ", ".join(
                f"{count} {problem}" for problem, count in sorted(counts.items())
            )
            log.warning("%s: %s; see %s", name, summary, self.path(f"problems/{name}"))
        return counts
