"""Streaming file source for input tables and the base class for micro-batch jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfindex.panel import Panel
from shelfindex.sources.catalog import SCHEMAS
from shelfindex.storage.scratch import scratch_scope
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.warehouse import Warehouse


def read_input_stream(
    spark: SparkSession, table_name: str, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using the named input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Applies micro-batches from one streaming input table to a warehouse. The panel's other tables are static."""

    panel: Panel
    warehouse: Warehouse

    name: ClassVar[str]
    input_table: ClassVar[str]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. It stops once caught up unless ``trigger_interval`` is set."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = stream_df.writeStream.foreachBatch(self._apply_and_tidy).trigger(
            **trigger
        )
        return writer.start(
            checkpointLocation=self.warehouse.path(f"{self.name}/checkpoint")
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def table(self, name: str, *partition_by: str) -> StoredTable:
        """Return a table in this job's warehouse directory."""
        return self.warehouse.table(f"{self.name}/{name}", *partition_by)

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.panel.spark):
            self.apply(batch_df, batch_id)
