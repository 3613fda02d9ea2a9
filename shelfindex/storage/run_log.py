"""Append-only audit log of job runs, the subjects they processed and their status."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from shelfindex.storage import filesystem
from shelfindex.storage.scratch import create_local_dataframe

STARTED = "started"
COMPLETED = "completed"
FAILED = "failed"

_SCHEMA = (
    "run_id string, job string, subject string, status string, started_at timestamp, finished_at timestamp, "
    "outputs array<string>, reason string"
)


@dataclass
class Run:
    """Mutable run state in which a job records its ``outputs`` and failed subjects."""

    outputs: Sequence[str] = ()
    reason: Column = field(default_factory=lambda: lit(None).cast("string"))
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def fail(self, condition: Column, reason: str) -> None:
        """Mark the subjects matching ``condition`` as failed."""
        self.reason = when(condition, reason).otherwise(self.reason)


@dataclass(frozen=True)
class RunLog:
    """Run log with one entry per run, subject (a period, month or archive) and status change."""

    spark: SparkSession
    path: str

    @contextmanager
    def running(self, job: str, subjects: DataFrame | Sequence[str]) -> Iterator[Run]:
        """Log the subjects as started on entry and as completed on successful exit.

        An exception marks all subjects as failed and is re-raised. If the process crashes, their status
        remains ``started``, so they are reprocessed on restart.
        """
        if not isinstance(subjects, DataFrame):
            subjects = create_local_dataframe(
                self.spark,
                [{"subject": subject} for subject in subjects],
                "subject string",
            )
        run = Run()
        self._add(job, run, subjects, finished=False)
        try:
            yield run
        except Exception as error:
            run.fail(lit(True), f"{type(error).__name__}: {error}")
            self._add(job, run, subjects, finished=True)
            raise
        self._add(job, run, subjects, finished=True)

    def entries(self) -> DataFrame:
        """Return all log entries across all jobs."""
        if not filesystem.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def last_runs(self, job: str) -> DataFrame:
        """Return the latest entry for each subject of a job."""
        latest_entry = max_by(struct("*"), struct("started_at", "finished_at")).alias(
            "entry"
        )
        return (
            self.entries()
            .filter(col("job") == job)
            .groupBy("subject")
            .agg(latest_entry)
            .select("entry.*")
        )

    def _add(self, job: str, run: Run, subjects_df: DataFrame, finished: bool) -> None:
        status = when(isnull("reason"), COMPLETED if finished else STARTED).otherwise(
            FAILED
        )
        entries_df = subjects_df.withColumn("reason", run.reason).select(
            lit(run.run_id).alias("run_id"),
            lit(job).alias("job"),
            "subject",
            status.alias("status"),
            lit(run.started_at).alias("started_at"),
            when(lit(finished), current_timestamp()).alias("finished_at"),
            when(
                status == COMPLETED, lit(list(run.outputs)).cast("array<string>")
            ).alias("outputs"),
            "reason",
        )
        # Use a separate directory for each write so that jobs can log concurrently.
        entries_df.write.parquet(
            f"{self.path}/{run.run_id}-{'end' if finished else 'start'}"
        )
