"""Commit protocol that atomically switches readers from one set of directories to the next."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfindex.errors import MissingInput
from shelfindex.storage import filesystem


@dataclass(frozen=True)
class CommitLog:
    """A log of versioned manifests in ``<path>/_commits/``. The latest lists the directories that make up an output.

    A writer writes new directories and then publishes a manifest. Publishing renames a single small file, so even if
    the writer fails, readers see either the old directories or the new ones. Directories no longer in the manifest
    are moved to ``_<name>.history/`` next to the output, where they remain readable and are never deleted.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the published versions in ascending order."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._notes()
            if name.endswith(".json")
        )

    def contents(self, version: int | None = None) -> dict | None:
        """Return a version's manifest, defaulting to the latest, or None if nothing has been published."""
        versions = self.versions()
        if version not in (None, *versions):
            raise MissingInput(f"{self.path} has no version {version}")
        if not versions:
            return None
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self._folder}/{version or versions[-1]}.json"
            )
        )

    def begin(self) -> int:
        """Reserve and return a version number not used by any earlier attempt, committed or not."""
        filesystem.claim_output_folder(self.spark, self.path)
        version = (
            max((int(name.partition(".")[0]) for name in self._notes()), default=0) + 1
        )
        filesystem.write_text(self.spark, f"{self._folder}/{version}.begun", "")
        return version

    def publish(self, version: int, manifest: dict) -> None:
        filesystem.write_text(
            self.spark, f"{self._folder}/{version}.begun", json.dumps(manifest)
        )
        filesystem.rename(
            self.spark,
            f"{self._folder}/{version}.begun",
            f"{self._folder}/{version}.json",
        )

    @property
    def _folder(self) -> str:
        return f"{self.path}/_commits"

    def _notes(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self._folder)
            if name[0].isdecimal()
        ]


def move_to_history(spark: SparkSession, path: str, folder: str) -> None:
    """Move ``folder``, given relative to the output ``path``, into that output's history directory."""
    target = f"{_history_path(path)}/{folder}"
    target_exists = filesystem.exists(spark, target)
    filesystem.rename(
        spark,
        f"{path}/{folder}",
        f"{target}-{uuid.uuid4().hex}" if target_exists else target,
    )


def resolve_folder_location(spark: SparkSession, path: str, folder: str) -> str:
    """Return the output ``path`` if it still contains ``folder``, otherwise the output's history path."""
    return path if filesystem.exists(spark, f"{path}/{folder}") else _history_path(path)


def _history_path(path: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/_{name}.history"
