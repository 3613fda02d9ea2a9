"""Parquet and CSV tables that support full and partition-level overwrites."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, lit, pmod, regexp_replace, xxhash64
from pyspark.sql.types import StructType

from shelfindex.columns import column_named
from shelfindex.errors import MissingInput
from shelfindex.storage import filesystem
from shelfindex.storage.scratch import create_local_dataframe

# Partition filter: values of the first partition column, or a DataFrame of values for the leading partition columns.
Partitions = Iterable | DataFrame

# The partition directory name that Spark uses for an empty string.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPLITS_PER_PARTITION = 8
# Parquet skips row groups and pages using min/max statistics, so smaller ones make predicate pushdown more effective.
_FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "2000",
}

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    # Standard CSV that preserves surrounding whitespace, line breaks, empty strings and nulls on a round trip.
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class StoredTable:
    """A standard Spark output directory with its schema stored alongside the data.

    The stored schema preserves partition values such as ``2023`` as strings, provides CSV column types and
    makes empty tables readable. Concurrent writers are not supported. ``cluster_by`` co-locates and sorts
    rows by the given columns, which enables data skipping for filters on them.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    cluster_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self._schema_file)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self.read_folders(
            [self.path] if partitions is None else self.folders_of(partitions)
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given table directories using the stored schema."""
        if not self.exists():
            raise MissingInput(f"no table is stored at {self.path}")
        schema = StructType.fromJson(
            json.loads(filesystem.read_text(self.spark, self._schema_file))
        )
        reader = (
            self.spark.read.format(self.file_format)
            .options(**_FORMAT_OPTIONS[self.file_format])
            .schema(schema)
        )
        df = reader.load(folders, basePath=self.path)
        for name in self.partition_by[:1]:
            if filesystem.exists(
                self.spark, f"{self.path}/{name}={_DEFAULT_PARTITION}"
            ):
                df = df.fillna("", subset=name)
        return self._rewrite_csv_text(
            df.select(*map(column_named, schema.names)), r"^\\(\\+N)\z", "$1"
        )

    def partitions(self) -> list[str]:
        """Return the sorted values of the first partition column, excluding empty partitions."""
        return sorted(
            value
            for value, folder in self.partition_folders().items()
            if self._data_files(folder)
        )

    def last_partition(self) -> str | None:
        """Return the maximum value of the first partition column, excluding empty partitions."""
        return max(self.partitions(), default=None)

    def partition_folders(self) -> dict[str, str]:
        """Map each value of the first partition column to its directory."""
        return self._subfolders(self.path, 0) if self.partition_by else {}

    def folders_of(self, partitions: Partitions) -> list[str]:
        """Return the existing directories of the given partitions. A DataFrame filter is semi-joined, not collected."""
        if not isinstance(partitions, DataFrame):
            values = set(map(str, partitions))
            return (
                [
                    folder
                    for value, folder in self.partition_folders().items()
                    if value in values
                ]
                if values
                else []
            )
        matches = [{"key": [], "folder": self.path}]
        for depth in range(len(partitions.columns)):
            children = [
                {"key": [*parent["key"], value], "folder": folder}
                for parent in matches
                for value, folder in self._subfolders(parent["folder"], depth).items()
            ]
            if not children:
                return []
            keys_df = partitions.select(
                array(*(partitions[i].cast("string") for i in range(depth + 1))).alias(
                    "key"
                )
            )
            folders_df = create_local_dataframe(
                self.spark, children, "key array<string>, folder string"
            )
            matches = folders_df.join(keys_df, "key", "left_semi").collect()
        return [row["folder"] for row in matches]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._save(self._dealt(df), "static")

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Partitions = (),
        order_by: Sequence[Column] = (),
        is_small: bool = False,
        is_dealt: bool = False,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark stages the new files and commits them only after the whole write succeeds, so a failed
        write leaves the existing data readable. ``partitions`` lists partitions to clear even if ``df``
        has no rows for them, and must specify every partition column. ``order_by`` sorts the rows across
        each partition's files, in file name order. Set ``is_small`` for small inputs, where opening files
        dominates, to spread the write across all cores. Set ``is_dealt`` if ``df`` is already suitably
        partitioned: the shuffle is skipped and each task writes one file per table partition.
        """
        files_before = {
            folder: self._data_files(folder) for folder in self.folders_of(partitions)
        }
        self._save(df if is_dealt else self._dealt(df, order_by, is_small), "dynamic")
        for folder, files in files_before.items():
            if files and self._data_files(folder) == files:
                # An empty partitioned write produces no data files, which effectively drops the partition.
                self._writer(
                    self.spark.createDataFrame([], df.schema).limit(0), "static"
                ).save(folder)

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    def _dealt(
        self, df: DataFrame, order_by: Sequence[Column] = (), is_small: bool = False
    ) -> DataFrame:
        """Repartition and sort ``df`` as needed for writing."""
        if order_by:
            return df.orderBy(*self.partition_by, *order_by)
        if self.partition_by and is_small:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        elif self.partition_by:
            # AQE coalesces small salt buckets into one file per partition and further splits skewed ones.
            salt_cols = [
                *self.partition_by,
                *(self.cluster_by or _get_shuffle_safe_columns(df)),
            ]
            salt = pmod(xxhash64(*salt_cols), lit(_SPLITS_PER_PARTITION))
            df = (
                df.withColumn("piece", salt)
                .hint("rebalance", *self.partition_by, "piece")
                .drop("piece")
            )
        return (
            df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
            if self.cluster_by
            else df
        )

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        filesystem.claim_output_folder(self.spark, self.path)
        self._writer(
            self._rewrite_csv_text(df, r"^(\\+N)\z", r"\\$1"), overwrite_mode
        ).save(self.path)
        if not self.exists():
            filesystem.write_text(self.spark, self._schema_file, df.schema.json())

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        options = {
            **_FORMAT_OPTIONS[self.file_format],
            "partitionOverwriteMode": overwrite_mode,
        }
        options |= _FINE_GRAINED_PARQUET_OPTIONS if self.cluster_by else {}
        return (
            df.write.format(self.file_format)
            .options(**options)
            .partitionBy(*self.partition_by)
            .mode("overwrite")
        )

    def _rewrite_csv_text(
        self, df: DataFrame, pattern: str, replacement: str
    ) -> DataFrame:
        """Escape or unescape CSV strings that resemble the null marker, which are stored with an extra backslash."""
        str_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and self.file_format == "csv"
        ]
        return df.withColumns(
            {
                name: regexp_replace(column_named(name), pattern, replacement)
                for name in str_cols
            }
        )

    def _data_files(self, folder: str) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, folder)
            if not name.startswith(("_", "."))
        ]

    def _subfolders(self, folder: str, depth: int) -> dict[str, str]:
        prefix = f"{self.partition_by[depth]}="
        return {
            unquote(name.removeprefix(prefix)).replace(
                _DEFAULT_PARTITION, ""
            ): f"{folder}/{name}"
            for name in filesystem.list_names(self.spark, folder)
            if name.startswith(prefix)
        }


def _get_shuffle_safe_columns(df: DataFrame) -> list[str]:
    """Return the columns before the first one whose type contains a double.

    A recomputed floating-point sum may differ in its last bit. Using it as a shuffle key could drop or
    duplicate rows after executor loss, as could using a rank or colour derived from it.
    """
    return [
        name
        for name, _ in takewhile(lambda column: "double" not in column[1], df.dtypes)
    ]
