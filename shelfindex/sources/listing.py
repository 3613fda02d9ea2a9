"""Derive periods, months and each month's source archive from the names in the file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    sort_array,
    substring,
    trunc,
    when,
)

from shelfindex.functions.dates import month_start, month_of, semester_of, utc_date
from shelfindex.functions.text import base_name, strip_zip_suffix

# A month's retail prices come in two files, MMYYYY_pais_parte1... and ...parte2..., one per half.
_MONTH_FILE_PATTERN = r"(?is)^(0[1-9]|1[0-2])([0-9]{4})_pais_parte([12]).*\.csv\.gz\z"
FILES_PER_MONTH = 2

READY = "ready"
INCOMPLETE = "incomplete"
NO_ARCHIVE = "no_archive"


def with_period(files: DataFrame) -> DataFrame:
    """Filter to archived files and add ``period``, the semester or year in the archive name."""
    return files.dropna(subset="archive_name").withColumn(
        "period", strip_zip_suffix("archive_name")
    )


def with_channel(files: DataFrame) -> DataFrame:
    """Add ``is_wholesale``, which is true when the file name contains "mayorista"."""
    return files.withColumn("is_wholesale", lower("file_name").contains("mayorista"))


def with_named_month(files: DataFrame) -> DataFrame:
    """Add ``named_month`` and ``half``, parsed from the file name. Both are null for wholesale and other files."""
    file_name = base_name("file_name")
    month, year, half = (
        regexp_extract(file_name, _MONTH_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    is_month_file = file_name.rlike(_MONTH_FILE_PATTERN)
    return files.withColumns(
        {
            "named_month": when(is_month_file, concat_ws("-", year, month)),
            "half": when(is_month_file, half.cast("bigint")),
        }
    )


def source_inventory(files: DataFrame) -> DataFrame:
    """Summarise the available half-month files per archive and month. Standalone files get an empty archive name."""
    return (
        with_named_month(files)
        .dropna(subset="named_month")
        .fillna("", subset="archive_name")
        .groupBy("archive_name", col("named_month").alias("month"))
        .agg(
            count("*").alias("n_files"),
            sort_array(collect_set("half")).alias("halves"),
            (count("*") >= FILES_PER_MONTH).alias("is_complete"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def list_due_months(files: DataFrame) -> DataFrame:
    """Return every month from the earliest delivered month through the month before the latest arrival.

    The last month is flagged with ``is_default``.
    """
    month_range = with_named_month(files).agg(
        month_start(F.min("named_month")).alias("first"),
        add_months(trunc(utc_date(F.max("arrived_at")), "month"), -1).alias("last"),
    )
    return (
        month_range.filter("first <= last")
        .select(
            "*",
            explode(expr("sequence(0, int(months_between(last, first)))")).alias(
                "months_back"
            ),
        )
        .withColumn("month", month_of(expr("add_months(last, -months_back)")))
        .selectExpr("month", "months_back = 0 AS is_default")
    )


def select_month_sources(files: DataFrame, months: DataFrame) -> DataFrame:
    """Return each month's source archive, ``n_files`` and ``status``, preferring semester archives to yearly ones."""
    periods = [semester_of("month"), substring("month", 1, 4)]
    candidate_archives = array(*(concat(period, lit(".zip")) for period in periods))
    selected_archives = (
        months.select(
            "month", posexplode(candidate_archives).alias("preference", "archive_name")
        )
        .join(files, "archive_name", "left_semi")
        .groupBy("month")
        .agg(min_by("archive_name", "preference").alias("archive_name"))
        .join(source_inventory(files), ["archive_name", "month"], "left")
    )
    status = (
        when(isnull("archive_name"), NO_ARCHIVE)
        .when(col("is_complete"), READY)
        .otherwise(INCOMPLETE)
    )
    return months.join(selected_archives, "month", "left").select(
        "month",
        "archive_name",
        coalesce("n_files", lit(0)).alias("n_files"),
        status.alias("status"),
        *months.drop("month").columns,
    )


def select_source_files(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the files matching the given rows of :func:`select_month_sources`, with ``named_month`` added."""
    source_keys = sources.select("archive_name", col("month").alias("named_month"))
    return with_named_month(files).join(
        source_keys, ["archive_name", "named_month"], "left_semi"
    )
