from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from shelfindex import Catalog, Warehouse
from shelfindex.errors import UnmanagedDirectoryError, MissingInput
from shelfindex.storage import scratch
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal

ROW_SCHEMA = "part string, amount bigint"


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    table = warehouse.table("amounts", "part")
    table.replace_partitions(
        make_dataframe(spark, ROW_SCHEMA, [("a", 1), ("b", 2), ("c", 3)])
    )
    partition_a_files = sorted(Path(table.path, "part=a").iterdir())

    table.replace_partitions(
        make_dataframe(spark, ROW_SCHEMA, [("b", 20)]), ["b", "c", "never written"]
    )
    assert_rows_equal(table.read(), [("a", 1), ("b", 20)])
    assert sorted(Path(table.path, "part=a").iterdir()) == partition_a_files
    assert table.partitions() == ["a", "b"] and not list(
        Path(table.path, "part=c").glob("*.parquet")
    )

    table.replace_partitions(
        make_dataframe(spark, ROW_SCHEMA, [("c", 30)]),
        make_dataframe(spark, "part string", [("b",), ("c",), ("d",)]),
    )
    assert_rows_equal(table.read(), [("a", 1), ("c", 30)])
    assert table.last_partition() == "c"


def test_failed_partition_overwrite_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("amounts", "part")
    table.replace_partitions(make_dataframe(spark, ROW_SCHEMA, [("a", 1)]))
    failing_df = spark.range(100).selectExpr(
        "'a' AS part", "if(id < 99, id, raise_error('disk full')) AS amount"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_partitions(failing_df, ["a"])
    assert_rows_equal(table.read(), [("a", 1)])


def test_publish_does_not_overwrite_unmanaged_directory(spark, warehouse):
    notes = Path(warehouse.path("amounts"), "notes.txt")
    notes.parent.mkdir(parents=True)
    notes.write_text("someone's own file")
    with pytest.raises(UnmanagedDirectoryError, match="amounts"):
        warehouse.publish("amounts", make_dataframe(spark, ROW_SCHEMA, [("a", 1)]))
    assert notes.exists()


def test_output_file_count_scales_with_partition_size(spark, warehouse):
    def write_and_count_files(n_rows: int) -> int:
        table = warehouse.table(f"rows_{n_rows}", "part")
        table.replace_partitions(
            spark.range(n_rows).selectExpr(
                "'hot' AS part", "sha2(string(id), 256) AS text"
            )
        )
        return len(table.read().inputFiles())

    assert write_and_count_files(100) == 1 and write_and_count_files(200_000) > 2


def test_write_task_assignment_ignores_floating_point_noise(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def write_and_get_task_ids(noise: float):
        table = Warehouse(session, str(tmp_path)).table(f"noise_{noise}", "part")
        table.replace_partitions(
            session.range(200).selectExpr(
                "id", f"double(id) + {noise} AS total", "'a' AS part"
            )
        )
        return table.read().selectExpr(
            "id", "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
        )

    baseline_df = write_and_get_task_ids(0.0)
    assert baseline_df.select("task").distinct().count() > 1
    assert_rows_equal(write_and_get_task_ids(1e-12), baseline_df)


def test_special_partition_values_round_trip(spark, warehouse):
    rows = [
        (value, n)
        for n, value in enumerate(
            ["", "007", "2024-07-01", "a/b=c%41", "[x]{y,z}*", " é+", "_hidden", "null"]
        )
    ]
    table = warehouse.table("amounts", "part")
    table.replace_partitions(make_dataframe(spark, ROW_SCHEMA, rows))
    assert_rows_equal(table.read(), rows)
    for value, amount in rows:
        assert_rows_equal(table.read([value, "absent"]), [(value, amount)])


def test_empty_table_is_readable_and_missing_table_raises(spark, warehouse):
    table = warehouse.table("amounts", "part")
    with pytest.raises(MissingInput, match="amounts"):
        table.read()
    table.replace_partitions(make_dataframe(spark, ROW_SCHEMA, []))
    assert (
        table.read().dtypes
        == table.read(["a"]).dtypes
        == [("part", "string"), ("amount", "bigint")]
    )
    assert table.read().isEmpty() and table.last_partition() is None


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_bundle_round_trips_exactly(spark, warehouse, file_format):
    texts = [
        'Ñandú, "té"',
        " padded ",
        "",
        None,
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "007",
        "#hash",
        "NA",
    ]
    texts += [r"\N", r"\\N", r"\N "]
    rows = [
        (text, 0.1 + n / 3 if n % 3 else None, date(2024, 2, 29), n % 2 == 0)
        for n, text in enumerate(texts)
    ]
    df = make_dataframe(
        spark, "text string, amount double, day date, flag boolean", rows
    )
    bundle = warehouse.bundle("report", file_format)
    bundle.write({"values": df})
    assert bundle.read("values").dtypes == df.dtypes
    assert set(map(tuple, bundle.read("values").collect())) == set(rows)


def test_bundle_skips_empty_tables_and_removes_stale_data(spark, warehouse):
    bundle = warehouse.bundle("report", "csv")
    df = make_dataframe(spark, ROW_SCHEMA, [("old", 1)])
    written_names = bundle.write(
        {"kept": df, "emptied": df, "dropped": df, "never": df.limit(0)}
    )
    assert written_names == ["kept", "emptied", "dropped"]
    assert not list(Path(bundle.path).rglob("never"))

    bundle.write(
        {
            "kept": make_dataframe(spark, ROW_SCHEMA, [("new", 2)]),
            "emptied": df.limit(0),
        }
    )
    assert bundle.names() == ["kept"]
    assert_rows_equal(bundle.read("kept"), [("new", 2)])
    published_dir = Path(bundle.table("kept").path).parent
    assert [folder.name for folder in published_dir.iterdir() if folder.is_dir()] == [
        "kept"
    ]
    assert not any("old" in file.read_text() for file in published_dir.rglob("*.csv"))
    with pytest.raises(MissingInput, match="dropped"):
        bundle.read("dropped")


def test_run_log_returns_latest_run_per_subject(warehouse):
    log = warehouse.run_log
    assert log.last_runs("job").isEmpty()
    with log.running("job", ["a", "b", "c"]) as run:
        assert_rows_equal(
            log.last_runs("job").select("status").distinct(), [("started",)]
        )
        run.outputs = ["somewhere"]
        run.fail(col("subject") == "b", "no data")
    with pytest.raises(ValueError), log.running("job", ["c"]):
        raise ValueError("broken")
    with log.running("other job", ["b"]):
        pass
    assert_rows_equal(
        log.last_runs("job").selectExpr(
            "subject", "status", "outputs", "reason", "started_at <= finished_at"
        ),
        [
            ("a", "completed", ["somewhere"], None, True),
            ("b", "failed", None, "no data", True),
            ("c", "failed", None, "ValueError: broken", True),
        ],
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    [file] = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def input_files_exist(df) -> bool:
        return all(Path(urlsplit(file).path).exists() for file in df.inputFiles())

    existing_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark) as retain:
        [intermediate_df] = scratch.run_concurrently(
            spark, [lambda: scratch.materialize(existing_df)]
        )
        result_df = retain(intermediate_df)
    assert [
        input_files_exist(df) for df in (existing_df, intermediate_df, result_df)
    ] == [True, False, True]


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInput, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_catalog_raises_on_missing_tables_and_columns(spark, tmp_path):
    make_dataframe(spark, "price_lines", []).drop("id_sucursal").write.parquet(
        str(tmp_path / "price_lines.parquet")
    )
    catalog = Catalog(spark, str(tmp_path))
    with pytest.raises(MissingInput, match="id_sucursal"):
        catalog.require("price_lines")
    with pytest.raises(MissingInput, match="store_master"):
        catalog.require("store_master")
