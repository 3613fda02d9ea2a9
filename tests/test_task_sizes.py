"""The number of aggregation tasks scales with input size without changing the results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timezone, spark_partition_id

from shelfindex import Panel
from shelfindex.jobs import full_report, period_series
from shelfindex.operators.sketches import price_quantiles
from shelfindex.operators.task_sizes import TASK_BYTES_SETTING, in_bounded_tasks
from shelfindex.plans import prices, series
from shelfindex.plans.statements import statement
from shelfindex.storage.scratch import materialize
from shelfindex.storage.tables import StoredTable
from shelfindex.storage.warehouse import Warehouse
from shelfindex.streaming.basket_refresh import BasketRefresh
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    run_sql,
)


@pytest.fixture
def small_tasks(spark):
    """Return a session with a task size small enough that the test tables count as large."""
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "8000")
    return session


@pytest.fixture
def many_tasks(small_tasks):
    """Return a session where the test tables need more shuffle partitions than one map task can stream to."""
    small_tasks.conf.set(TASK_BYTES_SETTING, "1000")
    return small_tasks


def classify_shuffles(df: DataFrame) -> list[str]:
    """Label hash shuffles in execution order: ``pieces`` (rebalance), ``sized`` (by input size) or ``fixed``."""
    origins = re.findall(
        r"Exchange hashpartitioning.*, ([A-Z_]+), \[plan_id", get_executed_plan(df)
    )
    labels = {"REBALANCE_PARTITIONS_BY_COL": "pieces", "REPARTITION_BY_NUM": "sized"}
    return [labels.get(origin, "fixed") for origin in reversed(origins)]


def test_rows_per_task_stay_bounded_as_input_grows(small_tasks):
    def get_max_partition_rows(n_rows: int) -> int:
        partitioned_df = in_bounded_tasks(
            materialize(small_tasks.range(n_rows)), ["id"]
        )
        return (
            partitioned_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    n_rows = 3_000 * small_tasks.sparkContext.defaultParallelism
    assert get_max_partition_rows(6 * n_rows) < 2 * get_max_partition_rows(n_rows)


def test_input_of_unknown_size_is_not_repartitioned(small_tasks):
    df = small_tasks.createDataFrame(
        small_tasks.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert in_bounded_tasks(df, ["id"]) is df


def test_coverage_store_counts_reuse_cleaning_partitioning(small_tasks, awkward_dir):
    coverage = prices.temporal_coverage(small_tasks, awkward_dir)
    assert classify_shuffles(coverage) == ["sized", "fixed", "fixed"]
    assert_matches_sql(coverage, statement("temporal_coverage"), awkward_dir)


def test_refresh_writes_lines_without_shuffle_and_sums_with_one_shuffle(
    small_tasks, awkward_dir, monkeypatch
):
    panel = Panel.open(small_tasks, awkward_dir)
    shuffles_by_path = {}
    original_save = StoredTable._save
    job = BasketRefresh(panel, Warehouse.fresh(small_tasks, "refresh"))

    def record_shuffles(table: StoredTable, df: DataFrame, overwrite_mode: str) -> None:
        shuffles_by_path[table.path] = classify_shuffles(df)
        original_save(table, df, overwrite_mode)

    monkeypatch.setattr(StoredTable, "_save", record_shuffles)
    job.apply(panel.tables["price_lines"], 0)
    assert (shuffles_by_path[job.lines.path], shuffles_by_path[job.sums.path]) == (
        [],
        ["sized"],
    )
    assert_matches_sql(job.result(), statement("store_basket"), awkward_dir)


def test_price_changes_reuse_cleaning_partitioning(small_tasks, awkward_dir):
    changes = prices.monthly_price_changes(small_tasks, awkward_dir)
    assert classify_shuffles(changes) == ["sized"]
    assert_matches_sql(changes, statement("monthly_price_changes"), awkward_dir)


def test_monthly_means_reuse_cleaning_partitioning_by_store_and_product(
    small_tasks, awkward_dir
):
    monthly_df = prices.monthly_prices(small_tasks, awkward_dir)
    assert classify_shuffles(monthly_df) == ["sized"]
    assert re.search(
        r"hashpartitioning\([^)]*store_id[^)]*product_id", get_executed_plan(monthly_df)
    )
    assert_matches_sql(monthly_df, statement("monthly_prices"), awkward_dir)


def test_quantile_sketches_reuse_cleaning_partitioning(small_tasks, awkward_dir):
    quantiles = prices.approx_price_quantiles(small_tasks, awkward_dir)
    assert classify_shuffles(quantiles) == ["sized", "fixed"]
    clean_pdf = run_sql(statement("clean_prices"), awkward_dir).to_pandas()
    groups = (
        clean_pdf.groupby(["product_id", clean_pdf.price_date.astype(str).str[:7]])
        .price.apply(sorted)
        .to_dict()
    )
    rows = quantiles.collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*key, len(values), values[0], values[-1]) for key, values in groups.items()],
    )
    for row in rows:
        values = groups[row[:2]]
        for q, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), row[5:]):
            assert values.index(estimate) <= (q + 0.01) * len(values) + 1
            assert (
                values.index(estimate) + values.count(estimate)
                >= (q - 0.01) * len(values) - 1
            )


def test_audit_detects_duplicates_in_bounded_tasks(small_tasks, awkward_dir):
    audit = prices.price_cleaning_audit(small_tasks, awkward_dir)
    product_shuffles = re.findall(
        r"Exchange hashpartitioning.*product_id.*", get_executed_plan(audit)
    )
    assert len(product_shuffles) == 1 and "REPARTITION_BY_NUM" in product_shuffles[0]
    assert_matches_sql(audit, statement("price_cleaning_audit"), awkward_dir)


def capture_intermediate_results(monkeypatch, module) -> list[DataFrame]:
    """Patch ``module.materialize`` and return a list that records each DataFrame passed to it."""
    captured_dfs = []

    def record_and_materialize(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return captured_dfs


def test_report_computes_monthly_and_daily_prices_in_bounded_tasks(
    small_tasks, awkward_dir, monkeypatch
):
    report_dfs = capture_intermediate_results(monkeypatch, full_report)
    daily_dfs = capture_intermediate_results(monkeypatch, full_report.prices)
    assert_matches_sql(
        series.report_bundle(small_tasks, awkward_dir),
        statement("report_bundle"),
        awkward_dir,
    )
    assert [
        classify_shuffles(df)
        for df in report_dfs + daily_dfs
        if "product_id" in df.columns
    ] == [["sized"]] * 3


def test_each_backfill_session_computes_period_prices_in_bounded_tasks(
    small_tasks, awkward_dir, monkeypatch
):
    small_tasks.conf.set(TASK_BYTES_SETTING, "2000")
    captured_dfs = capture_intermediate_results(monkeypatch, period_series)
    status = series.semester_backfill_job(small_tasks, awkward_dir)
    assert_matches_sql(status, statement("semester_backfill_job"), awkward_dir)
    price_dfs = [
        df for df in captured_dfs if "product_id" in df.columns and not df.isEmpty()
    ]
    assert [classify_shuffles(df) for df in price_dfs] == [["sized"]] * 2


def test_price_changes_use_two_stage_shuffle_at_high_task_counts(
    many_tasks, awkward_dir
):
    changes = prices.monthly_price_changes(many_tasks, awkward_dir)
    assert classify_shuffles(changes) == ["pieces", "sized"]
    assert_matches_sql(changes, statement("monthly_price_changes"), awkward_dir)


def test_rebalance_splits_single_key_partition_above_advisory_size(many_tasks):
    many_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    partitioned_df = in_bounded_tasks(
        many_tasks.range(26_000, numPartitions=8).withColumn("key", col("id") % 2),
        ["key"],
    )
    assert re.search("AQEShuffleRead.*skewed", get_executed_plan(partitioned_df))
    assert sorted(row.id for row in partitioned_df.collect()) == list(range(26_000))


def test_monthly_means_do_not_shuffle_array_columns(
    many_tasks, awkward_dir, monkeypatch
):
    shuffled_types = []

    def record_shuffled_types(df: DataFrame, key: list[str]) -> DataFrame:
        shuffled_types.extend(dtype for _, dtype in df.dtypes)
        return in_bounded_tasks(df, key)

    monkeypatch.setattr(prices.cleaning, "in_bounded_tasks", record_shuffled_types)
    monthly_df = prices.monthly_prices(many_tasks, awkward_dir)
    assert set(shuffled_types) == {"bigint", "int", "string", "double"}
    assert classify_shuffles(monthly_df) == ["pieces", "sized"]
    assert_matches_sql(monthly_df, statement("monthly_prices"), awkward_dir)


def test_sketches_preserve_exact_count_min_and_max_at_high_task_counts(
    many_tasks, awkward_dir
):
    quantiles = prices.approx_price_quantiles(many_tasks, awkward_dir)
    assert classify_shuffles(quantiles) == ["pieces", "sized", "fixed"]
    clean_pdf = run_sql(statement("clean_prices"), awkward_dir).to_pandas()
    groups = (
        clean_pdf.groupby(["product_id", clean_pdf.price_date.astype(str).str[:7]])
        .price.apply(sorted)
        .to_dict()
    )
    rows = quantiles.collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*key, len(values), values[0], values[-1]) for key, values in groups.items()],
    )
    assert all(
        list(row[5:]) == sorted(row[5:]) and {*row[5:]} <= {*groups[row[:2]]}
        for row in rows
    )


def create_shelf_prices_table(spark, n_products: int) -> DataFrame:
    """Materialize a table with four consecutive prices per product, starting at four times its ID."""
    df = spark.range(4 * n_products, numPartitions=3)
    return materialize(
        df.selectExpr(
            "string(id div 4) AS product_id",
            "'2024-01' AS month",
            "double(id) AS price",
        )
    )


def test_sketches_merged_per_task_stay_bounded_as_input_grows(small_tasks):
    def get_max_groups_per_task(n_products: int) -> int:
        quantiles = price_quantiles(
            create_shelf_prices_table(small_tasks, n_products)
        ).withColumn("task", spark_partition_id())
        pdf = quantiles.toPandas()
        assert len(pdf) == n_products and (pdf.n_prices == 4).all()
        assert (pdf.p50 == 4 * pdf.product_id.astype(int) + 1).all()
        return pdf.task.value_counts().max()

    n_products = 500 * small_tasks.sparkContext.defaultParallelism
    assert get_max_groups_per_task(6 * n_products) < 2 * get_max_groups_per_task(
        n_products
    )


def test_large_input_quantiles_inherit_session_config_without_modifying_it(small_tasks):
    small_tasks.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    prices_df = create_shelf_prices_table(small_tasks, 4_000)
    original_conf = small_tasks.conf.getAll
    assert (
        price_quantiles(prices_df).select(current_timezone()).first()[0] == "Asia/Tokyo"
    )
    assert small_tasks.conf.getAll == original_conf


def test_large_backfill_repartitions_stored_lines_with_two_stage_shuffle(
    small_tasks, awkward_dir, monkeypatch
):
    small_tasks.conf.set(TASK_BYTES_SETTING, "300")
    captured_dfs = capture_intermediate_results(monkeypatch, period_series)
    status = series.semester_backfill_job(small_tasks, awkward_dir)
    assert_matches_sql(status, statement("semester_backfill_job"), awkward_dir)
    *_, prices_df = (df for df in captured_dfs if "product_id" in df.columns)
    assert classify_shuffles(prices_df) == ["pieces", "sized"]
