"""Query plans scale to large inputs, and the fallbacks for large lookup tables return the same rows."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfindex import Panel
from shelfindex.models import price_levels
from shelfindex.operators import feed, lookups, stores
from shelfindex.plans import daily_feed, prices, series
from shelfindex.plans.statements import statement
from shelfindex.storage.scratch import cached, materialize
from tests.building import make_dataframe, add_row_numbers, make_small_panel
from tests.comparing import assert_matches_sql, assert_rows_equal, get_executed_plan


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Return a session with broadcast joins and literal key lookups disabled."""
    monkeypatch.setattr(lookups, "MAX_LITERAL_KEYS", 0)
    session = spark.newSession()
    session.conf.set(lookups.BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_cleaning_runs_in_jvm_with_one_scan_and_one_pre_aggregated_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(prices.clean_prices(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan
    assert not re.search("Python|Arrow|Sort|Window|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("n_days", [16, 31])
def test_codegen_methods_stay_within_jit_size_limit(spark, n_days):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    header = [f"precio_202401{day + 1:02}" for day in range(n_days)]
    lines = materialize(
        make_dataframe(
            session, "price_lines", [(1, 1, "9", "1", "1", "1", ["100"] * n_days)]
        )
    )
    panel = make_small_panel(
        session, price_files=[(1, None, "file", header)]
    ).replacing(price_lines=lines)
    debug = getattr(
        getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$"
    )
    for df in (panel.clean_prices(), panel.monthly_prices()):
        stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        assert (
            0
            < max(
                stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
            )
            <= 8000
        )


def test_duplicate_header_days_do_not_grow_plan(spark):
    def clean_with_repeated_day(n_repeats: int) -> DataFrame:
        files = [
            (1, None, "plain", ["precio_20240101"]),
            (2, None, "odd", ["precio_20240101"] * n_repeats),
        ]
        cells = [str(100 + n) for n in range(n_repeats)]
        lines = [
            (-1, 2, "9", "1", "1", "2", [*cells[:-1], "1"]),
            (7, 2, "9", "1", "2", "2", cells),
        ]
        lines.append((8, 2, "9", "1", "2", "2", ["50"]))
        return make_small_panel(
            spark, price_files=files, price_lines=lines
        ).clean_prices()

    baseline_df = clean_with_repeated_day(1)
    repeated_df = clean_with_repeated_day(200)
    assert len(get_executed_plan(repeated_df).split()) == len(
        get_executed_plan(baseline_df).split()
    )
    assert_rows_equal(
        repeated_df.select("store_id", "price", "line_id"),
        [(1, 298.0, -1), (2, 50.0, 8)],
    )


def test_period_pushes_down_file_id_filter(spark, sample_dir):
    panel = Panel.open(spark, sample_dir)
    period = panel.of_files(
        panel.tables["price_files"].filter("archive_name = '2023A.zip'")
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(file_id", get_executed_plan(period.clean_prices())
    )


def test_period_with_thousands_of_files_pushes_down_file_id_filter(spark, sample_dir):
    files = make_dataframe(
        spark,
        "price_files",
        [(file_id, None, "file", ["precio_20240101"]) for file_id in range(2_000)],
    )
    period = Panel.open(spark, sample_dir).of_files(files)
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(file_id",
        get_executed_plan(period.tables["price_lines"]),
    )


def test_neighbourhood_lookup_avoids_joins_and_shuffles(spark, sample_dir):
    panel = Panel.open(spark, sample_dir)
    stores_df = stores.with_neighbourhood(
        materialize(panel.labelled_stores()), panel.tables["neighbourhood_boxes"]
    )
    assert not re.search("Join|Cartesian|Exchange", get_executed_plan(stores_df))


def test_latest_month_baskets_do_not_read_earlier_files(spark, warehouse):
    files = [(n, None, "file", [f"precio_2024{n:02}01"]) for n in (1, 2, 3)]
    codes_by_file = {1: "12", 2: "12", 3: "1"}
    lines = warehouse.table("lines", "file_id")
    rows = add_row_numbers(
        (n, "9", "1", "1", code, ["100"])
        for n, codes in codes_by_file.items()
        for code in codes
    )
    lines.overwrite(make_dataframe(spark, "price_lines", rows))
    for january_file in Path(lines.path, "file_id=1").glob("*.parquet"):
        january_file.write_bytes(b"made-up damage")
    panel = make_small_panel(spark, price_files=files).replacing(
        price_lines=lines.read()
    )
    assert_rows_equal(
        panel.month_baskets().select("month", "basket_total"), [("2024-02", 300.0)]
    )
    assert panel.month_baskets("2024-03").isEmpty()


def test_refit_without_broadcasts_shuffles_only_effects_and_salts_skewed_store(
    without_broadcasts,
):
    monthly_df = without_broadcasts.range(600).selectExpr(
        "9L AS merchant_id",
        "1L AS banner_id",
        "if(id < 200, 0, id % 7 + 1) AS store_id",
        "'2024-01' AS month",
        "string(id % 200) AS product_id",
        "double(id % 13 + 5) AS mean_price",
    )
    stores_side, products_side = price_levels.partition_prices(
        monthly_df, prices_per_slot=50
    )
    with cached(stores_side.prices) as partitioned_df:
        assert (
            partitioned_df.groupBy("store", "salt")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 100
        )
        plan = get_executed_plan(
            stores_side.refit(
                products_side, stores_side.members.withColumn("effect", lit(0.0))
            )
        )
    join_inputs_plan = plan[re.search("SortMergeJoin|ShuffledHashJoin", plan).end() :]
    assert (
        "Exchange"
        not in join_inputs_plan[: join_inputs_plan.index("InMemoryTableScan")]
    )


def test_coverage_prunes_price_and_description_columns(spark, sample_dir):
    assert "productos_" not in get_executed_plan(
        daily_feed.province_coverage(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        series.national_basket,
        prices.price_cleaning_audit,
        prices.cross_file_conflicts,
        daily_feed.enrich_daily_prices,
        daily_feed.chain_coverage,
        daily_feed.top_products,
        daily_feed.product_universe,
    ],
)
def test_results_match_sql_without_broadcasts(without_broadcasts, awkward_dir, query):
    result = query(without_broadcasts, awkward_dir)
    assert "Broadcast" not in get_executed_plan(result)
    assert_matches_sql(result, statement(query.__name__), awkward_dir)


def test_enrich_uses_skew_join_when_product_master_is_too_large_to_broadcast(
    without_broadcasts,
):
    """The input has no row ID to salt by, so adaptive query execution must handle the skew."""
    session = without_broadcasts
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    product_id_expr = "string(if(id % 3 = 0, 1, id)) AS product_id"
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "string(id) AS wording", product_id_expr
    )
    products = materialize(
        make_small_panel(session, product_master=[(1, "1", "salt")]).product_dimension()
    )
    enriched_df = feed.enrich(skewed_df, products, stores=None)
    assert "skew=true" in get_executed_plan(enriched_df)
    assert_rows_equal(
        enriched_df.agg(count("*"), count("description")), [(90_000, 30_001)]
    )


@pytest.mark.parametrize("n_keys", [0, 3, lookups.MAX_LITERAL_KEYS + 1])
def test_is_in_table_never_returns_null(spark, n_keys):
    in_lookup = lookups.is_in_table(
        "key", make_dataframe(spark, "key bigint", [*zip(range(n_keys)), (None,)])
    )
    df = make_dataframe(spark, "key bigint", [(1,), (-1,), (None,)])
    assert_rows_equal(df.filter(in_lookup), [(1,)] if n_keys else [])
    assert_rows_equal(
        df.filter(~in_lookup), [(-1,), (None,)] + ([] if n_keys else [(1,)])
    )


def test_large_lookup_is_materialized_to_storage_without_truncation(spark):
    n_rows = lookups.MAX_LOCAL_ROWS + 1
    lookup_df = lookups.materialize_lookup(spark.range(n_rows))
    assert lookup_df.count() == n_rows and lookup_df.inputFiles()
    assert lookups.collect_distinct_values(lookup_df, "id") == list(range(n_rows))
