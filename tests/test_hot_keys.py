"""Check that a skew join distributes hot keys across partitions when it cannot broadcast, and matches a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from shelfindex.operators import feed, lookups
from shelfindex.operators.hot_keys import skew_join
from shelfindex.storage.scratch import materialize
from tests.building import make_dataframe, add_row_numbers, make_small_panel
from tests.comparing import assert_rows_equal, get_executed_plan

N_ROWS, N_PARTITIONS = 30_000, 16


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set(lookups.BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(N_PARTITIONS))
    return session


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_enrich_distributes_hot_and_null_keys_across_partitions(unaided):
    barcode_expr = (
        "CASE id % 3 WHEN 0 THEN '1' WHEN 1 THEN string(id) END AS product_id"
    )
    skewed_df = unaided.range(N_ROWS, numPartitions=2).selectExpr("id", barcode_expr)
    products_df = materialize(
        make_small_panel(unaided, product_master=[(1, "1", "salt")]).product_dimension()
    )
    enriched_df = feed.enrich(skewed_df, products_df, stores=None)
    assert (
        max_partition_size(skewed_df.join(products_df, "product_id", "left"))
        > N_ROWS / 3
    )
    assert max_partition_size(enriched_df) < 2 * N_ROWS / N_PARTITIONS
    assert_rows_equal(
        enriched_df.agg(count("*"), count("description")), [(N_ROWS, N_ROWS // 3 + 1)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_plain_join(unaided, how):
    keys = (
        [(7, "a")] * 90
        + [(7, None)] * 40
        + [(8, "absent")] * 30
        + [(n, "b") for n in range(40)]
    )
    skewed_df = make_dataframe(
        unaided, "id bigint, store int, code string", add_row_numbers(keys)
    )
    lookup_rows = [
        (7, "a", "first"),
        (7, "a", "second"),
        (7, None, "no code"),
        (3, "b", "cold"),
        (1 << 40, "b", "wide"),
    ]
    lookup_df = make_dataframe(
        unaided, "store bigint, code string, label string", lookup_rows
    )
    assert_rows_equal(
        skew_join(skewed_df, lookup_df, ["store", "code"], ["id"], how),
        skewed_df.join(lookup_df, ["store", "code"], how),
    )


def test_skew_join_handles_empty_input(unaided):
    assert skew_join(
        unaided.range(0), unaided.range(5), ["id"], ["id"], "left"
    ).isEmpty()


def test_skew_join_broadcasts_small_table_without_counting_left_side(spark):
    unreadable_df = spark.range(5).selectExpr("bigint(raise_error('read')) AS id")
    skew_join(unreadable_df, spark.range(3), ["id"], ["id"], "left")
    assert "hashpartitioning" not in get_executed_plan(
        skew_join(spark.range(5), spark.range(3), ["id"], ["id"], "left")
    )
