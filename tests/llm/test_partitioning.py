"""Test skew handling: a hot key with a third of all rows must be spread across partitions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from shelfindex.llm import kneser_ney, substring_dedup
from shelfindex.llm.arrays import decompress_values, from_binary_array
from shelfindex.llm.partitioning import join_lookup_table, with_group_min_max
from shelfindex.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text

N_ROWS, N_TASKS = 9000, 32


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    return session.range(N_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def assert_balanced_partitions(result_df: DataFrame, expected: list[tuple]) -> None:
    rows_with_partition_id = result_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert_rows_equal([row[:-1] for row in rows_with_partition_id], expected)
    assert (
        max(Counter(row.task for row in rows_with_partition_id).values()) < N_ROWS / 10
    )


def test_group_min_max_handles_skew(rows):
    expected = [(n, n, n, n) if n % 3 else (0, n, 0, N_ROWS - 3) for n in range(N_ROWS)]
    assert_balanced_partitions(
        with_group_min_max(rows, "key", col("id"), salt_by="id"), expected
    )


def test_lookup_join_handles_skew_without_broadcast(rows):
    lookup_df = rows.sparkSession.range(2).selectExpr("id AS key", "string(id) AS name")
    expected = [
        (n, n, "1" if n == 1 else None) if n % 3 else (0, n, "0") for n in range(N_ROWS)
    ]
    assert_balanced_partitions(
        join_lookup_table(rows, lookup_df, "key", salt_by="id", how="left"), expected
    )


def test_hot_word_bigrams_are_distributed_across_all_buckets():
    texts = [generate_text(seed, 200).replace(" ", " the the ") for seed in range(50)]
    [(_, _, previous_word, word)] = kneser_ney._iter_trigrams(pa.array(["the the"]))
    hot_keys = kneser_ney._bigram_keys(previous_word, word)[1:]
    batch = pa.record_batch({"text": texts, "is_toxic": [False] * 50})
    for pass_index in range(kneser_ney._COUNTING_PASSES):
        [bucketed_batch] = kneser_ney._occurrences(
            N_TASKS, hot_keys, pass_index, [batch]
        )
        bucket_sizes = np.diff(from_binary_array(bucketed_batch["word"], np.uint64)[1])
        assert len(bucket_sizes) == N_TASKS and bucket_sizes.max() < 4 * np.median(
            bucket_sizes
        )


def test_hot_anchor_windows_are_distributed_across_all_buckets():
    texts = [f"{'=' * 49}{generate_text(seed, 2)}" for seed in range(2000)]
    zeros = [0] * len(texts)
    shard = pa.record_batch(
        {
            "doc_id": list(range(len(texts))),
            "text_hash": zeros,
            "offset": zeros,
            "text": texts,
        }
    )
    anchors, _ = substring_dedup._count_anchors(50, shard)
    hot_anchor_counts = np.full(len(anchors), 10**6, np.uint32)
    messages = substring_dedup._scan_shard(
        50, N_TASKS, substring_dedup.SHARDS_PER_SALT, 0, shard, hot_anchor_counts
    )
    bucket_sizes = np.diff(
        from_binary_array(decompress_values(messages["offsets"].drop_null()), np.uint8)[
            1
        ]
    )
    assert len(bucket_sizes) == N_TASKS and bucket_sizes.max() < 2 * np.median(
        bucket_sizes
    )
