from __future__ import annotations

import math
import random
from operator import mul

import pytest
from pyspark.sql.functions import col

from shelfindex.llm.queries import nearest_vectors
from shelfindex.llm.top_k import quantize, top_k
from tests.comparing import assert_rows_equal
from tests.llm.corpora import assert_query_matches_sql, read_stored_rows, table


def make_vectors_df(spark, rows, element_type="bigint"):
    return table(spark, rows, f"vec_id bigint, vector array<{element_type}>")


def reference_top_k(queries: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize(
    "options", [{}, {"block_values": 130, "tile_rows": 4, "fan_in": 3}]
)
def test_handles_ties_and_variable_length_vectors(spark, options):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 4, 4, 4]))])
        for vec_id in range(200)
    ]
    rows += [(vec_id, [2, 2, 2, 2]) for vec_id in range(200, 300)]
    result_df = top_k(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), 5, **options
    )
    assert_rows_equal(result_df, reference_top_k(rows[::7], rows, 5))


def test_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [-(2**62), 0])]
    query_df = make_vectors_df(spark, rows[:1])
    corpus_df = make_vectors_df(spark, rows)
    assert_rows_equal(
        top_k(query_df, corpus_df, 2), [(1, 1, 3, 2**60 + 3), (1, 2, 2, 2**60 + 2)]
    )
    with pytest.raises(Exception, match="does not fit a bigint"):
        top_k(query_df, corpus_df, 3).collect()


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (1, [0.5, -0.25]),
        (1, [0.5, -0.25]),
        (2, [2.0, 0.0]),
        (2, [3.0, 0.0]),
        (None, [9.0, 9.0]),
        (3, None),
    ]
    input_df = make_vectors_df(
        spark,
        [*rows, (4, [1.0, None]), (5, [math.nan, 0.0]), (6, [-math.inf, 0.0])],
        "double",
    )
    expected = [(1, 1, 2, 1.0), (1, 2, 1, 0.3125), (2, 1, 2, 4.0), (2, 2, 1, 1.0)]
    assert_rows_equal(top_k(input_df, input_df, 3, skip_own_id=False), expected)
    quantized_df = (
        input_df.filter("vec_id != 2").select(quantize(col("vector"), 3)).distinct()
    )
    assert_rows_equal(quantized_df, [([1, -1],), (None,)])


def test_empty_input_or_single_vector_returns_no_hits(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1])])
    assert [
        top_k(*inputs, 5).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_nearest_vectors_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, "nearest_vectors", sample_dir)


def test_nearest_vectors_matches_brute_force_search(spark, sample_dir):
    embeddings = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    assert_rows_equal(
        nearest_vectors(spark, sample_dir),
        reference_top_k([row for row in rows if row[0] % 50 == 0], rows, 5),
    )
