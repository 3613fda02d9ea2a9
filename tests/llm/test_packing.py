from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfindex.llm.packing import (
    _pack_partition,
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack,
)
from shelfindex.llm.queries import packed_pieces
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
    read_stored_rows,
    table,
)


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer, chunks = load_reference_tokenizer(), []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def count_valid_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20)))
@settings(deadline=None)
def test_best_fit_assigns_each_item_to_fullest_bin_with_room(lengths):
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(
                (load for load in bin_loads.values() if load + length <= 20), default=0
            )
        )
        bin_loads[bin_id] += length


def test_packing_preserves_all_tokens(spark):
    boundary_texts = ["a" + " a" * (n_tokens - 2) for n_tokens in (63, 64, 65, 128)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_text(1, 20_000)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    packed_df = pack(
        tokenize_and_chunk(documents(spark, rows), capacity=64),
        capacity=64,
        items_per_partition=400,
    )
    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()
    assert_rows_equal([row[:5] for row in packed_rows], reference_pieces(rows, 64))
    count_valid_sequences(packed_rows, 64)

    sequences = groupby(packed_rows, lambda row: row.sequence_id)
    expected = [
        (sequence_id, b"".join(row.ids for row in chunks))
        for sequence_id, chunks in sequences
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected
    )


def test_multilevel_merge_yields_near_optimal_sequence_count(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 12) for _ in range(600)]
    packed_rows = pack(
        table(spark, zip(lengths), "length int"), capacity=400, items_per_partition=20
    ).collect()
    assert count_valid_sequences(packed_rows, 400) <= math.ceil(sum(lengths) / 400) + 1


def test_packing_terminates_on_unmergeable_bins_and_leaves_invalid_lengths_unassigned(
    spark,
):
    input_df = table(spark, zip([6] * 60 + [None, 0, 11]), "length int")
    rows = pack(input_df, capacity=10, items_per_partition=16).collect()
    assert count_valid_sequences([row for row in rows if row.length == 6], 10) == 60
    assert [
        (row.sequence_id, row.offset, row.item) for row in rows if row.length != 6
    ] == [(None, None, "extra")] * 3


def test_empty_corpus_has_no_sequences(spark):
    assert (
        assemble_sequences(pack(tokenize_and_chunk(documents(spark, [])))).count() == 0
    )


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    chunks = reference_pieces(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        count_valid_sequences(packed_rows, 1024)
        <= 1.01 * sum(chunk[3] for chunk in chunks) / 1024
    )


def test_no_mergeable_sequences_remain_with_many_underfull_bins(spark):
    rng = random.Random(2)
    lengths = [rng.choice([55, 55, 55, 60, 47]) for _ in range(160)]
    packed_rows = pack(
        table(spark, zip(lengths), "length int"),
        capacity=100,
        items_per_partition=20,
        fan_in=2,
    ).collect()
    assert (
        count_valid_sequences(packed_rows, 100) == len(lengths) - lengths.count(47) // 2
    )

    large_partition = pa.table(
        {"bucket": [0] * 60_000, "item": np.arange(60_000), "length": [6] * 60_000}
    )
    assert (
        _pack_partition(large_partition, capacity=10, full_enough=10)[
            "residual_fill"
        ].null_count
        == 0
    )
