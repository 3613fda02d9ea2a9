from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfindex.llm.queries import repeated_passages
from shelfindex.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from shelfindex.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    read_stored_rows,
)

repetitive_bytes_strategy = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 20, b"\0" * 70]), min_size=1
).map(b"".join)


def reference_repeated_spans(
    rows: list[tuple], window_size: int = 50
) -> list[list[tuple[int, int]]]:
    """Return each row's repeated spans by mapping every byte window in the corpus to its lowest document id."""
    texts = [(text or "").encode() * (doc_id is not None) for doc_id, text in rows]
    min_id_by_window = {}
    spans = []
    for (doc_id, _), text in zip(rows, texts):
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


@given(repetitive_bytes_strategy | st.binary(min_size=1), st.integers(1, 60))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data)
    suffixes = [text[start:] for start in suffix_offsets]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)[:limit])
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data, suffix_offsets, limit).tolist() == expected_lcp


@given(
    st.lists(
        st.lists(
            st.sets(st.tuples(*[st.sampled_from([0, 32, 200])] * 2), min_size=1),
            min_size=1,
        ),
        min_size=1,
    )
)
@settings(deadline=None)
def test_merge_runs_finds_duplicate_strings_within_each_group(groups):
    runs = [
        (group_id, sorted(run))
        for group_id, group_runs in enumerate(groups)
        for run in group_runs
    ]
    rows = [
        (string, run_id, group_id)
        for run_id, (group_id, run) in enumerate(runs)
        for string in run
    ]
    strings, run_ids, group_ids = map(np.array, zip(*rows))
    representatives = merge_runs(strings.astype(np.uint8), run_ids, group_ids)
    assert all(
        rows[representative][::2] == row[::2]
        for row, representative in zip(rows, representatives)
    )
    assert len(set(representatives)) == len({row[::2] for row in rows})


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return duplicates, a passage shared by a third of the texts, in-document repeats, periodic and long texts, and edge-case ids."""
    shared_passage = generate_text(1, 14)
    repeated_phrase = generate_text(2, 12)
    rng = random.Random(3)
    texts = [
        make_near_duplicate(generate_text(seed % 5, 120), seed, seed % 3)
        for seed in range(40)
    ]
    texts += [
        f"{generate_text(100 + seed, seed % 4, 3)} {shared_passage} {generate_text(200 + seed, 20, 3)}"
        for seed in range(40)
    ]
    texts += [
        f"{repeated_phrase} {generate_text(300 + seed, 30)} {repeated_phrase}"
        for seed in range(6)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 3000,
        "ab" * 400,
        "é" * 25,
        "é" * 40,
        "\0" * 80,
        "\0" * 60,
    ]
    texts += EDGE_CASE_TEXTS
    texts += [
        generate_text(400, 4000) + shared_passage + generate_text(400, 300),
        make_near_duplicate(generate_text(400, 4000), 1, 30),
        generate_text(401, 30) * 5,
    ]
    base_rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    duplicate_id_rows = [
        (-99, generate_text(402, 40)),
        (-99, generate_text(402, 50)),
        (600, generate_text(402, 45)),
    ]
    return [*base_rows, *base_rows[:3], (None, shared_passage), *duplicate_id_rows]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 1500, "shards_per_salt": 3},
        {"min_bytes": 9, "shard_bytes": 20_000},
    ],
)
def test_repeated_spans_match_reference(spark, rows, options):
    expected = reference_repeated_spans(rows, options.get("min_bytes", 50))
    result_rows = find_repeated_spans(documents(spark, rows), **options).collect()
    assert_rows_equal(
        [
            (row.doc_id, row.text, [tuple(span) for span in row.spans])
            for row in result_rows
        ],
        [(*row, spans) for row, spans in zip(rows, expected)],
    )


def test_matches_do_not_cross_documents_and_output_is_valid_utf8(spark):
    left = "L" * 30
    right = "R" * 30
    shared = "0123456789" * 5
    rows = [
        (1, left + shared[::-1] + left),
        (2, right + shared + "é"),
        (3, left + right),
        (4, f"<{shared}è>"),
    ]
    input_df = documents(spark, [*rows, (5, shared), (6, None), (7, "")]).coalesce(1)
    deduplicated_df = remove_repeated_spans(input_df, drop_emptied=True)
    assert deduplicated_df.columns == input_df.columns
    expected = [*rows[:3], (4, "<>"), (6, None), (7, "")]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "spans"),
        [(*row, "extra") for row in expected],
    )


def test_empty_corpus_has_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(rows, reference_repeated_spans(rows)):
        remaining_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
