from __future__ import annotations

import hashlib
import re
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest

from shelfindex.llm import decontamination, words
from shelfindex.llm.arrays import TextBuffer
from shelfindex.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from shelfindex.llm.queries import benchmark_contamination
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_query_matches_sql,
    documents,
    generate_text,
    read_stored_rows,
    table,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (9, TWELVE_WORDS),
    (10, TWELVE_WORDS[4:]),
    (3, "Café Olé"),
    (3, "café olé"),
    (4, None),
    (5, "?!"),
    (None, "no id here"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("options", [{}, {"part_bytes": 40}])
def test_find_contamination_returns_expected_hits(spark, options):
    cases = [
        (
            (1, f"Zero: {TWELVE_WORDS.upper().replace(' ', ', ')}!"),
            (13, 12, ["10", "9"]),
        ),
        ((2, "one two three four five six seven eight nine ten"), (10, 10, ["9"])),
        ((3, "one two three four five six seven eight nine"), (9, 0, [])),
        ((4, "ten. CAFé-olé, but not CAFÉ OLÉ; café olé"), (9, 4, ["3"])),
        ((5, f"{generate_text(1, 200_000)} café olé"), (200_002, 2, ["3"])),
        ((6, None), (0, 0, [])),
        ((7, ""), (0, 0, [])),
        ((8, "café"), (1, 0, [])),
        ((8, "olé"), (1, 0, [])),
        ((None, "no id here"), (3, 3, [])),
        ((None, "no id here"), (3, 3, [])),
    ]
    input_df = (
        documents(spark, [row for row, _ in cases])
        .coalesce(1)
        .sortWithinPartitions("doc_id", "text")
    )
    result_df = find_contamination(input_df, benchmark(spark), **options)
    assert_rows_equal(
        result_df.drop("spans"), [(row[0], *expected) for row, expected in cases]
    )


def test_removing_contaminated_spans_or_documents_preserves_other_columns(spark):
    input_df = documents(spark, [(1, "¡Sí! Café, olé. Fin"), (2, "clean"), (3, None)])
    cleaned_df = remove_contaminated_spans(input_df, benchmark(spark))
    filtered_df = drop_contaminated(input_df, benchmark(spark))
    assert cleaned_df.columns == filtered_df.columns == input_df.columns
    assert_rows_equal(
        cleaned_df.select("text", "hits"),
        [("¡Sí! . Fin", "extra"), ("clean", "extra"), (None, "extra")],
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(2,), (3,)])


def test_empty_tables(spark):
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], [])],
    )
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(
        words,
        "hash_spans",
        lambda data, starts, lengths: np.zeros(len(starts), np.uint64),
    )
    index = decontamination._WindowIndex.of(
        [("a", b"red fox"), ("b", b"grey owl"), ("c", b"red fox")], 2
    )
    hits = index.hits(
        TextBuffer.of(pa.array(["grey fox", "a grey owl", "red fox"]))
    ).to_pylist()
    assert [hit["item_ids"] for hit in hits] == [[], ["b"], ["a", "c"]]


def test_query_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, "benchmark_contamination", sample_dir)


def test_query_matches_reference_ngram_search(spark, sample_dir):
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram, expected = {}, []
    for item_id, text in read_stored_rows(sample_dir, "benchmark", "item_id", "text"):
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 9, bool(item_tokens))):
            item_ids_by_ngram.setdefault(item_tokens[start : start + 10], set()).add(
                str(item_id)
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        doc_tokens = tokenize(text)
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(doc_tokens) - n + 1)
            if doc_tokens[i : i + n] in item_ids_by_ngram
        ]
        n_hit = len({position for span in spans for position in range(*span)})
        matched_ids = sorted(
            {
                matched_id
                for start, end in spans
                for matched_id in item_ids_by_ngram[doc_tokens[start:end]]
            }
        )
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append(
            (doc_id, len(doc_tokens), n_hit, len(matched_ids), digest, n_hit > 0)
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, sample_dir), expected)


def test_multipart_benchmark_materializes_hits_without_text(spark):
    items = [(seed, generate_text(seed, 12)) for seed in range(5)]
    rows = [
        (
            seed,
            f"{generate_text(100 + seed, 20_000)} {generate_text(seed, 12)} {generate_text(0, 12)}",
        )
        for seed in range(8)
    ]
    result_df = find_contamination(
        documents(spark, rows * 2), benchmark(spark, items), part_bytes=1
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_hit"),
        [(seed, 12 if seed > 4 else 24) for seed in range(8)] * 2,
    )
    assert (
        0
        < sum(
            Path(urlsplit(file).path).stat().st_size for file in result_df.inputFiles()
        )
        < 20_000
    )
