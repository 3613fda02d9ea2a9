from __future__ import annotations

import numpy as np

from shelfindex.llm.queries import token_length_histogram
from shelfindex.llm.token_counts import LengthHistogram
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
    read_stored_rows,
)


def reference_token_counts(texts) -> np.ndarray:
    tokenizer = load_reference_tokenizer()
    return np.array(
        [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts]
    )


def reference_histogram(lengths: np.ndarray) -> list[tuple]:
    def build_histogram_row(limit: int) -> tuple:
        lengths_over_limit = lengths[lengths > limit]
        counts = [
            limit,
            (lengths == limit).sum(),
            len(lengths_over_limit),
            lengths_over_limit.sum(),
            len(lengths),
            lengths.sum(),
        ]
        return (
            *map(int, counts),
            float((lengths <= limit).mean()),
            int(np.minimum(lengths, limit).sum()),
        )

    return [build_histogram_row(limit) for limit in set(lengths)]


def test_histogram_statistics_match_per_document_token_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, seed % 9 * 10) for seed in range(40)],
        *["same text"] * 20,
        generate_text(1, 30_000),
    ]
    lengths = reference_token_counts(texts)
    histogram = LengthHistogram.of(documents(spark, [(None, text) for text in texts]))
    assert lengths.max() > 1 << 16
    assert_rows_equal(histogram.table, reference_histogram(lengths))
    assert_rows_equal(histogram.totals(), [(len(texts), int(lengths.sum()))])

    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, 2, 77, 70_000, 10**9]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_rows_equal(histogram.quantiles(probabilities), zip(probabilities, quantiles))
    truncated_totals = [
        (limit, int((lengths > limit).sum()), int(np.minimum(lengths, limit).sum()))
        for limit in limits
    ]
    assert_rows_equal(histogram.truncated_totals(limits), truncated_totals)

    merged_histogram = LengthHistogram.from_counts(
        histogram.table.union(histogram.table)
    )
    assert_rows_equal(merged_histogram.table, reference_histogram(np.tile(lengths, 2)))


def test_empty_corpus_has_zero_totals_and_empty_histogram(spark):
    histogram = LengthHistogram.of(documents(spark, []))
    assert_rows_equal(histogram.totals(), [(0, 0)])
    assert (
        histogram.table.count()
        == histogram.quantiles([0.5]).count()
        == histogram.truncated_totals([8]).count()
        == 0
    )


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    lengths = reference_token_counts(
        text for (text,) in read_stored_rows(sample_dir, "documents", "text")
    )
    assert_rows_equal(
        token_length_histogram(spark, sample_dir), reference_histogram(lengths)
    )
