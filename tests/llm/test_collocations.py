from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfindex.llm.collocations import mine_collocations, score_phrases
from shelfindex.llm.phrase_counts import PhraseCounts
from shelfindex.llm.quotient_filter import CountingFilter, KeyLayout
from shelfindex.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    generate_text,
    table,
)

SCHEMA = "lang string, text string"


def reference_collocations(
    rows: list[tuple], min_count: int, top: int, cover_percent: int = 100
) -> list[tuple]:
    counts_by_lang = {}
    for lang, text in rows:
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            counts.update(
                tuple(words[i : i + n])
                for n in range(1, 6)
                for i in range(len(words) - n + 1)
            )
    result = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = [
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        ]
        subphrase_pairs = (
            (words, words[i : i + k])
            for words in candidates
            for k in range(2, len(words))
            for i in range(4)
        )
        subsumed = {
            subphrase
            for words, subphrase in subphrase_pairs
            if 100 * counts[words] >= cover_percent * counts[subphrase]
        }
        scored = []
        for words in set(candidates) - subsumed:
            splits = (
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            )
            score, _, *split_counts = min(
                (1000 * counts[words] * n_words // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((-score, -counts[words], b" ".join(words), split_counts))
        for rank, (score, count, phrase, split_counts) in enumerate(
            sorted(scored)[:top], 1
        ):
            result.append(
                (lang, phrase.decode(), -count, *split_counts, n_words, -score, rank)
            )
    return result


@given(st.integers(1, 6), st.integers(1, 40), st.integers(0, 3), st.data())
@settings(deadline=None)
def test_filter_split_serialize_and_merge_preserves_counts(
    width, id_bits, prefix_bits, data
):
    layout = KeyLayout(width, id_bits)
    ngram_strategy = st.tuples(*[st.integers(0, 2**id_bits - 1)] * width)
    shards = data.draw(
        st.lists(
            st.dictionaries(ngram_strategy, st.integers(1, 2**50), max_size=30),
            min_size=1,
            max_size=3,
        )
    )
    prefix_bits = min(prefix_bits, layout.limb_bits[0])
    filters_by_prefix = {}
    merged_counts = Counter()
    for shard in shards:
        keys = layout.keys(np.array(list(shard), np.uint64).reshape(-1, width))
        for prefix, partition in CountingFilter.of(
            keys, layout.limb_bits, np.array([*shard.values()], int)
        ).split(prefix_bits):
            filters_by_prefix.setdefault(prefix, []).append(
                CountingFilter.from_bytes(partition.to_bytes(), partition.limb_bits)
            )
    for prefix, filters in filters_by_prefix.items():
        keys, counts = CountingFilter.merged(filters).entries()
        keys[:, 0] |= prefix << filters[0].limb_bits[0]
        merged_counts.update(
            dict(zip(map(tuple, layout.ngrams(keys).tolist()), counts.tolist()))
        )
    assert merged_counts == sum(map(Counter, shards), Counter())


def test_serialized_filter_is_smaller_than_raw_keys():
    layout = KeyLayout(2, 16)
    keys = layout.keys(
        np.random.default_rng(0).integers(0, 2000, (100_000, 2)).astype(np.uint64)
    )
    counting_filter = CountingFilter.of(keys, layout.limb_bits)
    assert (
        counting_filter.entries()[1].sum() == 100_000
        and len(counting_filter.to_bytes()) < 2.5 * counting_filter.n_entries
    )
    assert (
        max(partition.n_entries for _, partition in counting_filter.split(4))
        < 1.1 * counting_filter.n_entries / 16
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build multilingual rows with a long segment, overlapping n-grams and edge cases.

    One duplicated text accounts for about a third of the rows.
    """
    rows = [
        (
            ["en", "de", None, "und", "", "a b\n"][seed % 6],
            generate_text(seed, 150, 9 + seed % 40),
        )
        for seed in range(120)
    ]
    rows += [
        (
            "en",
            "Alpha beta\tgamma  delta epsilon zeta eta; ÉCOLE école 😀 \uffff\x0bom om om om\xa0om",
        )
    ] * 70
    rows += [
        ("de", re.sub("[.,\n]", " ", generate_text(1, 8000, 5))),
        ("fr", "rare words only"),
    ]
    return rows + [("odd", text) for text in EDGE_CASE_TEXTS] * 4


@pytest.mark.parametrize(
    "options, sizes",
    [
        ({"top": 5000}, {}),
        (
            {"top": 40, "cover_percent": 60},
            {"shard_bytes": 2000, "bucket_entries": 1500},
        ),
    ],
)
def test_collocations_match_reference_implementation(spark, rows, options, sizes):
    session = spark.newSession()
    if sizes:
        session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    actual_df = mine_collocations(
        table(session, rows, SCHEMA), min_count=4, **options, **sizes
    )
    assert_rows_equal(actual_df, reference_collocations(rows, 4, **options))


def test_chunked_long_text_counts_each_occurrence_once(spark):
    counts = PhraseCounts.of(
        table(spark, [("en", "ab " * 3000 + "c. " * 900)], SCHEMA),
        1,
        5,
        shard_bytes=500,
    )
    repeated_ngrams = [("en", ["ab"] * n, 3001 - n) for n in range(1, 6)]
    trailing_ngrams = [("en", [*["ab"] * n, "c"], 1 if n else 900) for n in range(5)]
    assert_rows_equal(counts.phrases, repeated_ngrams + trailing_ngrams)
    assert_rows_equal(counts.languages, [("en", 3900)])


def test_scores_are_exact_beyond_64_bits(spark):
    n_words = 10**17 + 3
    phrase_count = 3 * 10**15 + 1
    left_count = 7 * 10**15 + 9
    right_count = 10**16 + 7
    phrases = [
        ("en", ["a", "b"], phrase_count),
        ("en", ["a"], left_count),
        ("en", ["b"], right_count),
    ]
    counts = PhraseCounts(
        make_dataframe(
            spark, "lang string, words array<string>, count bigint", phrases
        ),
        make_dataframe(spark, "lang string, n_words bigint", [("en", n_words)]),
    )
    assert_rows_equal(
        score_phrases(counts),
        [
            (
                "en",
                "a b",
                phrase_count,
                left_count,
                right_count,
                n_words,
                1000 * phrase_count * n_words // (left_count * right_count),
            )
        ],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "too rare")]])
def test_returns_no_collocations_without_frequent_words(spark, rows):
    assert mine_collocations(table(spark, rows, SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, "phrase_collocations", sample_dir)
