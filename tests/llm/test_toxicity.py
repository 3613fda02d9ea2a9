from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, shiftleft, xxhash64

from shelfindex.llm import bitmaps, kneser_ney
from shelfindex.llm.corpus import read_table
from shelfindex.llm.kneser_ney import CLASSES, KneserNeyModels
from shelfindex.llm.queries import toxicity_scores
from shelfindex.llm.toxicity import ToxicityClassifier, labelled_examples
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, generate_text, table

# Synthetic toxic terms: two words, and a bigram whose words are non-toxic on their own.
TOXIC_TERMS = ["grobnik", "snarfle", "ka lo"]


def generate_example_text(seed: int, is_toxic: bool) -> str:
    rng, words = (
        random.Random(seed),
        generate_text(seed, 60, vocabulary=200)
        .replace(",", "")
        .replace(".", "")
        .split(),
    )
    words = [
        word
        for word, next_word in zip(words, [*words[1:], ""])
        if (word, next_word) != ("ka", "lo")
    ]
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), TOXIC_TERMS[seed % 3])
    return " ".join(words)


def make_examples_df(spark, rows):
    return table(spark, rows, "text string, is_toxic boolean")


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rows = [
        (generate_example_text(seed, seed % 5 == 0), seed % 5 == 0)
        for seed in range(900)
    ]
    return [
        *rows,
        *[(f"{generate_example_text(-1, False)} grobnik", True)] * 450,
        (None, True),
        ("", False),
        ("grobnik", None),
    ]


@pytest.fixture(scope="module")
def classifier(spark, training_rows) -> ToxicityClassifier:
    return ToxicityClassifier.fit(make_examples_df(spark, training_rows))


def test_classifies_unseen_texts_despite_duplicate_training_examples(spark, classifier):
    scores_df = classifier.score(
        documents(
            spark,
            [
                (seed, generate_example_text(seed, seed % 2 == 0))
                for seed in range(1000, 1300)
            ],
        )
    )
    assert (
        scores_df.filter((col("score") >= 0.5) != (col("doc_id") % 2 == 0)).count() <= 6
    )


def test_edge_case_rows_are_scored_and_filtered_by_text_only(spark, classifier):
    toxic_text = generate_example_text(3000, True)
    long_toxic_text = " ".join(
        generate_example_text(seed, seed > 4500) for seed in range(4000, 7000)
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_example_text(1, False)),
        (None, generate_example_text(2, False)),
    ]
    input_df = documents(
        spark,
        [
            *clean_rows,
            (4, toxic_text),
            (None, toxic_text),
            (5, toxic_text.upper()),
            (6, long_toxic_text),
            (6, long_toxic_text),
        ],
    )
    scores = classifier.score(input_df).collect()
    assert len(scores) == 10 and all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]

    filtered_df = classifier.drop_toxic(input_df)
    assert filtered_df.columns == input_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    assert classifier.score(documents(spark, [])).count() == 0


def test_probabilities_are_normalized_with_broadcast_or_joined_terms(spark):
    rng = random.Random(1)
    vocabulary = ["aa", "bb", "cc", "dd", "ee", "stemsa", "stemsb"]
    rows = [
        (" ".join(rng.choices(vocabulary[seed % 2 :], k=8)), seed % 2 == 0)
        for seed in range(60)
    ]
    models = KneserNeyModels.fit(
        make_examples_df(spark, [*rows, ("aa stemsc rare", True)])
    )
    # Cover every frequent word, the fallback bucket for the stem "stems", and the out-of-vocabulary bucket.
    next_words = [*vocabulary, "stemsx", "unknown"]
    texts_df = documents(
        spark,
        [(0, "bb"), (0, "bb"), (2, None), *((1, f"bb {word}") for word in next_words)],
    )
    broadcast_rows, joined_rows = (
        models.scorer(limit).log_likelihoods(texts_df, "doc_id").collect()
        for limit in (1000, 10)
    )
    assert_rows_equal(joined_rows, broadcast_rows)
    for class_name in CLASSES:
        context_log_prob = next(
            row[class_name] for row in broadcast_rows if row.doc_id == 0
        )
        # The sum is just under 1: two-letter stem buckets reserve probability mass that no word maps to.
        assert (
            0.97
            < sum(
                math.exp(row[class_name] - context_log_prob)
                for row in broadcast_rows
                if row.doc_id == 1
            )
            < 1
        )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    words_df = spark.range(3000).select(xxhash64("id").alias("key"))
    terms_df = words_df.union(words_df.select(shiftleft("key", 32)))
    bitmap = bitmaps.build_key_bitmap(terms_df, 6000)
    keys = terms_df.toArrow()["key"].to_numpy()
    random_keys = np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    assert bitmaps.might_contain(bitmap, keys).all()
    assert (
        bitmaps.might_contain(bitmap, np.append(random_keys, random_keys << 32)).mean()
        < 0.05
    )


@pytest.mark.parametrize("max_filter_bits", [64, 1 << 28])
def test_model_over_broadcast_limit_produces_same_scores(
    spark, classifier, training_rows, monkeypatch, max_filter_bits
):
    monkeypatch.setattr(bitmaps, "MAX_BITS", max_filter_bits)
    join_classifier = ToxicityClassifier.fit(
        make_examples_df(spark, training_rows), max_broadcast_terms=100
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "never seen"),
        *[(None, generate_example_text(2000, False))] * 2,
    ]
    input_df = documents(
        spark, [*clean_rows, *[(4, generate_example_text(3000, True))] * 3]
    )
    assert join_classifier.scorer.tail is not None and classifier.scorer.tail is None
    assert_rows_equal(
        join_classifier.score(input_df), classifier.score(input_df).collect()
    )
    assert_rows_equal(
        join_classifier.drop_toxic(input_df).select("doc_id", "text"), clean_rows
    )
    assert join_classifier.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [[], [("grobnik", True), ("", False)]])
def test_scores_zero_when_training_data_is_missing_a_class(spark, rows):
    scores_df = ToxicityClassifier.fit(make_examples_df(spark, rows)).score(
        documents(spark, [(1, "grobnik")])
    )
    assert_rows_equal(scores_df.select("doc_id", "score"), [(1, 0.0)])


def test_labelled_examples_handles_missing_and_duplicate_labels(spark):
    labels_df = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1), (9, 1)],
        "doc_id bigint, toxic int",
    )
    input_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert_rows_equal(
        labelled_examples(input_df, labels_df), [("a", True), ("b", False)]
    )


def test_held_out_precision_and_recall_on_larger_sample_corpus(spark, sample_dir):
    corpus_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scores = (
        toxicity_scores(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scores) == read_table(spark, corpus_dir, "documents").count()
    outcomes = [(row.toxic, row.predicted) for row in scores if row.held_out]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.95
    )


def reference_log_likelihoods(rows: list[tuple], texts: list[str]) -> list[list[float]]:
    """Compute each text's toxic and non-toxic log-likelihoods in pure Python.

    Uses a discount of 0.75 and treats counts below 3 as rare.
    """

    def iter_trigrams(text: str) -> zip:
        words = ["^", "^", *re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode().lower())]
        return zip(words, words[1:], words[2:])

    def smooth_toxic_rate(
        rates: list[float], parent_rate: float, penalty: float
    ) -> float:
        local_rate = 1e-4 + (1 - 2e-4) * (sum(rates) + parent_rate) / (len(rates) + 1)
        log_likelihood_ratio = sum(
            p * math.log(local_rate / parent_rate)
            + (1 - p) * math.log((1 - local_rate) / (1 - parent_rate))
            for p in rates
        )
        return parent_rate + (local_rate - parent_rate) / (
            1 + math.exp(math.log1p(len(rates)) / 2 + penalty - log_likelihood_ratio)
        )

    labels_by_trigram, rates_by_bigram, rates_by_word, rates_by_stem = (
        defaultdict(list) for _ in range(4)
    )
    for text, is_toxic in rows:
        for trigram in iter_trigrams(text):
            labels_by_trigram[trigram].append(is_toxic)
    bigram_counts = Counter(
        trigram[1:] for text, _ in rows for trigram in iter_trigrams(text)
    )
    stem_mass = Counter()
    for trigram, labels in labels_by_trigram.items():
        rates_by_bigram[trigram[1:]].append(fmean(labels))
    for (_, word), rates in rates_by_bigram.items():
        rates_by_word[word].append(fmean(rates))
        rates_by_stem[word[:5]].append(fmean(rates))
    for word, rates in rates_by_word.items():
        stem_mass[word[:5]] += 0.75 if len(rates) >= 3 else len(rates)
    prior = (sum(map(sum, rates_by_word.values())) + 1) / (len(rates_by_bigram) + 2)
    stem_stats = {
        stem: (stem_mass[stem], smooth_toxic_rate(rates, prior, 7))
        for stem, rates in rates_by_stem.items()
        if len(rates) >= 3
    }
    word_stats = {
        w: (len(rates) - 0.75, smooth_toxic_rate(rates, stem_stats[w[:5]][1], 7))
        for w, rates in rates_by_word.items()
        if len(rates) > 2
    }
    vocab_stats = [*word_stats.values(), *stem_stats.values()]
    oov_stats = (len(rates_by_bigram) + 1 - sum(mass for mass, _ in vocab_stats), prior)

    def compute_probability(previous_word: bytes, word: bytes, is_toxic: bool) -> float:
        def get_class_mass(mass: float, toxic_rate: float) -> float:
            return mass * (toxic_rate if is_toxic else 1 - toxic_rate)

        unigram_prob = get_class_mass(
            *word_stats.get(word, stem_stats.get(word[:5], oov_stats))
        ) / sum(get_class_mass(*stats) for stats in [*vocab_stats, oov_stats])
        next_word_counts = {
            w: count for (v, w), count in bigram_counts.items() if v == previous_word
        }
        discounted_counts = {
            w: count - 0.75
            for w, count in next_word_counts.items()
            if count >= 3 and w in word_stats
        }
        masses = {
            w: get_class_mass(
                mass,
                smooth_toxic_rate(
                    rates_by_bigram[previous_word, w], word_stats[w][1], 10
                ),
            )
            for w, mass in discounted_counts.items()
        }
        backoff = get_class_mass(
            sum(next_word_counts.values()) - sum(discounted_counts.values()), prior
        )
        return (
            (masses.get(word, 0) + backoff * unigram_prob)
            / (backoff + sum(masses.values()))
            if discounted_counts
            else unigram_prob
        )

    return [
        [
            sum(
                math.log(compute_probability(*trigram[1:], is_toxic))
                for trigram in iter_trigrams(text)
            )
            for is_toxic in (True, False)
        ]
        for text in texts
    ]


@pytest.mark.parametrize("hot_count", [2, 10**9])
def test_log_likelihoods_match_reference_with_thousands_of_contexts(
    spark, monkeypatch, hot_count
):
    monkeypatch.setattr(kneser_ney, "_SAMPLING_STEP", 2)
    monkeypatch.setattr(kneser_ney, "_HOT_SAMPLE_COUNT", hot_count)
    rows = [
        (generate_example_text(seed, seed % 4 == 0), seed % 4 == 0)
        for seed in range(200)
    ]
    rows += [(f"c{n} so ta", n % 10 > 0) for n in range(5000)]
    texts = [
        generate_example_text(900, True),
        generate_example_text(901, False),
        "so ta",
        "never seen grobniks",
        rows[0][0],
    ]
    scorer = KneserNeyModels.fit(make_examples_df(spark, rows)).scorer()
    actual = sorted(
        scorer.log_likelihoods(documents(spark, enumerate(texts)), "doc_id").collect()
    )
    # Terms are stored in single precision.
    np.testing.assert_allclose(
        [row[2:] for row in actual], reference_log_likelihoods(rows, texts), atol=1e-5
    )
    counts_df = kneser_ney._count(make_examples_df(spark, rows[200:]), 3)
    assert_rows_equal(
        counts_df.filter("previous IS NOT NULL").select("contexts", "toxic_contexts"),
        [(5000, 4500.0)],
    )


def test_held_out_labels_do_not_leak_and_null_id_is_not_held_out(spark, tmp_path):
    rows = [
        *((seed, generate_example_text(seed, seed % 3 == 0)) for seed in range(150)),
        (None, "no id"),
    ]
    held_out_ids = {
        seed for seed in range(150) if zlib.crc32(str(seed).encode()) % 5 == 0
    }

    def compute_scores(flipped_ids: set[int]) -> list:
        corpus_dir = tmp_path / str(len(flipped_ids))
        labels = [
            (seed, int((seed % 3 == 0) != (seed in flipped_ids))) for seed in range(150)
        ]
        documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
        table(spark, labels, "doc_id bigint, toxic int").write.parquet(
            f"{corpus_dir}/labels.parquet"
        )
        return toxicity_scores(spark, str(corpus_dir)).collect()

    baseline_scores = compute_scores(set())
    assert_rows_equal(compute_scores(held_out_ids), baseline_scores)
    assert_rows_equal(
        [row[:2] for row in baseline_scores],
        [(doc_id, doc_id in held_out_ids) for doc_id, _ in rows],
    )
