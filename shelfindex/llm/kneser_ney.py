"""Interpolated Kneser-Ney bigram models of toxic and ordinary text, with shared backoff counts.

For class c, previous word v and word w, with pooled count n and discount D::

    P(w | v) = ((n(v, w) - D) * share(v, w) + backoff(v) * prior * P(w)) / normaliser(v)

``backoff(v)`` is the mass from discounts and rare bigrams, pooled over both classes. ``P(w)`` is estimated the
same way from continuation counts (the number of distinct words preceding w). Rare words are pooled by stem,
and rare stems go into a single pool. Each class receives a ``share`` of an n-gram's count, which is shrunk
toward the share of its backoff term unless the n-gram's distinct contexts give strong evidence for a
different one. As a result, rare n-grams favour neither class, and a heavily duplicated document counts once.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each word is keyed by
a 64-bit hash, 32 bits of which identify its stem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from shelfindex.llm.arrays import (
    TextBuffer,
    sizes_to_bounds,
    hash_to_bucket,
    from_binary_array,
    mix,
    segment_indices,
    run_bounds,
    split_batches_by_text_size,
    to_binary_array,
)
from shelfindex.llm.bitmaps import build_key_bitmap, might_contain
from shelfindex.llm.partitioning import (
    bucket_count,
    join_lookup_table,
    apply_per_bucket,
)
from shelfindex.llm.words import (
    LETTERS_AND_DIGITS,
    extend,
    hash_spans,
    iter_word_chunks,
)
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import materialize, releasing_shuffles, scratch_scope
from shelfindex.storage.scratch import share as broadcast

CLASSES = ("toxic", "ordinary")
DISCOUNT = 0.75
MIN_COUNT = 3
MAX_BROADCAST_TERMS = 4_000_000

_STEM_BYTES = 5
# The upper 32 bits of a word key hold the stem hash, so masking yields the stem key.
_STEM_MASK = -1 << 32
_START_OF_TEXT = np.uint64(1)
# Prior log-odds against an n-gram having its own class share: few words are discriminative, and even fewer bigrams.
_WORD_SHRINKAGE = 7.0
_BIGRAM_SHRINKAGE = 10.0
_MIN_SHARE = 1e-4
_TEXT_BYTES_PER_BUCKET = 2 << 20
_COUNTING_SLICE_BYTES = 2 << 20
_SCORING_SLICE_BYTES = 256 << 10
# Each pass over the examples counts a disjoint subset of the bigrams, which reduces peak shuffle size.
_COUNTING_PASSES = 2
# A bigram is hot if it reaches this count in a 1-in-N sample of texts, about a fifth of a bucket in the full data.
_SAMPLING_STEP = 64
_HOT_SAMPLE_COUNT = 1000
_MAX_HOT_BIGRAMS = 1 << 20

_OCCURRENCE_SCHEMA = "bucket int, previous binary, word binary, context binary, count binary, is_toxic binary"
_COUNT_SCHEMA = "key bigint, previous bigint, word bigint, count bigint, contexts bigint, toxic_contexts double, is_partial boolean"
_SUM_SCHEMA = "n_words bigint, toxic double, ordinary double, rare array<bigint>"


@dataclass(frozen=True)
class KneserNeyModels:
    """Both class models in backoff form, where a text's log-likelihood is a sum over its terms.

    ``terms`` has a ``key`` for each stem, word, context and bigram, with its ``support`` and its contributions
    to the ``toxic`` and ``ordinary`` log-likelihoods. ``unknown`` is the per-class baseline added for every word.
    """

    terms: DataFrame
    unknown: tuple[float, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, discount: float = DISCOUNT, min_count: int = MIN_COUNT
    ) -> KneserNeyModels:
        """Fit on each full ``text`` and its boolean ``is_toxic`` label. Counts below ``min_count`` are rare."""
        if not 0 < discount < 1:
            raise ValueError("discount must lie between 0 and 1")
        with releasing_shuffles(examples.sparkSession), scratch_scope(
            examples.sparkSession
        ) as retain:
            counts = _count(examples, min_count)
            word_counts = materialize(
                counts.filter("previous IS NULL")
                .groupBy("word")
                .agg(*_count_aggregations())
            )
            unigrams = _UnigramModel.estimate(word_counts, discount, min_count)
            bigrams = counts.filter("previous IS NOT NULL")
            terms = unigrams.terms().unionByName(
                _build_bigram_terms(bigrams, word_counts, unigrams, discount)
            )
            return cls(retain(terms), unigrams.unknown())

    def scorer(self, max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> Scorer:
        """Broadcast the highest-support terms up to the limit (about 20 bytes each) and a key filter for the rest."""
        tier = floor(log2("support"))
        tiers = (
            self.terms.groupBy(tier.alias("tier"))
            .count()
            .orderBy(desc("tier"))
            .collect()
        )
        n_head_tiers = int(
            np.searchsorted(
                np.cumsum([row["count"] for row in tiers]), max_broadcast_terms, "right"
            )
        )
        is_tail = tier.isin([row["tier"] for row in tiers[n_head_tiers:]])
        head = _TermTable.of(
            self.terms.filter(~is_tail).select("key", *CLASSES).toArrow()
        )
        spark = self.terms.sparkSession
        n_tail_terms = sum(row["count"] for row in tiers[n_head_tiers:])
        tail = (
            self.terms.filter(is_tail).select("key", *CLASSES) if n_tail_terms else None
        )
        tail_filter = (
            broadcast(spark, build_key_bitmap(tail, n_tail_terms))
            if n_tail_terms
            else None
        )
        return Scorer(broadcast(spark, tuple(head)), tail, tail_filter, self.unknown)


@dataclass(frozen=True)
class Scorer:
    """Scores texts using a broadcast lookup for frequent terms and a join for any remaining rare terms.

    Most keys that miss the broadcast table are not in the model at all. A bitmap filter of at most 32 MiB
    drops them before the shuffle, with no false negatives. If a rare term is a hot key in the scored texts,
    adaptive query execution handles the skew.
    """

    head: Broadcast
    tail: DataFrame | None
    tail_filter: Broadcast | None
    unknown: tuple[float, float]

    def log_likelihoods(self, rows: DataFrame, carried: str) -> DataFrame:
        """Return the passthrough column ``carried``, ``n_words`` and both class log-likelihoods for each ``text``."""
        texts = rows.select(col(carried).alias("carried"), "text")
        schema = (
            f"carried {texts.schema['carried'].dataType.simpleString()}, {_SUM_SCHEMA}"
        )
        scores = texts.mapInArrow(
            partial(_sum_terms, self.head, self.tail_filter, self.unknown), schema
        )
        if self.tail is not None:
            scores = self._add_rare_terms(scores)
        return scores.select(col("carried").alias(carried), "n_words", *CLASSES)

    def _add_rare_terms(self, scores: DataFrame) -> DataFrame:
        """Add rare-term scores, shuffling only keys and row ids. The ids are materialized to be stable on retry."""
        with releasing_shuffles(scores.sparkSession), scratch_scope(
            scores.sparkSession
        ) as retain:
            indexed = materialize(
                scores.withColumn("row", monotonically_increasing_id())
            )
            matches = indexed.select("row", explode("rare").alias("key")).join(
                self.tail.hint("merge"), "key"
            )
            tail_scores = materialize(
                matches.groupBy("row").agg(
                    *(F.sum(name).alias(f"more_{name}") for name in CLASSES)
                )
            )
            totals = (
                (col(name) + coalesce(f"more_{name}", lit(0))).alias(name)
                for name in CLASSES
            )
            return retain(
                indexed.join(broadcast_if_small(tail_scores), "row", "left").select(
                    "carried", "n_words", *totals
                )
            )


class _TermTable(NamedTuple):
    """Lookup table sorted by hashed key and probed in place. ``start`` maps a hash's leading bits to an offset."""

    keys: np.ndarray
    start: np.ndarray
    toxic: np.ndarray
    ordinary: np.ndarray

    @classmethod
    def of(cls, terms: pa.Table) -> _TermTable:
        keys, first_idx = np.unique(
            mix(terms["key"].to_numpy().view(np.uint64)), return_index=True
        )
        start = sizes_to_bounds(
            np.bincount(hash_to_bucket(keys, len(keys) + 1), minlength=len(keys) + 1)
        )[:-1].astype(np.int32)
        # Append the maximum key as a sentinel so that every probe terminates.
        return cls(
            np.append(keys, ~np.uint64(0)),
            start,
            *(terms[name].to_numpy()[first_idx] for name in CLASSES),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys present in the table, and the table positions of those keys."""
        keys = mix(keys.view(np.uint64))
        positions = self.start[hash_to_bucket(keys, len(self.start))]
        probed_keys = self.keys[positions]
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            positions[pending] += 1
            probed_keys[pending] = self.keys[positions[pending]]
            pending = pending[probed_keys[pending] < keys[pending]]
        is_found = (probed_keys == keys) & (positions < len(self.toxic))
        return is_found, positions[is_found]


@dataclass(frozen=True)
class _UnigramModel:
    """Lower-order model, with a mass and a toxic share for each frequent word, each stem pool and the unknown pool."""

    words: DataFrame
    stems: DataFrame
    prior: float
    unknown_mass: float
    class_masses: tuple[float, float]

    @classmethod
    def estimate(
        cls, counts: DataFrame, discount: float, min_count: int
    ) -> _UnigramModel:
        n_contexts, n_toxic = (
            n or 0
            for n in counts.agg(F.sum("contexts"), F.sum("toxic_contexts")).first()
        )
        prior = (n_toxic + 1) / (n_contexts + 2)
        is_frequent = col("contexts") >= min_count
        discounted_mass = when(is_frequent, col("contexts") - discount).otherwise(0)
        counts = counts.withColumns(
            {"stem": col("word").bitwiseAND(_STEM_MASK), "mass": discounted_mass}
        )

        stems = counts.groupBy("stem").agg(
            *_count_aggregations(), F.sum(col("contexts") - col("mass")).alias("mass")
        )
        stems = materialize(
            stems.filter(is_frequent).withColumn(
                "share", _smoothed_toxic_share(lit(prior), _WORD_SHRINKAGE)
            )
        )
        stem_lookup = stems.select(
            "stem", col("mass").alias("stem_mass"), col("share").alias("stem_share")
        )
        words = join_lookup_table(
            counts.filter(is_frequent), stem_lookup, "stem", salt_by="word"
        )
        words = materialize(
            words.withColumn(
                "share", _smoothed_toxic_share(col("stem_share"), _WORD_SHRINKAGE)
            )
        )

        vocabulary = words.select("mass", "share").union(stems.select("mass", "share"))
        mass, toxic_mass = (
            n or 0
            for n in vocabulary.agg(
                F.sum("mass"), F.sum(col("mass") * col("share"))
            ).first()
        )
        unknown_mass = n_contexts - mass + 1
        class_masses = (
            toxic_mass + prior * unknown_mass,
            mass - toxic_mass + (1 - prior) * unknown_mass,
        )
        return cls(words, stems, prior, unknown_mass, class_masses)

    def unknown(self) -> tuple[float, float]:
        shares = _class_shares(self.prior)
        return tuple(
            math.log(self.unknown_mass * share / mass)
            for share, mass in zip(shares, self.class_masses)
        )

    def terms(self) -> DataFrame:
        """Return the log-probability ratio of each stem to the unknown word, and of each word to its stem."""

        def compute_log_ratios(
            backoff_mass: Column, backoff_share: Column
        ) -> list[Column]:
            shares = zip(_class_shares(col("share")), _class_shares(backoff_share))
            return [
                log(col("mass") * share / (backoff_mass * backoff))
                for share, backoff in shares
            ]

        stem_log_ratios = compute_log_ratios(lit(self.unknown_mass), lit(self.prior))
        word_log_ratios = compute_log_ratios(col("stem_mass"), col("stem_share"))
        support = greatest("count", "contexts")
        stem_terms = _select_terms(self.stems, col("stem"), support, stem_log_ratios)
        return stem_terms.unionByName(
            _select_terms(self.words, col("word"), support, word_log_ratios)
        )


def _build_bigram_terms(
    bigrams: DataFrame, word_counts: DataFrame, unigrams: _UnigramModel, discount: float
) -> DataFrame:
    """Return each context's log backoff weight and each bigram's log-probability ratio to its backoff estimate."""
    unigram_lookup = unigrams.words.select(
        "word", col("mass").alias("word_mass"), col("share").alias("word_share")
    )
    estimates = {
        "mass": col("count") - discount,
        "share": _smoothed_toxic_share(col("word_share"), _BIGRAM_SHRINKAGE),
    }
    bigrams = materialize(
        join_lookup_table(bigrams, unigram_lookup, "word", salt_by="key").withColumns(
            estimates
        )
    )
    bigram_masses = [col("mass") * share for share in _class_shares(col("share"))]

    contexts = bigrams.groupBy("previous").agg(
        *(F.sum(mass).alias(name) for name, mass in zip(CLASSES, bigram_masses))
    )
    contexts = contexts.join(
        word_counts.select(col("word").alias("previous"), "count"), "previous"
    )
    contexts = materialize(
        contexts.withColumn("backoff", col("count") - col("toxic") - col("ordinary"))
    )
    backoffs = [col("backoff") * prior for prior in _class_shares(unigrams.prior)]
    weights = [
        log(backoff / (backoff + col(name))) for name, backoff in zip(CLASSES, backoffs)
    ]

    word_shares = zip(_class_shares(col("word_share")), unigrams.class_masses)
    unigram_probs = [
        col("word_mass") * share / class_mass for share, class_mass in word_shares
    ]
    log_ratios = [
        log1p(mass / (backoff * prob))
        for mass, backoff, prob in zip(bigram_masses, backoffs, unigram_probs)
    ]
    bigrams = join_lookup_table(
        bigrams, contexts.select("previous", "backoff"), "previous", salt_by="key"
    )
    context_terms = _select_terms(
        contexts, bitwise_not("previous"), col("count"), weights
    )
    return context_terms.unionByName(
        _select_terms(bigrams, col("key"), col("count"), log_ratios)
    )


def _select_terms(
    rows: DataFrame, key: Column, support: Column, weights: list[Column]
) -> DataFrame:
    weight_cols = (
        weight.cast("float").alias(name) for name, weight in zip(CLASSES, weights)
    )
    return rows.select(key.alias("key"), support.alias("support"), *weight_cols)


def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("count", "contexts", "toxic_contexts")]


def _class_shares(toxic_share: Column | float) -> tuple:
    return toxic_share, 1 - toxic_share


def _smoothed_toxic_share(prior: Column, shrinkage: float) -> Column:
    """Interpolate between an n-gram's observed toxic share and its backoff prior, by the odds that they differ."""
    n_contexts = col("contexts")
    n_toxic = col("toxic_contexts")
    observed = _MIN_SHARE + (1 - 2 * _MIN_SHARE) * (n_toxic + prior) / (n_contexts + 1)
    log_likelihood_ratio = n_toxic * log(observed / prior) + (
        n_contexts - n_toxic
    ) * log((1 - observed) / (1 - prior))
    log_odds = log_likelihood_ratio - log1p(n_contexts) / 2 - shrinkage
    return prior + (observed - prior) / (1 + exp(-log_odds))


def _iter_trigrams(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of each word's row index and its context, previous-word and word keys. Long texts are chunked."""
    for words, _, _, n_overlap in iter_word_chunks(
        TextBuffer.of(column), LETTERS_AND_DIGITS, overlap=2
    ):
        stem_lengths = np.minimum(words.ends - words.starts, _STEM_BYTES)
        stems = hash_spans(
            np.frombuffer(words.lowered, np.uint8), words.starts, stem_lengths
        )
        word = stems << np.uint64(32) | words.hashes >> np.uint64(32)
        previous = _lag_keys(word, words.bounds)
        context = _lag_keys(previous, words.bounds)
        yield tuple(
            values[n_overlap:]
            for values in (segment_indices(words.bounds), context, previous, word)
        )


def _lag_keys(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    lagged = np.append(_START_OF_TEXT, keys)
    lagged[bounds] = _START_OF_TEXT
    return lagged[:-1]


def _count(examples: DataFrame, min_count: int) -> DataFrame:
    """Return counts for frequent bigrams and partial counts for every word. Word rows have a null ``previous``.

    Occurrences are pre-aggregated per slice and partitioned by bigram, which avoids skew from frequent words.
    Hot bigrams are salted by context, and their per-bucket partial counts are merged afterwards.
    They are detected from a sample, which affects only the partitioning and never the counts.
    """
    spark, examples = examples.sparkSession, examples.select("text", "is_toxic")
    n_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = bucket_count(spark, n_bytes // _COUNTING_PASSES, _TEXT_BYTES_PER_BUCKET)
    hot = broadcast(spark, _find_hot_bigrams(examples))

    def run_counting_pass(pass_idx: int) -> DataFrame:
        occurrences = examples.mapInArrow(
            lambda rows: _occurrences(n_buckets, hot.value, pass_idx, rows),
            _OCCURRENCE_SCHEMA,
        )
        pass_counts = apply_per_bucket(
            occurrences,
            n_buckets,
            lambda rows: _tally(rows, hot.value, min_count),
            _COUNT_SCHEMA,
        )
        return materialize(pass_counts)

    counts = reduce(DataFrame.union, map(run_counting_pass, range(_COUNTING_PASSES)))
    hot_counts = materialize(
        counts.filter("is_partial")
        .groupBy("key", "previous", "word")
        .agg(*_count_aggregations())
    )
    count_dfs = [
        counts.filter("is_partial IS NOT TRUE").drop("is_partial"),
        hot_counts.filter(col("count") >= min_count),
        hot_counts.selectExpr(
            "previous AS word", "count", "0L AS contexts", "0D AS toxic_contexts"
        ),
        hot_counts.selectExpr(
            "word",
            "0L AS count",
            "toxic_contexts / contexts AS toxic_contexts",
            "1L AS contexts",
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )


def _find_hot_bigrams(examples: DataFrame) -> np.ndarray:
    """Return the keys of the most frequent bigrams in a sample, capped at ``_MAX_HOT_BIGRAMS``."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches_by_text_size(batches):
            for _, _, previous, word in _iter_trigrams(rows["text"]):
                keys, counts = np.unique(
                    _bigram_keys(previous, word), return_counts=True
                )
                yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    sample_counts = (
        examples.select("text")
        .sample(1 / _SAMPLING_STEP, seed=0)
        .mapInArrow(count_bigrams, "key bigint, count bigint")
    )
    hot = (
        sample_counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= _HOT_SAMPLE_COUNT)
    )
    hot = materialize(hot)
    if hot.count() > _MAX_HOT_BIGRAMS:
        hot = hot.orderBy(desc("count")).limit(_MAX_HOT_BIGRAMS)
    return hot.toArrow()["key"].to_numpy().view(np.uint64)


def _occurrences(
    n_buckets: int, hot: np.ndarray, pass_idx: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count one pass's bigram occurrences per class and ``context``, the word preceding the bigram."""
    for rows in split_batches_by_text_size(batches, _COUNTING_SLICE_BYTES):
        for row_idx, context, previous, word in _iter_trigrams(rows["text"]):
            keys = _bigram_keys(previous, word)
            partition_keys = np.where(
                np.isin(keys, hot), mix(extend(keys, context)), keys
            )
            selected_idx = np.flatnonzero(partition_keys % _COUNTING_PASSES == pass_idx)
            is_toxic = rows["is_toxic"].to_numpy(zero_copy_only=False)[row_idx]
            order = selected_idx[
                np.lexsort(
                    (
                        is_toxic[selected_idx],
                        context[selected_idx],
                        partition_keys[selected_idx],
                    )
                )
            ]
            runs = run_bounds(keys[order], context[order], is_toxic[order])
            first_idx = order[runs[:-1]]
            buckets = hash_to_bucket(partition_keys[first_idx], n_buckets)
            bucket_bounds = run_bounds(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_bounds[:-1]].astype(np.int32),
                    "previous": to_binary_array(previous[first_idx], bucket_bounds),
                    "word": to_binary_array(word[first_idx], bucket_bounds),
                    "context": to_binary_array(context[first_idx], bucket_bounds),
                    "count": to_binary_array(
                        np.diff(runs).astype(np.uint32), bucket_bounds
                    ),
                    "is_toxic": to_binary_array(is_toxic[first_idx], bucket_bounds),
                }
            )


def _bigram_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(extend(previous, word))


def _tally(occurrences: pa.Table, hot: np.ndarray, min_count: int) -> pa.Table:
    dtypes = {
        "previous": np.uint64,
        "word": np.uint64,
        "context": np.uint64,
        "count": np.uint32,
        "is_toxic": bool,
    }
    previous, word, context, count, is_toxic = (
        from_binary_array(occurrences[name], dtype)[0] for name, dtype in dtypes.items()
    )
    keys = _bigram_keys(previous, word)
    order = np.lexsort((context, keys))
    keys = keys[order]
    count = count[order].astype(np.int64)

    context_starts = run_bounds(keys, context[order])[:-1]
    toxic_fraction = np.add.reduceat(
        count * is_toxic[order], context_starts
    ) / np.add.reduceat(count, context_starts)
    bounds = run_bounds(keys[context_starts])
    first_idx = context_starts[bounds[:-1]]
    keys = keys[first_idx]
    previous = previous[order[first_idx]].view(np.int64)
    word = word[order[first_idx]].view(np.int64)
    count = np.add.reduceat(count, first_idx)
    is_hot = np.isin(keys, hot)
    n_contexts = np.diff(bounds)
    n_toxic = np.add.reduceat(toxic_fraction, bounds[:-1])
    column_names = [
        "key",
        "previous",
        "word",
        "count",
        "contexts",
        "toxic_contexts",
        "is_partial",
    ]
    bigrams = pa.table(
        [keys.view(np.int64), previous, word, count, n_contexts, n_toxic, is_hot],
        column_names,
    )

    vocabulary, vocab_idx = np.unique(
        np.concatenate((previous[~is_hot], word[~is_hot])), return_inverse=True
    )
    previous_idx, word_idx = np.split(vocab_idx, 2)
    word_counts = {
        "word": vocabulary,
        "count": np.bincount(previous_idx, count[~is_hot], len(vocabulary)).astype(
            np.int64
        ),
        "contexts": np.bincount(word_idx, minlength=len(vocabulary)),
        "toxic_contexts": np.bincount(
            word_idx, (n_toxic / n_contexts)[~is_hot], len(vocabulary)
        ).astype(float),
    }
    return pa.concat_tables(
        [bigrams.filter(is_hot | (count >= min_count)), pa.table(word_counts)],
        promote_options="default",
    )


def _sum_terms(
    head: Broadcast,
    tail_filter: Broadcast | None,
    unknown: tuple[float, float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    terms = _TermTable(*head.value)
    for rows in split_batches_by_text_size(batches, _SCORING_SLICE_BYTES):
        n_words, n_rare = np.zeros((2, len(rows)), np.int64)
        scores = np.zeros((len(CLASSES), len(rows)))
        rare_keys = []
        for row_idx, _, previous, word in _iter_trigrams(rows["text"]):
            n_words += np.bincount(row_idx, minlength=len(rows))
            stem = word >> np.uint64(32) << np.uint64(32)
            keys = np.column_stack(
                (stem, word, ~previous, _bigram_keys(previous, word))
            ).view(np.int64)
            row_idx, keys = np.repeat(row_idx, keys.shape[1]), keys.ravel()
            is_found, positions = terms.find(keys)
            scores += [
                np.bincount(
                    row_idx[is_found], getattr(terms, name)[positions], len(rows)
                )
                for name in CLASSES
            ]
            is_rare = ~is_found & (
                tail_filter is not None and might_contain(tail_filter.value, keys)
            )
            n_rare += np.bincount(row_idx[is_rare], minlength=len(rows))
            rare_keys.append(keys[is_rare])
        scores = dict(zip(CLASSES, scores + np.outer(unknown, n_words)))
        rare_keys = pa.ListArray.from_arrays(
            sizes_to_bounds(n_rare).astype(np.int32), np.concatenate(rare_keys)
        )
        yield pa.record_batch(
            {
                "carried": rows["carried"],
                "n_words": n_words,
                **scores,
                "rare": rare_keys,
            }
        )
