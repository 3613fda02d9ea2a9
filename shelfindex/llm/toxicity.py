"""Score document toxicity by the log-likelihood ratio of a toxic and a non-toxic language model.

A score depends only on the document's full text. Null texts and texts with no words score 0. Every row is
scored, including duplicates and rows with a null id. Unlabelled examples are ignored, and every text scores 0
unless both classes have an example containing words. Very long texts are counted and scored in overlapping
one-megabyte chunks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfindex.llm.kneser_ney import (
    DISCOUNT,
    MAX_BROADCAST_TERMS,
    MIN_COUNT,
    KneserNeyModels,
    Scorer,
)
from shelfindex.llm.partitioning import spread
from shelfindex.operators.lookups import broadcast_if_small, is_small
from shelfindex.storage.scratch import materialize

THRESHOLD = 0.5

# Smoothing term added to every word count, so short texts do not get extreme scores from little evidence.
_PADDING_WORDS = 20
_MARGIN_DECIMALS = 3
_NEWTON_STEPS = 50
# L2 penalty that keeps the slope finite when the classes are perfectly separable.
_SLOPE_RIDGE = 1e-5


def labelled_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``is_toxic`` for documents with a ``toxic`` label of 0 or 1. Conflicts resolve to 1."""
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").cast("boolean").alias("is_toxic"))
    texts = spread(documents.select("doc_id", "text"))
    examples = texts.join(
        broadcast_if_small(valid_labels, bounded_by=labels), "doc_id"
    ).drop("doc_id")
    # Fitting reads the examples three times, so materialize a shuffle join to avoid reshuffling the corpus.
    return examples if is_small(labels) else materialize(examples)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Toxic and non-toxic language models, with a logistic calibration from per-word margin to probability."""

    scorer: Scorer
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        discount: float = DISCOUNT,
        min_count: int = MIN_COUNT,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> ToxicityClassifier:
        """Train on all rows of ``text`` and ``is_toxic``. ``max_broadcast_terms`` does not affect the scores."""
        examples = examples.select("text", col("is_toxic").cast("boolean")).dropna()
        scorer = KneserNeyModels.fit(examples, discount, min_count).scorer(
            max_broadcast_terms
        )
        scored = scorer.log_likelihoods(examples, "is_toxic").filter("n_words > 0")
        histogram = scored.groupBy(F.round(_margin(), _MARGIN_DECIMALS)).agg(
            count_if("is_toxic"), count("*")
        )
        return cls(
            scorer,
            *_fit_logistic_curve(
                *np.array(sorted(histogram.collect())).reshape(-1, 3).T
            ),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1], ``n_words`` and per-word log-likelihood for each class."""
        return self._score(documents, "doc_id")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, keeping all columns."""
        join_key = struct(
            documents["doc_id"], xxhash64(documents["text"]).alias("text_hash")
        )
        scores = self._score(
            documents.select(join_key.alias("identity"), "text"), "identity"
        )
        toxic_keys = materialize(
            scores.filter(col("score") >= threshold).select("identity")
        )
        return documents.join(
            broadcast_if_small(toxic_keys),
            join_key == toxic_keys["identity"],
            "left_anti",
        )

    def _score(self, documents: DataFrame, key_column: str) -> DataFrame:
        scored = self.scorer.log_likelihoods(
            spread(documents.select(key_column, "text")), key_column
        )
        probability = 1 / (1 + exp(-self.slope * _margin() - self.intercept))
        return scored.select(
            key_column,
            when(col("n_words") > 0, probability).otherwise(0.0).alias("score"),
            "n_words",
            try_divide("toxic", "n_words").alias("toxic_log_likelihood"),
            try_divide("ordinary", "n_words").alias("ordinary_log_likelihood"),
        )


def _margin() -> Column:
    return (col("toxic") - col("ordinary")) / (col("n_words") + _PADDING_WORDS)


def _fit_logistic_curve(
    margins: np.ndarray, n_toxic: np.ndarray, n_examples: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method, given the toxic and total example counts per margin."""
    total_toxic = n_toxic.sum()
    total_non_toxic = (n_examples - n_toxic).sum()
    if not (total_toxic and total_non_toxic):
        return 0.0, -math.inf
    design = np.column_stack((margins, np.ones(len(margins))))
    ridge = np.diag([_SLOPE_RIDGE, 0])

    def loss(weights: np.ndarray) -> float:
        return (
            n_examples @ np.logaddexp(0, design @ weights)
            - n_toxic @ (design @ weights)
            + weights @ ridge @ weights / 2
        )

    weights = np.array([0.0, math.log(total_toxic / total_non_toxic)])
    for _ in range(_NEWTON_STEPS):
        predicted = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (
            design.T @ (design * (n_examples * predicted * (1 - predicted))[:, None])
            + ridge
        )
        step = np.linalg.lstsq(
            hessian, design.T @ (n_toxic - n_examples * predicted) - ridge @ weights
        )[0]
        weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
    return float(weights[0]), float(weights[1])
