"""Classify products into departments based on the words in their description and brand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    exp,
    explode,
    get,
    isnull,
    least,
    lit,
    log,
    log1p,
    lower,
    min_by,
    mode,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    upper,
    when,
)

from shelfindex.operators.hot_keys import skew_join
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import materialize
from shelfindex.storage.tables import StoredTable

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Jelinek-Mercer smoothing: the weight of the corpus-wide word distribution in each department's distribution.
_SMOOTHING = 0.1
# Sentinel token added to every product. It counts products per department and makes the majority class a candidate.
_ANY_PRODUCT = ""


def with_train_test_split(products: DataFrame, test_every: int = 5) -> DataFrame:
    """Drop products without a description and assign the rest to the train, test or unlabelled split."""
    split = (
        when(isnull("department"), UNLABELLED)
        .when(pmod("row_id", lit(test_every)) == 0, TEST)
        .otherwise(TRAIN)
    )
    with_description = products.dropna(subset="description")
    return with_description.select(
        "product_id", split.alias("split"), "department", "description", "brand"
    )


@dataclass(frozen=True)
class DepartmentModel:
    """Naive Bayes text classifier, stored as one row per observed (word, department) pair and applied with a join.

    ``gain`` is a word's contribution to a department's log-likelihood. Departments that match none of
    a product's words are scored on their prior alone, so only the most frequent of them can be predicted.
    """

    table: StoredTable

    def fit(self, training: DataFrame) -> None:
        """Train on ``description``, ``brand`` and ``department``, and overwrite the stored model."""
        counts = materialize(
            _explode_words(training).groupBy("word", "department").count()
        )
        is_word = col("word") != _ANY_PRODUCT
        count = col("count")
        count_aggs = F.sum(when(is_word, count)).alias("n_words"), F.sum(
            when(~is_word, count)
        ).alias("n_products")
        departments = materialize(counts.groupBy("department").agg(*count_aggs))
        majority_class = min_by("department", struct(-col("n_products"), "department"))
        n_words, n_products, majority_class = departments.agg(
            F.sum("n_words"), F.sum("n_products"), majority_class
        ).first()

        word_frequencies = counts.groupBy("word").agg(
            (F.sum(count) / lit(n_words)).alias("overall_share")
        )
        lift = count / col("n_words") / col("overall_share")
        gain = when(is_word, log1p(lift * (1 - _SMOOTHING) / _SMOOTHING)).otherwise(0)
        prior = col("n_products") / lit(n_products)
        self.table.overwrite(
            counts.filter(is_word | (col("department") == lit(majority_class)))
            .join(broadcast_if_small(departments), "department")
            .join(broadcast_if_small(word_frequencies, bounded_by=counts), "word")
            .select(
                "word",
                "department",
                prior.alias("prior"),
                _to_decimal(gain).alias("gain"),
            )
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_department`` and its probability, ``confidence``. Both are null if the model is empty."""
        score, prior = col("score"), col("prior")
        words = _explode_words(products.select("product_id", "description", "brand"))
        candidates = (
            skew_join(words, self.table.read(), ["word"], ["product_id"], "inner")
            .groupBy("product_id", "department", "prior")
            .agg((log(prior) + F.sum("gain")).alias("score"))
            .withColumn("best", F.max(score).over(Window.partitionBy("product_id")))
        )
        # Softmax denominator over all departments, shifted by the top score: the priors (total 1) plus the words' extra mass.
        extra_mass = exp(score - col("best")) - prior * exp(-col("best"))
        denominator = exp(-F.max("best")) + F.sum(_to_decimal(extra_mass))
        predictions = candidates.groupBy("product_id").agg(
            min_by("department", struct(-score, "department")).alias(
                "predicted_department"
            ),
            least(1 / denominator, lit(1.0)).alias("confidence"),
        )
        return products.join(predictions, "product_id", "left")


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a baseline that predicts the training majority class."""
    majority_class = (
        predictions.filter(col("split") == TRAIN)
        .agg(mode("department", deterministic=True))
        .scalar()
    )
    return (
        predictions.filter(col("split") == TEST)
        .withColumn("guess", majority_class)
        .selectExpr(
            "count(*) AS n_products",
            "avg(int(predicted_department = department)) AS model_accuracy",
            "avg(int(guess = department)) AS guess_accuracy",
        )
    )


def _explode_words(products: DataFrame) -> DataFrame:
    """Explode to one row per distinct case-folded ``word``. The first word usually names the product, so it gets an extra token."""
    text = lower(upper(concat_ws(" ", "description", "brand")))
    words = regexp_extract_all(
        translate(text, "áéíóúüñ", "aeiouun"), lit(r"\p{L}{3,}"), 0
    )
    extra_tokens = array(concat_ws(":", lit("first"), get(words, 0)), lit(_ANY_PRODUCT))
    return products.withColumn("word", explode(array_union(words, extra_tokens)))


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums are order-independent and identical products get identical predictions."""
    return value.cast("decimal(18, 12)")
