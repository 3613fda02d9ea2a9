"""Read the input tables of a text corpus and train a toxicity classifier on its labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfindex.llm.toxicity import ToxicityClassifier, labelled_examples

N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Fit the classifier on all labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityClassifier.fit(
        labelled_examples(read_table(spark, data_dir, "documents"), labels)
    )
