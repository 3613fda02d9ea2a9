"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, regardless of name, and empty input produces empty output.
Memory-intensive stages first shrink the executor heaps to release memory used by earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from shelfindex.llm import decontamination, jaccard, packing, substring_dedup
from shelfindex.llm.corpus import read_table, train_toxicity
from shelfindex.llm.partitioning import shrink_executor_heaps
from shelfindex.storage.scratch import releasing_shuffles, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows and rows with a null id are classified by text like any other.
    Very long texts get a single score, summed over their chunks.
    """
    shrink_executor_heaps(spark)
    return train_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null and blank texts never count as duplicates. Rows with a null id are kept, and rows that share an id
    are deduplicated to one. Very long texts are compared using all their shingles.
    """
    shrink_executor_heaps(spark)
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every span of 50 bytes or more that also occurs in a document with a smaller id.

    ``n_chars`` is recomputed for shortened documents, and documents that become empty are dropped. Null and
    empty texts and rows with a null id are unchanged. Rows that share an id are not deduplicated against each
    other. Very long texts are searched in overlapping chunks, which finds the same spans.
    """
    shrink_executor_heaps(spark)
    if "n_chars" not in docs.columns:
        return substring_dedup.remove_repeated_spans(docs, drop_emptied=True)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    with_lengths = docs.withColumn(
        "n_chars", struct(col("n_chars").alias("stated"), length.alias("measured"))
    )
    n_chars = when(length < col("n_chars.measured"), length).otherwise(
        col("n_chars.stated")
    )
    return substring_dedup.remove_repeated_spans(
        with_lengths, drop_emptied=True
    ).withColumn("n_chars", n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``.

    The previous stage has already removed a long benchmark span from all but the first document containing it,
    so only that document is dropped here. The others are kept, without the span but with its surrounding text.
    To drop those too, apply this function before substring deduplication.

    Null and empty texts are kept. Duplicate rows and rows with a null id are checked by text like any other.
    Very long texts are dropped for a match at any position.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of token ``ids`` and assign each chunk a ``sequence_id`` and an ``offset``.

    A null or empty text becomes a single end-of-document token. Duplicate rows and rows with a null id are
    also packed. Very long texts are split into as many full chunks as needed.
    """
    shrink_executor_heaps(spark)
    chunks = packing.tokenize_and_chunk(docs)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the cluster's shared directory and deleted once the next
    stage's output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with scratch_scope(spark) as checkpoint:
            return checkpoint(stage(spark, run_stages(upstream_stages), sf_dir))

    with releasing_shuffles(spark):
        return run_stages(STAGES)
