"""Predefined queries. Each applies one operator to a full table in a data directory and returns row-level results."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from shelfindex.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    jaccard,
    licenses,
    packing,
    substring_dedup,
    top_k,
    warc,
)
from shelfindex.llm.corpus import is_held_out, read_table, train_toxicity
from shelfindex.llm.spans import bytes_outside_spans, total_span_length
from shelfindex.llm.token_counts import LengthHistogram
from shelfindex.llm.toxicity import THRESHOLD
from shelfindex.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlFilter, label_by_rules
from shelfindex.storage import filesystem
from shelfindex.storage.scratch import materialize, new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
VECTOR_SCALE = 256
QUERY_ID_STEP = 50
N_NEIGHBOURS = 5


def get_reference_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL used to independently verify the named query."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scores = train_toxicity(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    detail_columns = ["n_words", "toxic_log_likelihood", "ordinary_log_likelihood"]
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *detail_columns
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document length, the document count, quantile and number of tokens kept at that context limit."""
    return LengthHistogram.of(read_table(spark, data_dir, "documents")).table


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and matching sentence ids (comma-separated) and most restrictive category."""
    license_matches = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    comma_separated_columns = (
        array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return license_matches.select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        *comma_separated_columns,
        "category",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    return jaccard.find_near_duplicate_components(
        read_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of the matching benchmark item ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantized inner product for every 50th embedding."""
    vector = top_k.quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, N_NEIGHBOURS
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked. A tree model trained on rule-matched URLs classifies the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return (
        UrlFilter.fit(label_by_rules(pages, URL_RULES))
        .judge(pages, URL_RULES)
        .drop("url")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document, with a digest of the remaining bytes."""
    text = coalesce("text", lit(""))
    spans = col("spans")
    return substring_dedup.find_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(bytes_outside_spans(text, spans), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return a summary of each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    filesystem.delete_on_exit(spark, archive_dir)
    summary_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_records(warc.open_archives(spark, archive_dir)).withColumns(
        summary_columns
    )
    records = materialize(records.drop("url", "archive", "fields", "payload"))
    return warc.resolve_revisits(records, "page_id", *summary_columns).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
        "problem",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, the minimum id in its group, and whether to keep it."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", col("embedding").alias("vector")
    )
    return embedding_dedup.find_near_duplicate_vectors(vectors)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top collocations ranked by association score, with the counts used to compute it."""
    return collocations.mine_collocations(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )
