"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Counts are exact and come from :mod:`~shelfindex.llm.phrase_counts`. A null ``lang`` is treated as ``und``, and
null or empty text contributes no words. Rows are not deduplicated. Very long texts are read in overlapping
shard-sized chunks. Other columns are ignored, and an empty corpus yields no collocations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from shelfindex.llm.partitioning import join_lookup_table
from shelfindex.llm.phrase_counts import PhraseCounts
from shelfindex.storage.scratch import materialize, scratch_scope

MIN_COUNT = 100
MAX_WORDS = 5
SCORE_SCALE = 1000
COVER_PERCENT = 100
DEFAULT_TOP_K = 2000

# Bucket counts for each stage of the top-k selection, so that no single task sorts a whole language.
_RANKING_GROUPS = (1024, 32, 1)


def mine_collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    cover_percent: int = COVER_PERCENT,
    top: int = DEFAULT_TOP_K,
    **size_options: int,
) -> DataFrame:
    """Return the ``top`` rows of :func:`score_phrases` per language, with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in byte order.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        ranked_df = score_phrases(
            PhraseCounts.of(documents, min_count, max_words, **size_options),
            cover_percent,
        )
        for n_buckets in _RANKING_GROUPS:
            window = Window.partitionBy(
                "lang", pmod(xxhash64("phrase"), lit(n_buckets))
            )
            rank = row_number().over(
                window.orderBy(desc("score"), desc("count"), "phrase")
            )
            ranked_df = ranked_df.withColumn("rank", rank.cast("bigint")).filter(
                col("rank") <= top
            )
        return persist_result(ranked_df)


def score_phrases(
    counts: PhraseCounts, cover_percent: int = COVER_PERCENT
) -> DataFrame:
    """Score each multi-word phrase in each language.

    Returns ``lang``, ``phrase``, ``count``, ``left_count``, ``right_count``, ``n_words`` and ``score``.
    Each two-way split of a phrase scores ``SCORE_SCALE * count * n_words / (left_count * right_count)``, rounded
    down in exact arithmetic. The lowest-scoring split is used, with ties going to the first. A phrase is excluded
    if a longer frequent phrase contains it and has at least ``cover_percent`` percent of its count.
    """
    words, split_pos = col("words"), col("cut")
    phrases_df = counts.phrases.select(_phrase_key(words).alias("key"), "*")
    multiword_df = phrases_df.filter(size(words) > 1)

    # Checking one-word extensions is enough: no longer containing phrase can exceed their maximum count.
    subphrase_keys = array(
        *(_phrase_key(F.slice(words, start, size(words) - 1)) for start in (1, 2))
    )
    covers_df = (
        multiword_df.select(explode(subphrase_keys).alias("key"), "count")
        .groupBy("key")
        .agg(F.max("count").alias("cover"))
    )
    is_covered = 100 * _to_decimal("cover") >= cover_percent * _to_decimal("count")
    uncovered_df = multiword_df.join(covers_df, "key", "left").filter(
        isnull("cover") | ~is_covered
    )

    splits_df = uncovered_df.select(
        "key",
        "lang",
        words,
        "count",
        explode(sequence(lit(1), size(words) - 1)).alias("cut"),
    )
    for side, subphrase in {
        "left": F.slice(words, 1, split_pos),
        "right": F.slice(words, split_pos + 1, size(words)),
    }.items():
        lookup_df = phrases_df.select(
            col("key").alias(side), col("count").alias(f"{side}_count")
        )
        splits_df = join_lookup_table(
            materialize(splits_df.withColumn(side, _phrase_key(subphrase))),
            lookup_df,
            side,
            salt_by="key",
        ).drop(side)
    splits_df = join_lookup_table(splits_df, counts.languages, "lang", salt_by="key")

    observed = _to_decimal("count") * _to_decimal("n_words")
    expected = _to_decimal("left_count") * _to_decimal("right_count")
    score = call_function("div", observed * SCORE_SCALE, expected).alias("score")
    min_split = F.min(struct(score, split_pos, "left_count", "right_count")).alias(
        "weakest"
    )
    scored_df = splits_df.groupBy(
        "lang", array_join(words, " ").alias("phrase"), "count", "n_words"
    ).agg(min_split)
    count_cols = ["count", "weakest.left_count", "weakest.right_count", "n_words"]
    return scored_df.select("lang", "phrase", *count_cols, "weakest.score")


def _phrase_key(words: Column) -> Column:
    return concat(array("lang"), words)


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(19, 0)")
