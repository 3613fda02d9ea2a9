"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfindex.llm import queries
from shelfindex.storage.scratch import create_local_dataframe
from tests.comparing import assert_matches_sql

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document spans hits text_hash identity carried score count bucket shard salt least row item length offset "
    "sequence component_id n_tokens page payload digest original host_suffix entropy cell tree node position "
    "path leaf point weight family kept words rank key"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE école 東京 😀",
    "nul\0inside",
    "<|endoftext|>",
    "?!... --",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mé", "nu", "pri", "so", "ta", "vü", "wen", "zi"]
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Create a near-duplicate by replacing random words with one of three placeholders."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for column name collisions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    df = create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in column_names}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def load_reference_tokenizer(file_name: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def assert_query_matches_sql(
    spark: SparkSession, query_name: str, data_dir: str
) -> None:
    assert_matches_sql(
        getattr(queries, query_name)(spark, data_dir),
        queries.get_reference_sql(query_name),
        data_dir,
    )
