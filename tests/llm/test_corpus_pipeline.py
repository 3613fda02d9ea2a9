from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfindex.storage.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    load_reference_tokenizer,
    generate_text,
    table,
)

QUESTION = generate_text(1, 15)
PASSAGE = generate_text(2, 60)
# "grobnik" is a made-up word that stands in for toxic language.
LABELLED_DOCS = [
    (seed, generate_text(seed, 80).replace(", ", " grobnik " if seed % 4 == 0 else " "))
    for seed in range(100, 300)
]
CLEAN_DOCS = [
    (1, generate_text(3, 200)),
    (2, f"{generate_text(4, 80)} {PASSAGE}"),
    (3, None),
    (4, ""),
    (None, generate_text(5, 30)),
]
CLEAN_DOCS.append((5, generate_text(10, 220_000, vocabulary=10**6)))
BAD_DOCS_BY_STAGE = {
    "toxicity": [(10, generate_text(6, 60) + " grobnik" * 6)],
    "near_duplicates": [
        (11, CLEAN_DOCS[0][1]),
        (12, make_near_duplicate(CLEAN_DOCS[0][1], 1, 2)),
        CLEAN_DOCS[0],
    ],
    "repeated_passages": [(13, f"{PASSAGE}|{generate_text(7, 90)}"), (14, PASSAGE)],
    "decontamination": [
        (
            15,
            f"{generate_text(8, 50)} {QUESTION.replace('k', 'K')} {generate_text(9, 50)}",
        )
    ],
}
SHORTENED_DOC = (13, f"|{generate_text(7, 90)}")


def corpus(spark, rows):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int("grobnik" in text)) for doc_id, text in LABELLED_DOCS]
    corpus(
        spark, [*LABELLED_DOCS, *CLEAN_DOCS, *sum(BAD_DOCS_BY_STAGE.values(), [])]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, folder):
    expected_rows = [*CLEAN_DOCS, *sum(BAD_DOCS_BY_STAGE.values(), [])]
    docs_df = input_df = corpus(spark, expected_rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        for row in BAD_DOCS_BY_STAGE[name]:
            expected_rows.remove(row)
        if name == "repeated_passages":
            expected_rows.append(SHORTENED_DOC)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df, corpus(spark, expected_rows))


def test_pipeline_packs_exactly_the_retained_text(spark, folder):
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = load_reference_tokenizer()
    expected_docs = [
        *CLEAN_DOCS,
        SHORTENED_DOC,
        *(row for row in LABELLED_DOCS if "grobnik" not in row[1]),
    ]
    decoded_docs = [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows_equal(
        decoded_docs, [(doc_id, text or "") for doc_id, text in expected_docs]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert stage(spark, corpus(spark, []), folder).collect() == []


def test_pipeline_returns_no_rows_for_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_passage_dedup_before_decontamination_keeps_only_second_doc_without_quote(
    spark, folder
):
    contaminated_df = corpus(
        spark, [(1, f"first<{QUESTION}>one"), (2, f"second[{QUESTION}]two")]
    )
    deduped_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, contaminated_df, folder)
    )
    assert_rows_equal(
        corpus_pipeline.drop_contaminated(spark, deduped_df, folder).select(
            "doc_id", "text"
        ),
        [(2, "second[]two")],
    )
    assert corpus_pipeline.drop_contaminated(spark, contaminated_df, folder).isEmpty()
