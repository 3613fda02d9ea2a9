from __future__ import annotations

import hashlib
import random

import pytest

from shelfindex.llm.merkle import Manifest, TreeShape
from shelfindex.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the proof path for each input node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
    ]
    root, parent_paths = reference_tree(
        [digest(*siblings) for siblings in sibling_groups], fan_out
    )
    return root, [
        [
            {
                "before": "".join(siblings[:position]),
                "after": "".join(siblings[position + 1 :]),
            },
            *path,
        ]
        for siblings, path in zip(sibling_groups, parent_paths)
        for position in range(len(siblings))
    ]


def reference_proofs(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    subtrees = [
        reference_tree([hash_leaf(row) for row in group], fan_out) for group in groups
    ]
    root, subroot_paths = reference_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row[0], hash_leaf(row), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows for sources sized around fan-out and block boundaries, including one hot key, plus edge cases."""
    source_sizes = {
        "hot": 513,
        None: 17,
        "": 16,
        "é": 1,
        "😀": 2,
        "\uffff": 256,
        **{f"s{n}": n % 4 + 1 for n in range(14)},
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-50, 5000), len(sources))
    regular_rows = [
        (doc_id, source, "en", 7, generate_text(doc_id, 3))
        for doc_id, source in zip(ids, sources)
    ]
    edge_case_rows = [
        (6000 + n, "odd", None, None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        *edge_case_rows[:2],
        (6000, "odd", "", -1, "same id"),
        *[(None, "odd", None, None, None)] * 2,
    ]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(fan_out=3, block_levels=2)])
def test_proofs_match_reference_and_unmodified_corpus_verifies(spark, rows, shape):
    session = spark.newSession()
    if shape.fan_out == 3:
        session.conf.set(BROADCAST_LIMIT_SETTING, "0")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus_df = table(session, rows, SCHEMA)
    expected = [
        (*proof, proof[3], True) for proof in reference_proofs(rows, shape.fan_out)
    ]
    assert_rows_equal(Manifest.build(corpus_df, shape).verify(corpus_df), expected)


def test_saved_manifest_detects_updated_deleted_and_inserted_rows(spark, tmp_path):
    rows = [
        (doc_id, "ab"[doc_id % 2], "en", 1, f"text {doc_id}") for doc_id in range(40)
    ]
    Manifest.build(table(spark, rows, SCHEMA)).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    proofs = reference_proofs(rows)
    assert manifest.root() == proofs[0][3]
    assert_rows_equal(manifest.proofs(), proofs)
    assert_rows_equal(manifest.sources(), [("a", proofs[0][2]), ("b", proofs[-1][2])])

    updated_row = (0, "a", "en", 1, "Text 0")
    modified_df = table(
        spark, [updated_row, *rows[2:], (99, "a", "en", 1, "new")], SCHEMA
    )
    failed_df = (
        manifest.verify(modified_df)
        .filter("NOT verified")
        .select("doc_id", "folded_root")
    )
    assert_rows_equal(
        failed_df, [(0, reference_proofs([updated_row, *rows[1:]])[0][3]), (1, None)]
    )
    assert_rows_equal(manifest.unlisted(modified_df).select("doc_id"), [(0,), (99,)])


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_corpus(spark):
    row = (1, None, None, None, "")
    empty_df = table(spark, [], SCHEMA)
    assert_rows_equal(
        Manifest.build(table(spark, [row], SCHEMA)).proofs(),
        [(1, *[digest("1:1---0:")] * 3, [])],
    )
    empty_manifest = Manifest.build(empty_df)
    assert empty_manifest.root() is None and empty_manifest.verify(empty_df).isEmpty()
