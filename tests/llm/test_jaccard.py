from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from shelfindex.llm import jaccard
from shelfindex.llm.components import connected_components
from shelfindex.llm.jaccard import (
    TokenGroupMatrix,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from shelfindex.llm.token_combinations import combination_lists
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    make_near_duplicate,
    generate_text,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    pair_overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        pair
        for pair in pair_overlaps
        if pair[2] and 100 * pair[2] >= threshold_pct * pair[3]
    ]


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def families() -> dict[int, str | None]:
    """Return near duplicates above and below the threshold, an overlap chain, exact duplicates, boilerplate and edge cases."""
    texts = [
        make_near_duplicate(generate_text(seed % 6, 90), seed, seed % 4)
        for seed in range(150)
    ]
    chain_words = generate_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [generate_text(60, 40)] * 80 + [
        generate_text(60, 40).replace("k", "K").replace(" ", "\t ")
    ]
    texts += [
        f"{generate_text(70, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(25)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "a a a a a",
        "a " * 50,
        generate_text(80, 30_000),
    ]
    texts.append(make_near_duplicate(texts[-1], 1, 200))
    return dict(zip(random.Random(0).sample(range(-100, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "options",
    [{}, {"group_size": 3, "shard_bytes": 4000}, {"percent": 55, "group_size": 1}],
)
def test_components_and_pairs_match_brute_force(spark, families, options):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in families.items()}
    threshold_pct = options.get("percent", 80)
    labels = reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, threshold_pct)
    )
    canonical_ids = {
        tokens: doc_id
        for doc_id, tokens in sorted(shingle_sets.items(), reverse=True)
        if tokens
    }

    matrix = TokenGroupMatrix.build(documents(spark, families.items()), **options)
    assert_rows_equal(
        matrix.components(),
        [
            (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
            for doc_id in shingle_sets
        ],
    )
    assert_rows_equal(
        matrix.similar_pairs(),
        brute_force_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()},
            threshold_pct,
        ),
    )
    duplicates = [
        (doc_id, canonical_ids[tokens])
        for doc_id, tokens in shingle_sets.items()
        if tokens and canonical_ids[tokens] != doc_id
    ]
    assert_rows_equal(matrix.membership(), duplicates)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (1, nine_words),
        (2, nine_words[:-2]),
        (3, f"x {nine_words[2:]} y"),
        (None, nine_words),
        *[(7, "p q")] * 2,
        (8, None),
        (8, "z"),
    ]
    expected = [
        (1, 5, 1),
        (2, 4, 1),
        (3, 6, 3),
        (None, 5, None),
        (7, 1, 7),
        (7, 1, 7),
        (8, 0, 8),
        (8, 1, 8),
    ]
    input_df = documents(spark, rows)
    assert_rows_equal(find_near_duplicate_components(input_df), expected)

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "count"),
        [(*rows[index], "extra") for index in (0, 2, 3, 4, 6)],
    )


def test_empty_corpus_has_no_components(spark):
    assert find_near_duplicate_components(documents(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = random.Random(1).sample(range(1000), 300)
    edges = [
        *zip(nodes[:119], nodes[1:120]),
        *((nodes[120], node) for node in nodes[121:290]),
        (5000, 5000),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    roots_df = connected_components(
        session.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = reference_connected_components([*nodes, 5000], edges)
    assert_rows_equal(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_query_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, "near_duplicate_groups", sample_dir)


def generate_templated_text(seed: int, n_values: int) -> str:
    """Fill each of the ten slots in a 200-word template with a random choice from ``n_values`` values."""
    rng = random.Random(seed)
    words = generate_text(1, 200).split()
    for slot in range(10, 200, 20):
        words[slot] = f"value{rng.randrange(n_values)}"
    return " ".join(words)


def test_templated_text_pairs_and_components_match_brute_force(spark):
    texts = [
        make_near_duplicate(generate_templated_text(seed % 330, 9), seed, seed % 3)
        + " more" * (seed % 4)
        for seed in range(400)
    ]
    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected_pairs = brute_force_similar_pairs(shingle_sets, 80)
    matrix = TokenGroupMatrix.build(documents(spark, enumerate(texts)), group_size=12)
    assert not matrix.groups.filter("group_id < 0").isEmpty()
    assert_rows_equal(matrix.similar_pairs(), expected_pairs)
    assert_rows_equal(
        matrix.components().drop("n_shingles"),
        reference_connected_components(shingle_sets, expected_pairs).items(),
    )


def test_comparisons_scale_subquadratically_for_templated_texts(spark, monkeypatch):
    captured_dfs = []

    def spy_combination_lists(*args):
        captured_dfs.append(combination_lists(*args))
        return captured_dfs[-1]

    def count_comparisons(n_texts: int) -> int:
        input_df = documents(
            spark,
            ((seed, generate_templated_text(seed, 20)) for seed in range(n_texts)),
        )
        matrix = TokenGroupMatrix.build(input_df, group_size=32)
        group_sizes = dict(
            matrix.groups.select(
                "group_id", length("members") / jaccard.MEMBER_DTYPE.itemsize
            ).collect()
        )
        group_pairs = jaccard._find_cross_component_pairs(
            matrix.postings.withColumn("component", col("group_id"))
        ).collect()
        n_group_comparisons = sum(size**2 / 2 for size in group_sizes.values()) + sum(
            group_sizes[a] * group_sizes[b] for a, b in group_pairs
        )
        return (
            n_group_comparisons + captured_dfs[-1].agg(F.sum("n_sets")).first()[0] / 2
        )

    monkeypatch.setattr(jaccard, "combination_lists", spy_combination_lists)
    comparisons_1k = count_comparisons(1000)
    comparisons_4k = count_comparisons(4000)
    assert (
        comparisons_4k < 3 * 3 * comparisons_1k and comparisons_4k < 0.05 * 4000**2 / 2
    )
