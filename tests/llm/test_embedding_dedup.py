from __future__ import annotations

import math

import numpy as np
import pytest

from shelfindex.llm import lattice, queries
from shelfindex.llm.embedding_dedup import (
    LatticeIndex,
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from shelfindex.llm.lattice import NEIGHBOURS, LatticeHashTables
from shelfindex.llm.sign_sketches import SignSketches
from tests.comparing import assert_rows_equal
from tests.llm.corpora import read_stored_rows, table


def make_vectors_df(spark, rows, element_type="double"):
    return table(spark, rows, f"vec_id bigint, vector array<{element_type}>")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def family(seed: int, size: int, cosine: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rotate_vectors(
        rng, np.repeat(normalize_rows(rng.normal(size=(1, 32))), size, axis=0), cosine
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    matrix = normalize_rows(np.array([row[1] for row in rows]))
    adjacency, labels = matrix @ matrix.T >= 0.9, ids
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, ids.max()).min(1), labels
    ):
        labels = next_labels
    return list(
        zip(
            *(
                values.tolist()
                for values in (ids, adjacency.sum(1) - 1, labels, labels == ids)
            )
        )
    )


def test_decoding_returns_nearest_lattice_point():
    blocks = np.random.default_rng(0).normal(0, 2, (500, 8))
    points = lattice.nearest_points(blocks)
    assert (
        len(np.unique(NEIGHBOURS, axis=0)) == 240
        and (np.square(NEIGHBOURS).sum(1) == 2).all()
    )
    assert (
        (points.sum(1) % 2 == 0).all()
        and ((points - points[:, :1]) % 1 == 0).all()
        and (2 * points % 1 == 0).all()
    )
    neighbour_sq_distances = np.square((blocks - points)[:, None] - NEIGHBOURS).sum(2)
    assert (np.square(blocks - points).sum(1) <= neighbour_sq_distances.min(1)).all()

    second_nearest = points + NEIGHBOURS[neighbour_sq_distances.argmin(1)]
    assert (
        lattice.cell_keys(blocks[:, None], 2)[:, 1]
        == lattice.cell_keys(second_nearest[:, None], 0)[:, 0]
    ).all()


def test_tuning_uses_finer_cells_for_more_vectors_at_same_recall():
    rng, n_blocks = np.random.default_rng(1), []
    left = normalize_rows(rng.normal(size=(1500, 64)))
    right = rotate_vectors(rng, left, 0.9)
    for n_vectors in (1e3, 1e5, 1e8):
        tables = LatticeHashTables.tuned(
            0.9, 0.99, np.array([0.0]), np.array([n_vectors]), n_probes=2, seed=0
        )
        collisions = [
            lattice.cells_collide(tables.cells(left, n), tables.cells(right, n))
            for n in range(tables.n_tables)
        ]
        assert np.any(collisions, axis=0).mean() >= 0.98
        n_blocks.append(tables.n_blocks)
    assert n_blocks[0] < n_blocks[1] < n_blocks[2]


def test_sketches_meet_target_recall_and_reject_dissimilar_pairs():
    rng = np.random.default_rng(9)
    sketches = SignSketches.tuned(0.9, 0.01, seed=0)
    left_indices = np.arange(20_000)
    base_vectors = normalize_rows(rng.normal(size=(len(left_indices), 64)))

    def measure_pass_rate(cosine: float) -> float:
        sketch_words = sketches.of(
            np.concatenate([base_vectors, rotate_vectors(rng, base_vectors, cosine)])
        ).T
        return sketches.are_close(
            sketch_words, left_indices, left_indices + len(left_indices)
        ).mean()

    assert (
        0.988 <= measure_pass_rate(0.9) < 0.999
        and measure_pass_rate(0.5) < 0.001
        and measure_pass_rate(-1.0) == 0
    )
    assert (
        sketches.of(np.pad(base_vectors[:100], ((0, 0), (0, 9))))
        == sketches.of(base_vectors[:100])
    ).all()


def test_only_vectors_with_similar_sketches_become_candidates(spark):
    rng = np.random.default_rng(10)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    matrix = np.concatenate(
        [base_vectors, rotate_vectors(rng, base_vectors[:20], 0.97)]
    )
    candidates_df = LatticeIndex.build(
        make_vectors_df(spark, enumerate(matrix.tolist()))
    ).suspects()
    assert_rows_equal(
        candidates_df.select("vec_id"), zip([*range(20), *range(2000, 2020)])
    )


def test_meets_recall_at_threshold_with_no_matches_below_it(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(3000, 64)))
    rotated_vectors = (
        rotate_vectors(rng, base_vectors, np.repeat([0.9001, 0.8999], 1500)[:, None])
        * 7
    )
    result_rows = find_near_duplicate_vectors(
        make_vectors_df(
            spark, enumerate([*base_vectors.tolist(), *rotated_vectors.tolist()])
        )
    ).collect()
    n_links = np.array([row.n_links for row in sorted(result_rows)]).reshape(2, 2, 1500)
    assert (
        n_links[:, 0].mean() >= 0.98 and n_links.max() == 1 and not n_links[:, 1].any()
    )


@pytest.mark.parametrize("options", [{}, {"part_rows": 25, "sample_rows": 150}])
def test_links_and_components_match_brute_force(spark, options, monkeypatch):
    angles = np.arange(12) * 0.25
    chain = np.pad(np.column_stack((np.cos(angles), np.sin(angles))), ((0, 0), (0, 30)))
    random_vectors = np.random.default_rng(3).normal(size=(200, 32))
    groups = [
        family(4, 300, 0.99),
        family(4, 60, 0.93),
        family(5, 80, 0.95),
        chain,
        random_vectors,
        *[random_vectors[:2]] * 100,
    ]
    matrix = np.concatenate([*groups, *[groups[1][:1]] * 30])
    rows = list(
        zip(np.random.default_rng(6).permutation(len(matrix)).tolist(), matrix.tolist())
    )
    if options:
        monkeypatch.setattr("shelfindex.llm.embedding_dedup._PASS_BYTES", 4 << 20)
    assert_rows_equal(
        find_near_duplicate_vectors(
            make_vectors_df(spark, rows), recall=1 - 1e-7, **options
        ),
        brute_force_dedup(rows),
    )


def test_comparisons_scale_linearly_with_near_duplicate_cluster_size(spark):
    def count_comparisons(cluster_size: int) -> int:
        matrix = np.concatenate(
            [
                family(7, cluster_size, 0.995),
                np.random.default_rng(8).normal(size=(300, 32)),
            ]
        )
        index = LatticeIndex.build(
            make_vectors_df(spark, enumerate(matrix.tolist())), part_rows=100
        )
        group_sizes = [
            row["count"]
            for row in index.groups(range(3))
            .groupBy("cell", "low", "high")
            .count()
            .collect()
        ]
        assert max(group_sizes) < 250
        return sum(size**2 for size in group_sizes)

    assert count_comparisons(8000) < 5 * count_comparisons(2000)


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2, 100), (None, [1.0]), (None, [1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    # The first pair has a cosine similarity of exactly 0.9. Duplicate id 5 merges two directions into one component.
    rows += [
        (1, [1.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [0.0, 1e300]),
        (5, [0.0, 1e-300]),
    ]
    rows += [*[(5, [0.0, 0.0, -1.0])] * 2, (6, [0.0, 0.0, -1.0, 0.0])]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (5, 1, 3, False)]
    expected += [*[(5, 2, 3, False)] * 2, (6, 2, 3, False)]
    assert_rows_equal(
        find_near_duplicate_vectors(make_vectors_df(spark, rows), recall=1 - 1e-7),
        expected,
    )


def test_dedup_preserves_full_rows_and_handles_empty_input(spark):
    input_df = make_vectors_df(
        spark, [(2, [1.0, 0.1]), (1, [1.0, 0.0]), (3, None)], "float"
    )
    assert_rows_equal(
        drop_near_duplicate_vectors(input_df), input_df.filter("vec_id != 2")
    )
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_rows_equal(
        queries.near_duplicate_vectors(spark, sample_dir), brute_force_dedup(rows)
    )
