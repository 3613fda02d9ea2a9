"""Locality-sensitive hashing (LSH) for cosine similarity using the E8 lattice.

Each hash table randomly projects a unit vector into a few 8-dimensional blocks and quantizes each block to
its nearest E8 point. Together these points identify the vector's *home* cell. Its *probes* are the adjacent cells
across the nearest facets. Two vectors *collide* in a table when either home cell is the other's home or a probe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from shelfindex.llm.arrays import mix

# The 240 shortest vectors of E8: the offsets from any lattice point to the cells that share a facet with its own.
_AXES = np.eye(8)
NEIGHBOURS = np.array(
    [
        a * _AXES[i] + b * _AXES[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    + [coords for coords in product((0.5, -0.5), repeat=8) if sum(coords) % 2 == 0]
)

# Typical difference per projected coordinate between two vectors at the threshold; a cell is about 1 wide.
_SPREAD = 0.15
_MIN_DISTANCE = 0.01
_MAX_BLOCKS = 12
_TRIALS = 2000
# Replicating a vector to one more cell costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 256
# Sums and products of values on this grid are exact, so a vector hashes to the same cells on every machine.
_GRID_STEP = 2.0**-16
_CHUNK_ROWS = 512


def nearest_points(blocks: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each block: the closer of the integer and half-integer candidates."""
    int_points = _nearest_with_even_sum(blocks)
    half_points = _nearest_with_even_sum(blocks - 0.5) + 0.5
    is_int_closer = np.square(blocks - int_points).sum(-1) <= np.square(
        blocks - half_points
    ).sum(-1)
    return np.where(is_int_closer[..., None], int_points, half_points)


def _nearest_with_even_sum(blocks: np.ndarray) -> np.ndarray:
    """Round all coordinates; if the sum is odd, flip the rounding with the largest error (Conway and Sloane, 1982)."""
    points = np.rint(blocks)
    errors = blocks - points
    is_max_error = np.abs(errors).argmax(-1)[..., None] == np.arange(8)
    return points + is_max_error * np.copysign(
        points.sum(-1, keepdims=True) % 2, errors
    )


def cell_keys(blocks: np.ndarray, n_probes: int, salt: int = 0) -> np.ndarray:
    """Return the home cell key and then the probe keys, nearest first, for each row of projected blocks."""
    n_rows, n_blocks, _ = blocks.shape
    points = nearest_points(blocks)
    # A key is a random linear combination of the doubled coordinates, so each neighbour is at a constant key offset.
    weights = (
        mix(np.arange(8 * n_blocks, dtype=np.uint64))
        .view(np.int64)
        .reshape(n_blocks, 8)
    )
    key_offsets = (weights @ (2 * NEIGHBOURS).astype(np.int64).T).ravel()
    keys = [((2 * points).astype(np.int64) * weights).sum((1, 2)) + salt]
    probe_scores = ((blocks - points).reshape(-1, 8) @ NEIGHBOURS.T).reshape(
        n_rows, len(key_offsets)
    )
    for _ in range(n_probes):
        nearest = probe_scores.argmax(1)
        probe_scores[np.arange(n_rows), nearest] = -np.inf
        keys.append(keys[0] + key_offsets[nearest])
    return np.column_stack(keys)


def cells_collide(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Check, for each pair of :func:`cell_keys` rows, whether either home cell is among the other row's cells."""
    return (cells[:, :1] == other_cells).any(1) | (other_cells[:, :1] == cells).any(1)


@dataclass(frozen=True)
class LatticeHashTables:
    """Independent hash tables derived from a seed, so only these parameters need to be sent to tasks."""

    n_tables: int
    n_blocks: int
    n_probes: int
    scale: float
    seed: int

    @classmethod
    def tuned(
        cls,
        threshold: float,
        recall: float,
        cosines: np.ndarray,
        n_pairs: np.ndarray,
        n_probes: int,
        seed: int,
    ) -> LatticeHashTables:
        """Return the cheapest tables in which vectors at the ``threshold`` cosine collide with probability ``recall``.

        A typical vector has ``n_pairs[i]`` unrelated vectors at ``cosines[i]``. More blocks reduce false positives
        but require more tables. Collision rates depend only on distance and are estimated by Monte Carlo simulation.
        """
        rng = np.random.default_rng(seed)
        scale = _SPREAD / max(_cosine_to_distance(threshold), _MIN_DISTANCE)

        def estimate_collision_rate(
            cosine: float, n_blocks: int, n_probes: int
        ) -> float:
            samples = rng.uniform(0, 2, (_TRIALS, n_blocks, 8))
            perturbed = samples + rng.normal(
                0, scale * _cosine_to_distance(cosine), samples.shape
            )
            return cells_collide(
                cell_keys(samples, n_probes), cell_keys(perturbed, n_probes)
            ).mean()

        block_rates = np.array(
            [estimate_collision_rate(cosine, 1, 0) for cosine in cosines]
        )
        best = (math.inf,)
        for n_blocks in range(1, _MAX_BLOCKS + 1):
            n_collisions = (
                estimate_collision_rate(threshold, n_blocks, n_probes) * _TRIALS
            )
            rate_lower_bound = max(n_collisions - math.sqrt(n_collisions), 1) / _TRIALS
            n_tables = math.ceil(math.log1p(-recall) / math.log1p(-rate_lower_bound))
            cost = n_tables * (_COMPARISONS_PER_COPY + n_pairs @ block_rates**n_blocks)
            if cost >= best[0]:
                break
            best = (cost, n_tables, n_blocks)
        return cls(*best[1:], n_probes, scale, seed)

    def cells(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the :func:`cell_keys` of unit vectors in one table. Trailing zero components have no effect."""
        rng = np.random.default_rng([self.seed, table_index])
        offsets = _snap_to_grid(rng.uniform(0, 2, 8 * self.n_blocks))
        projection = _snap_to_grid(
            rng.normal(0, self.scale, (unit_vectors.shape[1], 8 * self.n_blocks))
        )
        blocks = (_snap_to_grid(unit_vectors) @ projection + offsets).reshape(
            len(unit_vectors), self.n_blocks, 8
        )
        chunks = np.array_split(blocks, len(blocks) // _CHUNK_ROWS + 1)
        return np.concatenate(
            [cell_keys(chunk, self.n_probes, salt=table_index) for chunk in chunks]
        )


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID_STEP) * _GRID_STEP
