"""Random-hyperplane (SimHash) sketches of vectors, used to prune most dissimilar pairs (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit with probability
angle / pi, so the Hamming distance between their sketches is binomial, regardless of dimension or magnitude.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

N_BITS = 256
N_WORDS = N_BITS // 64

# Allow for rounding error between parallel vectors.
_MIN_ANGLE = 0.01
_HYPERPLANE_STREAM = 1 << 20


@dataclass(frozen=True)
class SignSketches:
    """Computes and compares sign sketches using hyperplanes derived from ``seed``.

    Two sketches are *close* if their Hamming distance is at most ``most_differences``.
    """

    most_differences: int
    seed: int

    @classmethod
    def tuned(cls, threshold: float, miss_rate: float, seed: int) -> SignSketches:
        """Choose the lowest Hamming cutoff with a false negative rate <= ``miss_rate`` at cosine ``threshold``."""
        p_mismatch = max(math.acos(threshold), _MIN_ANGLE) / math.pi
        distance_pmf = [
            math.comb(N_BITS, n) * p_mismatch**n * (1 - p_mismatch) ** (N_BITS - n)
            for n in range(N_BITS + 1)
        ]
        return cls(
            next(
                n for n in range(N_BITS + 1) if sum(distance_pmf[n + 1 :]) <= miss_rate
            ),
            seed,
        )

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one sketch of ``N_WORDS`` 64-bit words per vector. Trailing zero padding does not affect it."""
        normals = np.random.default_rng([self.seed, _HYPERPLANE_STREAM]).normal(
            size=(unit_vectors.shape[1], N_BITS)
        )
        return np.packbits(unit_vectors @ normals > 0, axis=1).view(np.uint64)

    def are_close(
        self, sketch_words: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs whose sketches are close. ``sketch_words`` has one sketch per column."""
        hamming_distances = sum(
            (np.bitwise_count(word[left] ^ word[right]) for word in sketch_words),
            np.uint16(0),
        )
        return hamming_distances <= self.most_differences
