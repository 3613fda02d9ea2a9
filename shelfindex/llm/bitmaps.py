"""A size-bounded bitmap (single-hash Bloom filter) that rejects most absent keys, with no false negatives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BITS_PER_KEY = 32
MAX_BITS = 1 << 28


def build_key_bitmap(keys: DataFrame, n_keys: int) -> np.ndarray:
    """Build a bitmap of the 64-bit hashes in column ``key``. Each hash's halves are XORed because one may be 0."""
    n_bits = min(max(1 << (n_keys * BITS_PER_KEY).bit_length(), 64), MAX_BITS)
    bits_df = keys.selectExpr(f"(key ^ shiftright(key, 32)) & {n_bits - 1} AS bit")
    words = bits_df.groupBy(expr("int(bit div 64) AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    words = words.toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[words["cell"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def might_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the signed keys that may be present in a bitmap from :func:`build_key_bitmap`."""
    bit_indices = (keys ^ keys >> 32) & (64 * len(bitmap) - 1)
    return (bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
