"""Lossless counting quotient filters for n-grams of word ids (based on Pandey et al., 2017).

An n-gram's ids are packed into a key, which is permuted to distribute keys uniformly. The key's leading bits, its
*quotient*, are implied by its position in the filter. The other bits are stored as its *remainder*. Because the
permutation is invertible, n-grams never collide and each can be recovered from the filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfindex.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    mix,
    segment_indices,
    concat_ranges,
    run_bounds,
)

# The multipliers are odd, so they are invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class KeyLayout:
    """Bit layout that packs ``width`` ids of ``id_bits`` bits each into a key, stored as a row of 64-bit limbs."""

    width: int
    id_bits: int

    @property
    def limb_bits(self) -> tuple[int, ...]:
        return tuple(len(columns) * self.id_bits for columns in self._limb_columns())

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Pack rows of ids into keys and permute them so that the first limb depends on every id."""
        keys = np.zeros((len(ngrams), len(self.limb_bits)), np.uint64, order="F")
        for limb, columns in zip(keys.T, self._limb_columns()):
            for column in columns:
                limb <<= self.id_bits
                limb |= ngrams[:, column]
        first_limb, mask, shift = self._head(keys)
        first_limb ^= _hash_limbs(keys[:, 1:])
        for multiplier in _MULTIPLIERS:
            first_limb *= multiplier
            first_limb &= mask
            first_limb ^= first_limb >> shift
        return keys

    def ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys back into rows of ids. This is the inverse of :meth:`keys`."""
        keys, ngrams = keys.copy(), np.empty((len(keys), self.width), np.uint64)
        first_limb, mask, shift = self._head(keys)
        for multiplier in reversed(_MULTIPLIERS):
            first_limb ^= first_limb >> shift
            first_limb *= pow(multiplier, -1, 1 << 64)
            first_limb &= mask
        first_limb ^= _hash_limbs(keys[:, 1:])
        for limb, columns in zip(keys.T, self._limb_columns()):
            for column in reversed(columns):
                ngrams[:, column] = limb & (1 << self.id_bits) - 1
                limb >>= self.id_bits
        return ngrams

    def _limb_columns(self) -> list[range]:
        columns = range(self.width)
        ids_per_limb = 64 // self.id_bits
        return [
            columns[start : start + ids_per_limb] for start in columns[::ids_per_limb]
        ]

    def _head(self, keys: np.ndarray) -> tuple[np.ndarray, int, int]:
        """Return the first limb, its bit mask, and a shift that makes the xorshift step its own inverse."""
        return keys[:, 0], (1 << self.limb_bits[0]) - 1, (self.limb_bits[0] + 1) // 2


class CountingFilter(NamedTuple):
    """Counting quotient filter that stores distinct keys in order, so filters merge like sorted lists.

    ``occupied`` has one bit per quotient and ``run_ends`` one per entry: the n-th occupied quotient maps to the
    n-th run of ``remainders``. Filters are bulk-loaded from sorted keys, so they have no empty slots. A count of 1
    uses only its flag bit in ``repeated``; larger counts are stored as varints in ``counters``.
    """

    limb_bits: tuple[int, ...]
    n_entries: int
    occupied: np.ndarray
    run_ends: np.ndarray
    repeated: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        limb_bits: Sequence[int],
        counts: np.ndarray | None = None,
    ) -> CountingFilter:
        """Build a filter from unsorted keys, counting each occurrence once or weighting it by ``counts``."""
        if counts is None and keys.shape[1] == 1:
            keys = np.sort(keys, axis=0)
        else:
            order = (
                np.argsort(keys[:, 0], kind="stable")
                if keys.shape[1] == 1
                else np.lexsort(keys.T[::-1])
            )
            keys = keys[order]
            counts = None if counts is None else counts[order]
        runs = run_bounds(*keys.T)
        return cls._of_sorted(
            keys[runs[:-1]],
            np.diff(runs if counts is None else sizes_to_bounds(counts)[runs]),
            limb_bits,
        )

    @classmethod
    def merged(cls, filters: Sequence[CountingFilter]) -> CountingFilter:
        """Merge filters by summing counts per key. They must share a key layout but may differ in size."""
        keys, counts = map(
            np.concatenate,
            zip(*(counting_filter.entries() for counting_filter in filters)),
        )
        return cls.of(keys, filters[0].limb_bits, counts)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys in ascending order, with their counts."""
        remainder_bits = _remainder_bits(self.n_entries, self.limb_bits)
        keys = np.zeros((self.n_entries, len(self.limb_bits)), "<u8")
        byte_indices = _used_bytes(remainder_bits)
        keys.view(np.uint8)[:, byte_indices] = self.remainders.reshape(
            self.n_entries, len(byte_indices)
        )
        run_sizes = np.diff(_set_bit_positions(self.run_ends), prepend=-1)
        keys[:, 0] |= (
            np.repeat(_set_bit_positions(self.occupied).astype(np.uint64), run_sizes)
            << remainder_bits[0]
        )
        counts = np.ones(self.n_entries, np.int64)
        counts[_set_bit_positions(self.repeated)] = _decode_varints(self.counters)
        return keys, counts

    def split(self, n_bits: int) -> Iterable[tuple[int, CountingFilter]]:
        """Yield ``(prefix, filter)`` for each distinct ``n_bits``-bit key prefix, stripping it from the keys."""
        keys, counts = self.entries()
        limb_bits = (self.limb_bits[0] - n_bits, *self.limb_bits[1:])
        prefixes = keys[:, 0] >> limb_bits[0]
        keys[:, 0] &= (1 << limb_bits[0]) - 1
        bounds = run_bounds(prefixes).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield int(prefixes[start]), self._of_sorted(
                keys[start:end], counts[start:end], limb_bits
            )

    def to_bytes(self) -> bytes:
        return b"".join(
            [
                self.n_entries.to_bytes(4, "little"),
                *(array.tobytes() for array in self[2:]),
            ]
        )

    @classmethod
    def from_bytes(cls, serialized: bytes, limb_bits: Sequence[int]) -> CountingFilter:
        n_entries = int.from_bytes(serialized[:4], "little")
        remainder_bits = _remainder_bits(n_entries, limb_bits)
        bitmap_sizes = [
            (n_flags + 7) // 8
            for n_flags in (1 << limb_bits[0] - remainder_bits[0], n_entries, n_entries)
        ]
        offsets = np.cumsum(
            [*bitmap_sizes, n_entries * len(_used_bytes(remainder_bits))]
        )
        return cls(
            tuple(limb_bits),
            n_entries,
            *np.split(np.frombuffer(serialized, np.uint8, offset=4), offsets),
        )

    @classmethod
    def _of_sorted(
        cls, keys: np.ndarray, counts: np.ndarray, limb_bits: Sequence[int]
    ) -> CountingFilter:
        remainder_bits = _remainder_bits(len(keys), limb_bits)
        remainders = np.array(keys, "<u8", order="C")
        quotients = (keys[:, 0] >> remainder_bits[0]).astype(np.int64)
        remainders[:, 0] &= (1 << remainder_bits[0]) - 1
        occupied = np.zeros(1 << limb_bits[0] - remainder_bits[0], bool)
        occupied[quotients] = True
        bitmaps = map(
            np.packbits, (occupied, np.roll(run_start_mask(quotients), -1), counts > 1)
        )
        packed_remainders = remainders.view(np.uint8)[
            :, _used_bytes(remainder_bits)
        ].ravel()
        return cls(
            tuple(limb_bits),
            len(keys),
            *bitmaps,
            packed_remainders,
            _encode_varints(counts[counts > 1]),
        )


def _remainder_bits(n_entries: int, limb_bits: Sequence[int]) -> tuple[int, ...]:
    """Return the number of remainder bits per limb, sized for one to two quotient values per entry."""
    return max(limb_bits[0] - max(n_entries, 1).bit_length(), 0), *limb_bits[1:]


def _used_bytes(limb_bits: Sequence[int]) -> list[int]:
    return [
        8 * limb + byte
        for limb, n_bits in enumerate(limb_bits)
        for byte in range((n_bits + 7) // 8)
    ]


def _set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap).view(bool))


def _hash_limbs(limbs: np.ndarray) -> np.ndarray:
    digest = np.zeros(len(limbs), np.uint64)
    for limb in limbs.T:
        digest = mix(digest ^ limb)
    return digest


def _encode_varints(counts: np.ndarray) -> np.ndarray:
    """Encode counts as little-endian base-128 varints, with the high bit marking each value's last byte."""
    sizes = np.searchsorted(1 << 7 * np.arange(9), counts, "right")
    encoded = (
        np.repeat(counts, sizes) >> 7 * concat_ranges(np.zeros_like(sizes), sizes)
        & 0x7F
    ).astype(np.uint8)
    encoded[np.cumsum(sizes) - 1] |= 0x80
    return encoded


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    bounds = np.append(0, np.flatnonzero(encoded & 0x80) + 1)
    byte_offsets = np.arange(len(encoded)) - bounds[segment_indices(bounds)]
    return np.add.reduceat(
        (encoded & 0x7F).astype(np.int64) << 7 * byte_offsets, bounds[:-1]
    )
