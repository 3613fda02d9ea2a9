"""A column of the token-group matrix: a small group of similar token sets, their union, and similarity checks on them.

Similarity thresholds are integer percentages, so every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfindex.llm.arrays import (
    sizes_to_bounds,
    segment_indices,
    concat_ranges,
    run_bounds,
)
from shelfindex.llm.components import local_connected_components

STORED_FIELDS = "members binary, tokens binary, columns binary"
MEMBER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("label", "<i8"), ("size", "<i8"), ("n_shared", "<i8")]
)

_TILE_CELLS = 1 << 21
# Token combinations are only worthwhile up to these average counts of template values per set prefix and shared per pair.
_MAX_VALUES_PER_SET = 512
_MAX_VALUES_PER_PAIR = 8


def is_similar(overlap: np.ndarray, size_sum: np.ndarray, percent: int) -> np.ndarray:
    """Return whether two sets with the given overlap and combined size meet the Jaccard threshold."""
    return 100 * overlap >= percent * (size_sum - overlap)


class SimilarPairs(NamedTuple):
    """Similar pairs as member indices into two groups, with their intersection sizes."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


class TokenSetGroup(NamedTuple):
    """A group of token sets. ``tokens`` is their sorted union; ``columns`` holds each member's indices into it, rarest first.

    Tokens unique to one document are omitted and only count toward that member's ``size``.
    A member's ``label`` is the smallest ``doc_id`` in its connected component within the group.
    """

    members: np.ndarray
    tokens: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[dict], percent: int) -> TokenSetGroup:
        """Build a group from rows with ``doc_id``, ``n_shingles`` and ``shared`` (shared tokens, rarest first)."""
        sets = sorted(sets, key=lambda row: row["doc_id"])
        shared = [np.frombuffer(row["shared"], np.uint64) for row in sets]
        members = np.array(
            [
                (row["doc_id"], 0, row["n_shingles"], len(doc_tokens))
                for row, doc_tokens in zip(sets, shared)
            ],
            MEMBER_DTYPE,
        )
        tokens, columns = np.unique(np.concatenate(shared), return_inverse=True)
        group = cls(members, tokens, columns.astype(np.uint32))
        pairs = group.links_within(percent)
        members["label"] = members["doc_id"][
            local_connected_components(len(members), pairs.left, pairs.right)
        ]
        return group

    @classmethod
    def from_stored(cls, serialized: dict) -> TokenSetGroup:
        dtypes = (MEMBER_DTYPE, np.uint64, np.uint32)
        return cls(
            *(
                np.frombuffer(serialized[name], dtype)
                for name, dtype in zip(cls._fields, dtypes)
            )
        )

    def stored(self) -> dict:
        return {name: values.tobytes() for name, values in self._asdict().items()}

    def postings(self, percent: int) -> dict[str, np.ndarray]:
        """Return the group's inverted index entries, built from its members' prefix (rarest) tokens.

        The rarest token shared by two similar sets must be in the prefix of both. Per token and label,
        ``size`` is the minimum set size and ``reach`` is the size of the largest set that could match.
        ``is_value`` flags tokens that occur in only a small fraction of the members.
        """
        member = np.repeat(self.members, self.members["n_shared"])
        remaining = self.remaining()
        prefix_idx = np.flatnonzero(100 * remaining >= percent * member["size"])
        prefix_idx = prefix_idx[
            np.lexsort((member["label"][prefix_idx], self.columns[prefix_idx]))
        ]
        member = member[prefix_idx]
        columns = self.columns[prefix_idx]
        starts = run_bounds(columns, member["label"])[:-1]
        return {
            "token": self.tokens[columns[starts]].view(np.int64),
            "label": member["label"][starts],
            "size": np.minimum.reduceat(member["size"], starts),
            "reach": np.maximum.reduceat(
                remaining[prefix_idx] * (100 + percent) // percent - member["size"],
                starts,
            ),
            "is_value": self._values(columns)[columns[starts]],
        }

    def remaining(self) -> np.ndarray:
        """Return, for each entry of ``columns``, its member's token count from that entry onward."""
        n_shared = self.members["n_shared"]
        return np.repeat(n_shared, n_shared) - concat_ranges(
            np.zeros_like(n_shared), n_shared
        )

    def sets(self) -> list[dict]:
        """Reconstruct the rows passed to :meth:`of`, in member order."""
        shared = np.split(
            self.tokens[self.columns], np.cumsum(self.members["n_shared"])[:-1]
        )
        members = zip(
            self.members["doc_id"].tolist(), self.members["size"].tolist(), shared
        )
        return [
            {"doc_id": doc_id, "n_shingles": size, "shared": doc_tokens.tobytes()}
            for doc_id, size, doc_tokens in members
        ]

    def links_within(self, percent: int) -> SimilarPairs:
        """Return each similar pair within the group once."""
        all_members = np.arange(len(self.members))
        is_shared = np.bincount(self.columns) > 1
        pairs = _compute_intersections(
            self, all_members, is_shared, self, all_members, is_shared, percent
        )
        return SimilarPairs(*(values[pairs.left < pairs.right] for values in pairs))

    def links_to(self, other: TokenSetGroup, percent: int) -> SimilarPairs:
        """Return similar pairs between two groups, comparing only sets that overlap enough with the other group's union."""
        positions = np.minimum(
            np.searchsorted(other.tokens, self.tokens), len(other.tokens) - 1
        )
        in_other = other.tokens[positions] == self.tokens
        in_self = np.zeros(len(other.tokens), bool)
        in_self[positions[in_other]] = True
        left_members = self._qualifying(in_other, other, percent)
        right_members = other._qualifying(in_self, self, percent)
        if not (len(left_members) and len(right_members)):
            return SimilarPairs(*np.empty((3, 0), np.int64))
        return _compute_intersections(
            self, left_members, in_other, other, right_members, in_self, percent
        )

    def _values(self, prefix_columns: np.ndarray) -> np.ndarray:
        """Return a mask of likely template values: tokens that occur in at most a quarter of the members.

        Nothing is flagged if most members are connected. Such a group is part of a near-duplicate cluster, linked via hubs.
        """
        n_sets = len(self.members)
        n_labels = np.count_nonzero(self.members["label"] == self.members["doc_id"])
        is_value = (4 * np.bincount(self.columns) <= n_sets) & (2 * n_labels > n_sets)
        value_counts = np.bincount(prefix_columns[is_value[prefix_columns]])
        within_limit = value_counts.sum() <= _MAX_VALUES_PER_SET * n_sets
        return (
            is_value
            & within_limit
            & (
                value_counts @ (value_counts - 1)
                <= _MAX_VALUES_PER_PAIR * n_sets * (n_sets - 1)
            )
        )

    def _qualifying(
        self, in_other: np.ndarray, other: TokenSetGroup, percent: int
    ) -> np.ndarray:
        """Return candidate member indices, using overlap with the other group's union as an upper bound on pairwise overlap."""
        starts = sizes_to_bounds(self.members["n_shared"])[:-1]
        max_overlap = np.add.reduceat(in_other[self.columns], starts, dtype=np.int64)
        other_size = np.maximum(max_overlap, other.members["size"].min())
        return np.flatnonzero(
            is_similar(max_overlap, self.members["size"] + other_size, percent)
        )

    def _incidence(self, member_indices: np.ndarray, tile: np.ndarray) -> np.ndarray:
        """Build the binary incidence matrix of the given members and the tile's tokens."""
        token_to_column = np.full(len(self.tokens), len(tile))
        token_to_column[tile] = np.arange(len(tile))
        matrix = np.zeros((len(self.members), len(tile) + 1), np.float32)
        matrix[
            segment_indices(sizes_to_bounds(self.members["n_shared"])),
            token_to_column[self.columns],
        ] = 1
        return matrix[member_indices, :-1]


def _compute_intersections(
    left: TokenSetGroup,
    left_members: np.ndarray,
    left_common: np.ndarray,
    right: TokenSetGroup,
    right_members: np.ndarray,
    right_common: np.ndarray,
    percent: int,
) -> SimilarPairs:
    """Return similar pairs among the given members, computing exact overlaps by tiled matrix products over common tokens."""
    left_tokens = np.flatnonzero(left_common)
    right_tokens = np.flatnonzero(right_common)
    overlap = np.zeros((len(left_members), len(right_members)), np.int64)
    tile_width = max(_TILE_CELLS // max(len(left.members), len(right.members)), 1)
    for start in range(0, len(left_tokens), tile_width):
        left_matrix = left._incidence(
            left_members, left_tokens[start : start + tile_width]
        )
        right_matrix = right._incidence(
            right_members, right_tokens[start : start + tile_width]
        )
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)
    size_sum = np.add.outer(
        left.members["size"][left_members], right.members["size"][right_members]
    )
    row, column = np.nonzero(is_similar(overlap, size_sum, percent))
    return SimilarPairs(left_members[row], right_members[column], overlap[row, column])
