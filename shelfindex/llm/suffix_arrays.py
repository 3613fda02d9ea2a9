"""Suffix array construction, LCP arrays and sorted-run merging for shard-sized byte buffers."""

from __future__ import annotations

import numpy as np

from shelfindex.llm.arrays import run_start_mask, sliding_uint64, run_bounds

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = (1 << 21) - 1

# An odd length avoids cache line conflicts between lanes.
_LANE_LENGTH = 61


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are first sorted by as many symbols as fit in a machine word. Each round then doubles the
    sorted depth, re-sorting only the tied groups by the rank of the suffix ``depth`` positions ahead.
    """
    n_bytes, bits = len(data), len(data).bit_length()
    keys, depth = _pack_leading_symbols(data, 63 - bits)
    suffix_order = np.empty(n_bytes, np.int64)
    rank = np.zeros(n_bytes + 1, np.int32)
    suffixes = np.arange(n_bytes)
    slots = np.arange(1, n_bytes + 1, dtype=np.int32)
    while len(suffixes):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        np.bitwise_and(keys, (1 << bits) - 1, out=suffixes)
        keys >>= bits
        is_group_start = run_start_mask(keys)
        # A group's rank is its first slot, 1-based because rank 0 is reserved for the empty suffix.
        rank[suffixes] = group_rank = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        suffixes = suffixes.take(tied)
        slots = slots.take(tied)
        keys = group_rank.take(tied).astype(np.int64)
        keys <<= bits
        keys |= rank[depth:].take(suffixes)
        depth *= 2
    suffix_order[rank[:-1] - 1] = np.arange(n_bytes)
    return suffix_order


def lcp_array(data: np.ndarray, suffix_order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``limit``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one byte per position, so each
    comparison resumes from there. The text is split into short lanes that are processed in lockstep.
    """
    n_bytes = len(data)
    words = sliding_uint64(data).copy()
    lane_starts = np.arange(0, n_bytes, _LANE_LENGTH)
    predecessors = np.full(len(lane_starts) * _LANE_LENGTH, n_bytes, np.int32)
    predecessors[suffix_order[1:]] = suffix_order[:-1]

    def count_matching_bytes(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
        difference = words.take(left_pos, mode="clip") ^ words.take(
            right_pos, mode="clip"
        )
        return np.bitwise_count((difference - np.uint64(1)) & ~difference) >> 3

    lengths = np.empty((_LANE_LENGTH, len(lane_starts)), np.min_scalar_type(limit))
    lcp = np.zeros(len(lane_starts), np.int64)
    for step, pred_pos in enumerate(predecessors.reshape(-1, _LANE_LENGTH).T.copy()):
        pos = lane_starts + step
        lcp = np.maximum(lcp - 1, 0)
        n_matched = count_matching_bytes(pos + lcp, pred_pos + lcp)
        lcp += n_matched
        lanes = np.flatnonzero(n_matched == 8)
        while len(lanes := lanes[lcp[lanes] < limit]):
            n_matched = count_matching_bytes(
                pos[lanes] + lcp[lanes], pred_pos[lanes] + lcp[lanes]
            )
            lcp[lanes] += n_matched
            lanes = lanes[n_matched == 8]
        lengths[step] = lcp = np.minimum(
            lcp, np.minimum(n_bytes - np.maximum(pos, pred_pos), limit)
        )
    return lengths.T.ravel().take(suffix_order)


def merge_runs(
    strings: np.ndarray, run_ids: np.ndarray, group_keys: np.ndarray
) -> np.ndarray:
    """Map each row of a byte matrix to the index of a representative for all identical rows in its group.

    Rows must form strictly ascending runs, numbered consecutively by ``run_ids``; a group is a
    contiguous range of runs. Adjacent runs are merged by binary search, level by level, until one
    remains per group. Keys are prefixed with a pair ID so one search handles all pairs in a level.
    """
    key_records = np.empty(
        len(strings), [("pair", ">u4"), ("string", np.uint8, strings.shape[1])]
    )
    key_records["string"] = strings
    keys = key_records.view(f"S{key_records.itemsize}")
    bounds = run_bounds(group_keys)
    first_run, last_run = (
        np.repeat(run_ids[endpoints], np.diff(bounds))
        for endpoints in (bounds[:-1], bounds[1:] - 1)
    )
    run_offset = run_ids - first_run
    max_run_offset = last_run - first_run

    rows = np.arange(len(strings))
    duplicates_by_level = []
    level = 0
    while len(rows := rows[max_run_offset.take(rows) >= 1 << level]):
        merged_run = run_offset.take(rows) >> level
        key_records["pair"][rows] = first_run.take(rows) + (merged_run >> 1)
        is_right = (merged_run & 1).astype(bool)
        left, right = rows[~is_right], rows[is_right]
        left_keys = keys.take(left)
        right_keys = keys.take(right)
        insert_pos = np.searchsorted(left_keys, right_keys)
        is_equal = left_keys.take(insert_pos, mode="clip") == right_keys
        duplicates_by_level.append((right[is_equal], left.take(insert_pos[is_equal])))
        rows = np.insert(left, insert_pos[~is_equal], right[~is_equal])
        level = level + 1

    representative = np.arange(len(strings))
    for duplicates, originals in reversed(duplicates_by_level):
        representative[duplicates] = representative[originals]
    return representative


def _pack_leading_symbols(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's leading symbols packed into ``bits`` bits, and the symbol count. Zero marks end of input."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = bits // symbol_bits
    symbols = np.append(codes.astype(np.int16).take(data), np.zeros(depth, np.int16))
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, depth
