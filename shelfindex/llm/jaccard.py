"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Count every shingle across the corpus. Prune documents with too many unique shingles to be similar to
   any other, and deduplicate identical shingle sets, using the smallest id as the representative.
2. Sort the remaining sets by MinHash and split them into small groups, each stored with its token union.
3. Store the token-group matrix as a sparse inverted index and probe it with each set's rarest tokens
   (prefix filtering) to find candidate groups. A set's overlap with a group's union is an upper bound on
   its overlap with any member, so only groups that pass this bound are verified exactly.
4. A token that occurs in a few sets of many groups, such as a template value, would make every pair of those
   groups a candidate. Regroup the sets containing it with :mod:`~shelfindex.llm.token_combinations`.

Text is tokenized on ASCII whitespace, with A-Z lower-cased. A text with fewer words than the shingle size
yields one shingle. A null or blank text yields none and matches nothing. Rows with a null ``doc_id`` are
never linked, and rows that share a ``doc_id`` are treated as linked. Shingles are compared by 64-bit
hash. Very long texts are tokenized a megabyte at a time, but the full set of hashes is held in memory,
which takes up to ten times the size of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    first,
    greatest,
    least,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfindex.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    sizes_to_bounds,
    distinct,
    iter_rows,
    from_binary_array,
    mix,
    segment_indices,
    to_batches,
    to_binary_array,
)
from shelfindex.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from shelfindex.llm.partitioning import (
    task_id_offset,
    join_lookup_table,
    spread,
    with_group_min_max,
    with_salt,
)
from shelfindex.llm.shards import Shards
from shelfindex.llm.token_combinations import combination_lists, find_candidate_members
from shelfindex.llm.token_groups import MEMBER_DTYPE, STORED_FIELDS, TokenSetGroup
from shelfindex.llm.words import NON_SPACE, iter_word_chunks
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import materialize, releasing_shuffles, scratch_scope

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
GROUP_SIZE = 256

_GROUP_TOKEN_BYTES = 2 << 20
_MAX_GROUPS_PER_VALUE = 8
# Below this many group collisions on template values, verifying the pairs is cheaper than regrouping.
_MIN_COLLISIONS = 10_000
_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_typical bigint, linkable boolean, fingerprint binary, min_hashes binary, "
    "topic bigint, shared binary"
)
_POSTING_SCHEMA = "group_id bigint, token bigint, label bigint, size bigint, reach bigint, is_value boolean"
_MEMBER_TOKEN_SCHEMA = "member struct<group_id: bigint, place: bigint>, size bigint, token bigint, remaining bigint"
_TOPIC_SET_SCHEMA = "topic bigint, doc_id bigint, n_shingles bigint, shared binary"
_GROUP_SCHEMA = f"group_id bigint, topic bigint, {STORED_FIELDS}"
_PAIR_SCHEMA = "doc_id bigint, other_id bigint, n_common bigint, n_union bigint"


def find_near_duplicate_components(documents: DataFrame, **options: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``options`` are passed to :meth:`TokenGroupMatrix.build`.
    """
    with releasing_shuffles(documents.sparkSession), scratch_scope(
        documents.sparkSession
    ) as retain:
        return retain(TokenGroupMatrix.build(documents, **options).components())


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the first row of each component, ordered by ``doc_id`` then text. Rows with a null id are all kept."""
    with scratch_scope(documents.sparkSession) as retain:
        components = find_near_duplicate_components(documents, **options).dropna()
        id_counts = components.groupBy("doc_id", "component_id").count()
        duplicates = retain(id_counts.where("doc_id != component_id OR count > 1"))
    unique_rows = documents.join(
        broadcast_if_small(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
    repeated_ids = duplicates.where("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unique_rows
    tied_rows = documents.join(
        broadcast_if_small(repeated_ids),
        documents["doc_id"] == duplicates["doc_id"],
        "left_semi",
    )
    first_row = min_by(struct(documents["*"]), struct("text")).alias("document")
    return unique_rows.union(
        tied_rows.groupBy("doc_id").agg(first_row).select("document.*")
    )


@dataclass(frozen=True)
class TokenGroupMatrix:
    """Materialized corpus index for finding similar pairs and their connected components."""

    sets: DataFrame
    groups: DataFrame
    postings: DataFrame
    percent: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = THRESHOLD_PERCENT,
        group_size: int = GROUP_SIZE,
        shard_bytes: int = SLICE_BYTES,
    ) -> TokenGroupMatrix:
        """Build the index from ``doc_id`` and ``text``. Sets match at a Jaccard similarity of ``percent`` or more.

        ``group_size`` and ``shard_bytes`` control how the work is partitioned and do not affect the result.
        """
        if not 0 < percent <= 100 or min(shingle_words, group_size) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words and group_size positive"
            )
        shards = Shards.of(
            spread(documents.select(col("doc_id").cast("bigint"), "text")), shard_bytes
        )
        count = partial(_count_shingles, shingle_words)
        summarize = partial(_summarize_sets, shingle_words, percent)
        sets = materialize(shards.visit_with_totals(count, summarize, _SET_SCHEMA))
        groups = materialize(_group_by_min_hash(sets, percent, group_size))
        postings = materialize(
            _find_multi_group_postings(materialize(_build_postings(groups, percent)))
        )
        if not postings.where(col("is_value")).isEmpty():
            groups, postings = _add_combination_groups(
                groups, postings, percent, group_size
            )
        return cls(sets, groups, postings, percent)

    def membership(self) -> DataFrame:
        """Map each duplicate's ``doc_id`` to ``representative_id``, the smallest id with an identical shingle set."""
        fingerprints = self.sets.where("linkable").select("doc_id", "fingerprint")
        fingerprints = with_group_min_max(
            fingerprints, "fingerprint", col("doc_id"), salt_by="doc_id"
        )
        return fingerprints.where("doc_id != least").select(
            "doc_id", col("least").alias("representative_id")
        )

    def similar_pairs(self) -> DataFrame:
        """Return all similar pairs of representatives (``doc_id <= other_id``), with ``n_common`` and ``n_union``."""
        candidates = _find_cross_component_pairs(
            self.postings.withColumn("component", col("group_id"))
        )
        pairs = self._load(
            materialize(candidates.union(self.groups.select("group_id", "group_id")))
        )
        return pairs.mapInArrow(
            partial(_emit_similar_pairs, self.percent), _PAIR_SCHEMA
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        Each group is first compared with one hub group per token, which connects most of a large near-duplicate
        cluster at linear cost. The remaining candidates are verified only if they are not already connected.
        """
        hub = col("hub")
        hub_pairs = self.postings.where(
            _passes_size_filter(struct("size", "reach"), hub)
        )
        hub_pairs = materialize(
            _distinct_pairs(hub_pairs, col("group_id"), hub["group_id"])
        )
        hub_components = connected_components(self._label_links(hub_pairs))

        postings = self.postings.join(
            broadcast_if_small(hub_components), col("label") == col("node"), "left"
        )
        candidates = _find_cross_component_pairs(
            postings.withColumn("component", coalesce("parent", "label"))
        )
        member_edges = self.groups.select("members").mapInArrow(
            _emit_member_edges, EDGE_SCHEMA
        )
        edges = hub_components.union(
            self._label_links(materialize(candidates.subtract(hub_pairs)))
        ).union(member_edges)
        roots = connected_components(edges.union(self.membership()))

        sets = self.sets.join(
            broadcast_if_small(roots), col("doc_id") == col("node"), "left"
        )
        return sets.select(
            "doc_id", "n_shingles", coalesce("parent", "doc_id").alias("component_id")
        )

    def _label_links(self, group_pairs: DataFrame) -> DataFrame:
        return self._load(group_pairs).mapInArrow(
            partial(_emit_label_edges, self.percent), EDGE_SCHEMA
        )

    def _load(self, group_pairs: DataFrame) -> DataFrame:
        """Join materialized id pairs to both groups' data. Hub groups are replicated per salt to avoid skew."""
        pairs = with_salt(group_pairs, "left_id", "right_id")
        salted_ids = pairs.select(
            "salt", explode(array("left_id", "right_id")).alias("group_id")
        ).distinct()
        replicas = self.groups.join(
            broadcast_if_small(salted_ids, bounded_by=group_pairs), "group_id"
        )
        for side in ("left", "right"):
            side_groups = replicas.select(
                "salt",
                col("group_id").alias(f"{side}_id"),
                struct(*TokenSetGroup._fields).alias(side),
            )
            pairs = pairs.join(side_groups.hint("merge"), ["salt", f"{side}_id"])
        return pairs


def _build_shingle_sets(
    shingle_words: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct shingles and its distinct (row index, shingle index) pairs as two arrays."""
    chunks = (
        chunk.words.shingles(shingle_words)
        for chunk in iter_word_chunks(
            TextBuffer.of(rows["text"]), NON_SPACE, shingle_words
        )
    )
    if len(rows) == 1:
        tokens = distinct(np.concatenate([distinct(hashes) for _, hashes, _ in chunks]))
        return (
            tokens,
            np.zeros(len(tokens), np.int32),
            np.arange(len(tokens), dtype=np.int32),
        )
    [(_, hashes, bounds)] = chunks
    tokens, token_idx = np.unique(hashes, return_inverse=True)
    pairs = distinct(segment_indices(bounds) << 32 | token_idx)
    return tokens, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(
    shingle_words: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    tokens, _, token_idx = _build_shingle_sets(shingle_words, rows)
    return tokens, np.bincount(token_idx)


def _summarize_sets(
    shingle_words: int,
    percent: int,
    _shard: int,
    rows: pa.RecordBatch,
    totals: np.ndarray,
) -> pa.Table:
    """Return each row's set size and fingerprint, plus its shared shingles (rarest first) if it has enough to match."""
    tokens, row_idx, token_idx = _build_shingle_sets(shingle_words, rows)
    hashes = (hash_fn(tokens[token_idx]) for hash_fn in (np.asarray, mix))
    is_shared = totals[token_idx] > 1
    sizes = np.bincount(row_idx, minlength=len(rows))
    n_shared = np.bincount(row_idx[is_shared], minlength=len(rows))
    has_id = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    linkable = has_id & (sizes > 0) & (100 * n_shared >= percent * sizes)
    shared_idx = np.flatnonzero(is_shared & linkable[row_idx])
    shared_idx = shared_idx[
        np.lexsort((totals[token_idx[shared_idx]], row_idx[shared_idx]))
    ]
    bounds = sizes_to_bounds(n_shared * linkable)
    typical_idx = shared_idx[_is_typical(totals[token_idx[shared_idx]], bounds)]

    hash_sums = np.zeros((2, len(rows)), np.uint64)
    min_hashes = np.full((2, len(rows)), np.iinfo(np.uint64).max)
    for values, hash_sum, min_hash in zip(hashes, hash_sums, min_hashes):
        np.add.at(hash_sum, row_idx, values)
        np.minimum.at(min_hash, row_idx[typical_idx], values[typical_idx])
    pair_bounds = 2 * np.arange(len(rows) + 1)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "n_typical": np.bincount(row_idx[typical_idx], minlength=len(rows)),
            "linkable": linkable,
            "fingerprint": to_binary_array(hash_sums.ravel("F"), pair_bounds),
            "min_hashes": to_binary_array(min_hashes.ravel("F"), pair_bounds),
            "topic": min_hashes[0].view(np.int64),
            "shared": to_binary_array(tokens[token_idx[shared_idx]], bounds),
        }
    )


def _is_typical(totals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag each set's sorted counts that reach half its median: cluster-wide shingles, not per-document edits."""
    medians = totals[np.repeat((bounds[:-1] + bounds[1:]) // 2, np.diff(bounds))]
    return totals >= medians // 2


def _group_by_min_hash(sets: DataFrame, percent: int, group_size: int) -> DataFrame:
    """Group distinct sets by their first MinHash value. Range partitioning splits hot keys.

    Within a large cluster, central sets are sorted by size and outliers by the size of the largest set
    they could match, which keeps each group's size bounds tight.
    """
    first_values = (
        first(name).alias(name)
        for name in ("n_shingles", "n_typical", "min_hashes", "topic", "shared")
    )
    distinct_sets = (
        sets.where("linkable")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), *first_values)
    )
    size = col("n_shingles")
    max_match_size = col("n_typical") * (100 + percent) / percent - size
    order = [
        "min_hashes",
        max_match_size >= size,
        least(max_match_size, size),
        "fingerprint",
    ]
    return _split_into_groups(distinct_sets, order, percent, group_size)


def _split_into_groups(
    sets: DataFrame, order: list[Column | str], percent: int, group_size: int
) -> DataFrame:
    """Sort sets so that rows with the same ``topic`` are adjacent, then chunk them into groups."""

    def build_groups(rows: Iterator[dict]) -> Iterator[dict]:
        for group_id, members in enumerate(
            _chunk_adjacent_sets(rows, group_size), task_id_offset()
        ):
            yield {
                "group_id": group_id,
                "topic": members[0]["topic"],
                **TokenSetGroup.of(members, percent).stored(),
            }

    return _map_rows(
        sets.repartitionByRange(*order).sortWithinPartitions(*order),
        build_groups,
        _GROUP_SCHEMA,
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: to_batches(func(iter_rows(batches)), arrow_schema), schema
    )


def _add_combination_groups(
    groups: DataFrame, postings: DataFrame, percent: int, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Add value-combination groups, whose postings replace the postings of scattered template values."""
    values = materialize(_find_scattered_values(postings))
    if (values.agg(F.sum(F.pow("n_groups", 2))).first()[0] or 0) < _MIN_COLLISIONS:
        return groups, postings
    flagged_postings = join_lookup_table(
        postings, values, "token", salt_by="group_id", how="left"
    )
    affected_groups = groups.join(
        flagged_postings.where("n_groups IS NOT NULL").select("group_id").distinct(),
        "group_id",
    )
    new_groups = materialize(
        _group_by_value_combination(
            materialize(affected_groups), values, percent, group_size
        )
    )
    other_postings = flagged_postings.where("n_groups IS NULL").drop("n_groups")
    return groups.union(new_groups), materialize(
        other_postings.unionByName(
            _find_multi_group_postings(
                materialize(_build_topic_postings(new_groups, percent))
            )
        )
    )


def _find_scattered_values(postings: DataFrame) -> DataFrame:
    """Return tokens flagged as template values in many groups and in most of their postings."""
    n_groups = count_distinct(when(col("is_value"), col("group_id"))).alias("n_groups")
    token_stats = postings.groupBy("token").agg(
        n_groups, avg(col("is_value").cast("int")).alias("share")
    )
    return token_stats.where(
        (col("n_groups") > _MAX_GROUPS_PER_VALUE) & (col("share") > 0.5)
    ).drop("share")


def _group_by_value_combination(
    groups: DataFrame, values: DataFrame, percent: int, group_size: int
) -> DataFrame:
    """Build additional groups, with negative ids, from candidate sets that share a combination of values."""

    def explode_member_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            group = TokenSetGroup.from_stored(row)
            member_idx = segment_indices(sizes_to_bounds(group.members["n_shared"]))
            member = pa.StructArray.from_arrays(
                [np.full(len(member_idx), row["group_id"]), member_idx],
                ["group_id", "place"],
            )
            size = group.members["size"][member_idx]
            token = group.tokens[group.columns].view(np.int64)
            yield pa.record_batch(
                {
                    "member": member,
                    "size": size,
                    "token": token,
                    "remaining": group.remaining(),
                }
            )

    def replicate_sets(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            sets = TokenSetGroup.from_stored(row).sets()
            yield from (
                {"topic": candidate["combination"], **sets[candidate["place"]]}
                for candidate in row["wanted"]
            )

    member_tokens = join_lookup_table(
        spread(groups).mapInArrow(explode_member_tokens, _MEMBER_TOKEN_SCHEMA),
        values.select("token"),
        "token",
        salt_by="member",
    )
    members = find_candidate_members(
        combination_lists(materialize(member_tokens), percent, group_size),
        percent,
        group_size,
    )
    candidates = members.groupBy("member.group_id").agg(
        collect_list(struct("combination", "member.place"))
    )
    replicas = materialize(
        _map_rows(
            groups.join(candidates.toDF("group_id", "wanted"), "group_id"),
            replicate_sets,
            _TOPIC_SET_SCHEMA,
        )
    )
    new_groups = _split_into_groups(
        replicas, ["topic", "n_shingles", "doc_id"], percent, group_size
    )
    return new_groups.withColumn("group_id", bitwise_not("group_id"))


def _build_topic_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Build postings keyed by ``topic``, so groups split from the same combination list become candidate pairs."""

    def emit_postings(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for _, label, size, n_shared in np.frombuffer(
                row["members"], MEMBER_DTYPE
            ).tolist():
                limits = {
                    "size": size,
                    "reach": n_shared * (100 + percent) // percent - size,
                }
                yield {
                    "group_id": row["group_id"],
                    "token": row["topic"],
                    "label": label,
                    **limits,
                }

    return _map_rows(
        groups.select("group_id", "topic", "members"), emit_postings, _POSTING_SCHEMA
    )


def _chunk_adjacent_sets(sets: Iterable[dict], group_size: int) -> Iterator[list[dict]]:
    members, n_bytes = [], 0
    for row in sets:
        is_full = (
            len(members) == group_size
            or n_bytes + len(row["shared"]) > _GROUP_TOKEN_BYTES
        )
        if members and (is_full or row["topic"] != members[0]["topic"]):
            yield members
            members, n_bytes = [], 0
        members.append(row)
        n_bytes += len(row["shared"])
    if members:
        yield members


def _build_postings(groups: DataFrame, percent: int) -> DataFrame:
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_batches = []
            for row in iter_rows([batch]):
                postings = TokenSetGroup.from_stored(row).postings(percent)
                group_ids = np.full(len(postings["token"]), row["group_id"])
                group_batches.append(
                    pa.record_batch({"group_id": group_ids, **postings})
                )
            yield pa.concat_batches(group_batches)

    return groups.mapInArrow(emit_postings, _POSTING_SCHEMA)


def _find_multi_group_postings(postings: DataFrame) -> DataFrame:
    """Return postings of tokens that span multiple groups, with ``hub``, the posting with the most size slack."""
    entry = struct(
        (col("reach") - col("size")).alias("room"), "group_id", "size", "reach"
    )
    entries = with_group_min_max(postings, "token", entry, salt_by="group_id")
    return (
        entries.where("least != greatest")
        .drop("least")
        .withColumnRenamed("greatest", "hub")
    )


def _find_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return group pairs in which sets with a different ``component`` share a prefix token and pass the size filter.

    Entries are first matched in aggregate per ``side``, then individually if they pass the size filter for a
    matching side. This avoids enumerating pairs within a large component, or with its outliers that cannot match.
    """
    entries = materialize(_summarize_postings_by_component(postings))
    limits = col("limits")
    side_key = ["token", "side"]
    # The smaller set of a pair always has reach >= size, so only those entries need to be on the probe side.
    can_probe = _passes_size_filter(limits, limits)

    sides = entries.groupBy(*side_key).agg(_widest_size_limits("limits"))
    side_pairs = sides.where(can_probe).join(
        sides.toDF("token", "other_side", "theirs"), "token"
    )
    side_pairs = side_pairs.where(
        (col("side") != col("other_side")) & _passes_size_filter(limits, col("theirs"))
    )
    side_pairs = materialize(side_pairs.drop("limits"))
    match_limits = broadcast_if_small(
        side_pairs.groupBy(*side_key).agg(_widest_size_limits("theirs")),
        bounded_by=side_pairs,
    )
    probes = (
        entries.where(can_probe)
        .join(match_limits, side_key)
        .where(_passes_size_filter(limits, col("theirs")))
        .drop("theirs")
    )
    probes = probes.join(broadcast_if_small(side_pairs), side_key).where(
        _passes_size_filter(limits, col("theirs"))
    )

    other_entries = entries.toDF("token", "other_id", "other_side", "other_limits")
    pairs = probes.join(other_entries, ["token", "other_side"]).where(
        _passes_size_filter(limits, col("other_limits"))
    )
    return _distinct_pairs(pairs, col("group_id"), col("other_id"))


def _summarize_postings_by_component(postings: DataFrame) -> DataFrame:
    """Aggregate size ``limits`` per token and group, separately for the component with the most slack and the rest.

    An entry's ``side`` identifies its component, or its group if the entry spans multiple components.
    """
    slack = struct(col("reach") - col("size"), "component")
    core_component = F.max(slack).over(Window.partitionBy("token", "group_id"))[
        "component"
    ]
    postings = postings.withColumns(
        {
            "is_core": col("component") == core_component,
            "limits": struct("size", "reach"),
        }
    )
    is_mixed = F.min("component") != F.max("component")
    side = struct(
        is_mixed, when(is_mixed, col("group_id")).otherwise(F.min("component"))
    ).alias("side")
    return (
        postings.groupBy("token", "group_id", "is_core")
        .agg(side, _widest_size_limits("limits"))
        .drop("is_core")
    )


def _widest_size_limits(limits: str) -> Column:
    return struct(
        F.min(f"{limits}.size").alias("size"), F.max(f"{limits}.reach").alias("reach")
    ).alias(limits)


def _passes_size_filter(entry: Column, other: Column) -> Column:
    return (entry["size"] <= other["reach"]) & (other["size"] <= entry["reach"])


def _distinct_pairs(rows: DataFrame, group_id: Column, other_id: Column) -> DataFrame:
    ordered_ids = [
        least(group_id, other_id).alias("left_id"),
        greatest(group_id, other_id).alias("right_id"),
    ]
    return rows.where(group_id != other_id).select(*ordered_ids).distinct()


def _opened(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Verify each candidate group pair and yield any matching left and right members with their overlaps."""
    for pair in iter_rows(batches):
        left = TokenSetGroup.from_stored(pair["left"])
        right = TokenSetGroup.from_stored(pair["right"])
        matches = (
            left.links_within(percent)
            if pair["left_id"] == pair["right_id"]
            else left.links_to(right, percent)
        )
        if len(matches.overlap):
            yield left.members[matches.left], right.members[
                matches.right
            ], matches.overlap


def _emit_similar_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for left, right, overlap in _opened(percent, batches):
        min_ids, max_ids = np.sort([left["doc_id"], right["doc_id"]], axis=0)
        n_union = left["size"] + right["size"] - overlap
        yield pa.record_batch(
            {
                "doc_id": min_ids,
                "other_id": max_ids,
                "n_common": overlap,
                "n_union": n_union,
            }
        )


def _emit_label_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for left, right, _ in _opened(percent, batches):
        yield to_star_edges(left["label"], right["label"])


def _emit_member_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, _ = from_binary_array(batch["members"], MEMBER_DTYPE)
        yield to_star_edges(members["doc_id"], members["label"])
