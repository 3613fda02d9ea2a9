"""Set similarity candidate generation using token combinations, for when single tokens are not selective enough.

Pages generated from one template share each filled-in value with many others, but few share several values. Each
token's posting list is therefore split repeatedly by the next token its sets could share, until every list is short.
As in standard prefix filtering, every similar pair ends up in a common list: a set skips tokens only while enough remain.

Tokens that occur in nearly the same sets, such as the shingles around one word, are grouped into a *bundle*.
Bundling affects performance, but never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from shelfindex.llm.arrays import sizes_to_bounds, segment_indices
from shelfindex.llm.partitioning import join_lookup_table
from shelfindex.llm.token_groups import is_similar
from shelfindex.storage.scratch import materialize

# Sentinel appended to every set's bundles, meaning that no further bundle is shared.
_NO_BUNDLE = "struct(0L AS n_holders, 0L AS bundle, 0L AS smallest, 0L AS weight)"


def combination_lists(postings: DataFrame, percent: int, max_sets: int) -> DataFrame:
    """Build the final posting lists: one row per ``combination`` and ``member``, with the list size in ``n_sets``.

    ``postings`` has one row per set and candidate token: ``member``, ``size``, ``token`` and ``remaining``, the
    set's shared token count from that token onward. A list larger than ``max_sets`` is split if that at least halves
    its pair count. ``potential`` is an upper bound on a set's overlap in a list, and ``rest`` holds its remaining bundles.
    """
    entries = materialize(
        _extend_combinations(_bundle_tokens(postings), percent).filter("size(rest) > 0")
    )
    final_lists = []
    while True:
        sizes = materialize(
            entries.groupBy("combination")
            .agg(count("*").alias("n_sets"))
            .filter("n_sets > 1")
        )
        entries = join_lookup_table(
            entries.drop("parent"), sizes, "combination", salt_by="member"
        )
        if sizes.filter(col("n_sets") > max_sets).isEmpty():
            return reduce(DataFrame.unionByName, final_lists, entries)
        children = materialize(
            _extend_combinations(entries.filter(col("n_sets") > max_sets), percent)
        )
        split_costs = (
            children.groupBy("parent", "combination")
            .count()
            .groupBy("parent")
            .agg(F.sum(F.pow("count", 2)))
        )
        split = sizes.join(
            split_costs.toDF("combination", "work"), "combination"
        ).filter("2 * work <= pow(n_sets, 2)")
        split = materialize(split.selectExpr("combination", "true AS is_split"))
        unsplit = join_lookup_table(
            entries, split, "combination", salt_by="member", how="left"
        ).filter("is_split IS NULL")
        final_lists.append(unsplit.drop("is_split"))
        entries = materialize(
            join_lookup_table(
                children,
                split.selectExpr("combination AS parent"),
                "parent",
                salt_by="member",
            )
        )


def find_candidate_members(
    posting_lists: DataFrame, percent: int, max_sets: int
) -> DataFrame:
    """Return ``combination`` and ``member``, pruning sets from short lists when their bundles rule out any match."""
    is_short = col("n_sets") <= max_sets
    sets = collect_list(struct("member", "size", "potential", "rest")).alias("sets")
    long_lists = posting_lists.filter(~is_short).select("combination", "member")
    short_lists = posting_lists.filter(is_short).groupBy("combination").agg(sets)
    return short_lists.mapInArrow(
        partial(_filter_candidates, percent), long_lists.schema.toNullable()
    ).union(long_lists)


def _bundle_tokens(postings: DataFrame) -> DataFrame:
    """Return one row per set with its bundles, rarest first. Tokens are bundled by two MinHashes of the sets containing them."""
    member_hash = xxhash64("member")
    bundle_window = Window.partitionBy("bundle")
    tokens = postings.groupBy("token").agg(
        xxhash64(F.min(member_hash), F.max(member_hash)).alias("bundle"),
        count("*").alias("n"),
        F.min("size").alias("size"),
    )
    max_frequency = F.max("n").over(bundle_window)
    min_size = F.min("size").over(bundle_window)
    tokens = materialize(
        tokens.select(
            "token",
            max_frequency.alias("n_holders"),
            "bundle",
            min_size.alias("smallest"),
        )
    )
    bundle_cols = ["n_holders", "bundle", "smallest"]
    bundles = join_lookup_table(postings, tokens, "token", salt_by="member").groupBy(
        "member", "size", *bundle_cols
    )
    bundles = bundles.agg(
        count("*").alias("weight"), F.max("remaining").alias("remaining")
    )
    sorted_bundles = concat(
        sort_array(collect_list(struct(*bundle_cols, "weight"))),
        array(expr(_NO_BUNDLE)),
    )
    sets = bundles.groupBy("member", "size").agg(
        F.max("remaining").alias("potential"), sorted_bundles.alias("rest")
    )
    return sets.selectExpr("*", "0L AS combination", "0L AS smallest")


def _extend_combinations(entries: DataFrame, percent: int) -> DataFrame:
    """Extend each entry with every bundle that could be shared next. ``smallest`` is a lower bound on a matching set's size."""
    children = entries.select(
        "*", posexplode("rest").alias("n_skipped", "next")
    ).selectExpr(
        "combination AS parent",
        "xxhash64(combination, next.bundle) AS combination",
        "member",
        "size",
        "greatest(smallest, next.smallest) AS smallest",
        "potential - aggregate(slice(rest.weight, 1, n_skipped), 0L, (lost, weight) -> lost + weight) AS potential",
        "slice(rest, n_skipped + 2, size(rest)) AS rest",
    )
    max_overlap = col("potential")
    return children.filter(
        is_similar(
            max_overlap, col("size") + greatest("smallest", max_overlap), percent
        )
    )


def _filter_candidates(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        member, size, max_overlap, rest = batch["sets"].flatten().flatten()
        size = size.to_numpy()
        max_overlap = max_overlap.to_numpy()
        bundle, weight = (
            rest.flatten().field(name).to_numpy() for name in ("bundle", "weight")
        )
        list_bounds, bundle_bounds = (
            sizes_to_bounds(pc.list_value_length(column).to_numpy())
            for column in (batch["sets"], rest)
        )
        member_idx = segment_indices(bundle_bounds)
        has_candidate = np.zeros(len(member), bool)
        for start, end in zip(list_bounds.tolist(), list_bounds[1:].tolist()):
            bundle_slice = slice(bundle_bounds[start], bundle_bounds[end])
            bundles, column = np.unique(bundle[bundle_slice], return_inverse=True)
            weights = np.zeros((end - start, len(bundles)))
            weights[member_idx[bundle_slice] - start, column] = weight[bundle_slice]
            overlap_bound = max_overlap[start:end, None] - weights @ (weights == 0).T
            np.fill_diagonal(overlap_bound, 0)
            size_sum = np.add.outer(size[start:end], size[start:end])
            has_candidate[start:end] = is_similar(
                np.minimum(overlap_bound, overlap_bound.T), size_sum, percent
            ).any(1)
        members = pa.record_batch(
            {
                "combination": batch["combination"].take(segment_indices(list_bounds)),
                "member": member,
            }
        )
        yield members.filter(has_candidate)
