"""Merkle tree manifest of a corpus: a single root hash and a short inclusion proof for each document.

A document's *leaf* is the hash of its fields. Each source has a tree over its leaves ordered by ``doc_id``, and a
top tree combines the sources' *subroots* into the *root*. A parent is the SHA-256 of up to ``fan_out``
consecutive hex-encoded nodes. A partial last group is also hashed, and a single-node tree is its own root.

Trees are split into aligned blocks a few levels high, and a block stores each level as one hex string.
A parent is then the hash of a fixed-width substring, and a node's siblings are the substrings on either side
of it. Block roots become the nodes of the next tier, so a task never needs more than a block of a source at once,
regardless of the source's size. Only built-in expressions are used, and document text is never shuffled.

Null and empty fields hash differently. Null sources and ids sort first, and ties on id are broken by leaf hash;
each duplicate row gets its own leaf. Text of any length is hashed in full, using about three times its size
in memory. Other columns are ignored. An empty corpus has no entries and no root.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
)

from shelfindex.columns import column_named, with_columns_evaluated_once
from shelfindex.llm.partitioning import join_lookup_table
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage import filesystem
from shelfindex.storage.scratch import materialize, releasing_shuffles, scratch_scope

_HASH_HEX_LENGTH = 64
_PATH_SCHEMA = "array<struct<before: string, after: string>>"
# Tree keys are non-null strings that sort in source order. The top tree is stored in a separate table.
_NO_SOURCE, _SOURCE_MARK, _TOP = "", "=", "top"


@dataclass(frozen=True)
class TreeShape:
    """The fields hashed per leaf and the children per parent. ``block_levels`` affects partitioning, not hashes."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError("fan_out must be at least 2 and block_levels positive")

    @property
    def block_nodes(self) -> int:
        return self.fan_out**self.block_levels

    def leaf(self) -> Column:
        """Hash the row's fields, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
        values = (column_named(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """Leaf ``entries`` (``doc_id``, ``tree``, ``position``, ``node``), per-source ``subroots`` and their blocks."""

    shape: TreeShape
    entries: DataFrame
    subroots: DataFrame
    source_tiers: Sequence[DataFrame]
    top_tiers: Sequence[DataFrame]

    @classmethod
    def build(cls, documents: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
        """Build a manifest in one scan of a DataFrame with ``doc_id``, ``source`` and the shape's fields."""
        tree_key = coalesce(
            concat(lit(_SOURCE_MARK), col("source").cast("string")), lit(_NO_SOURCE)
        )
        with releasing_shuffles(documents.sparkSession):
            leaves = documents.select(
                "doc_id", tree_key.alias("tree"), shape.leaf().alias("node")
            )
            entries = _assign_positions(leaves, ["doc_id", "node"])
            source_tiers = _build_tiers(entries, shape)
            roots = source_tiers[-1].select(
                col("tree").alias("source_tree"), lit(_TOP).alias("tree"), "node"
            )
            subroots = _assign_positions(roots, ["source_tree"])
            return cls(
                shape, entries, subroots, source_tiers, _build_tiers(subroots, shape)
            )

    def root(self) -> str | None:
        """Return the root hash of the corpus, or None if it is empty."""
        return next(
            (row.node for row in self.top_tiers[-1].select("node").take(1)), None
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``. Compare across manifests to find the sources that differ."""
        source = when(col("source_tree") != _NO_SOURCE, substr("source_tree", lit(2)))
        return self.subroots.select(
            source.alias("source"), col("node").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each entry's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` (sibling hashes per level)."""
        return self._with_proofs(self.entries).select(
            "doc_id", "leaf", "subroot", "root", "path"
        )

    def verify(self, replica: DataFrame) -> DataFrame:
        """Verify a replica of the corpus, returning the :meth:`proofs` with ``folded_root`` and ``verified`` columns.

        The root is recomputed from each entry's path and the leaf of the replica row with the same id. For duplicate
        ids, an exact match is preferred, then the smallest leaf. If the id is missing, ``folded_root`` is null.
        """
        leaves = materialize(
            replica.select(_null_safe_id_key(), self.shape.leaf().alias("node"))
        )
        leaves_by_id = materialize(
            leaves.groupBy("id_key").agg(
                F.min("node").alias("found"), F.max("node").alias("last")
            )
        )
        entries = join_lookup_table(
            self.entries.select("*", _null_safe_id_key()),
            leaves_by_id,
            "id_key",
            salt_by="position",
            how="left",
        )
        if not leaves_by_id.filter("found != last").isEmpty():
            distinct_leaves = leaves.select(
                "node", col("node").alias("same")
            ).distinct()
            entries = join_lookup_table(
                entries, distinct_leaves, "node", salt_by="position", how="left"
            )
            entries = entries.withColumn("found", coalesce("same", "found"))
        proofs = with_columns_evaluated_once(
            self._with_proofs(entries),
            folded_root=compute_root_from_path(col("found"), col("path")),
        )
        verified = col("folded_root").eqNullSafe(col("root")).alias("verified")
        return proofs.select(
            "doc_id", "leaf", "subroot", "root", "path", "folded_root", verified
        )

    def unlisted(self, replica: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of rows that were added or modified in the replica."""
        leaves = replica.select("doc_id", self.shape.leaf().alias("leaf")).distinct()
        return leaves.join(
            self.entries.select(col("node").alias("leaf")).distinct(),
            "leaf",
            "left_anti",
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. ``manifest.json``, which contains the root, is written last."""
        names = _table_names(len(self.source_tiers), len(self.top_tiers))
        for name, table in zip(
            names, [self.entries, self.subroots, *self.source_tiers, *self.top_tiers]
        ):
            table.write.parquet(f"{folder}/{name}")
        metadata = {
            "root": self.root(),
            "tiers": [len(self.source_tiers), len(self.top_tiers)],
            **asdict(self.shape),
        }
        filesystem.write_text(
            self.entries.sparkSession, f"{folder}/manifest.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/manifest.json"))
        entries, subroots, *tiers = (
            spark.read.parquet(f"{folder}/{name}")
            for name in _table_names(*metadata["tiers"])
        )
        shape = TreeShape(
            tuple(metadata["fields"]), metadata["fan_out"], metadata["block_levels"]
        )
        return cls(
            shape,
            entries,
            subroots,
            tiers[: metadata["tiers"][0]],
            tiers[metadata["tiers"][0] :],
        )

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        """Add proof columns. Paths propagate top-down, so upper tiers are joined once per block, not per document."""
        root_df = self.top_tiers[-1].select(
            "tree", col("node").alias("root"), array().cast(_PATH_SCHEMA).alias("path")
        )
        sources = _propagate_paths(root_df, self.top_tiers, self.subroots, self.shape)
        sources = sources.selectExpr(
            "source_tree AS tree", "node AS subroot", "root", "path"
        )
        return _propagate_paths(
            sources, self.source_tiers, entries, self.shape
        ).withColumnRenamed("node", "leaf")


def compute_root_from_path(leaf: Column, path: Column) -> Column:
    """Compute the root hash from a leaf and its proof path; null if the leaf is null."""
    return aggregate(
        path,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def concat_sibling_hashes(path: Column) -> Column:
    """Concatenate all sibling hashes in a path, level by level and left to right."""
    return array_join(
        transform(path, lambda step: concat(step["before"], step["after"])), ""
    )


def _null_safe_id_key() -> Column:
    """Wrap ``doc_id`` in an array to get a null-safe join key."""
    return array("doc_id").alias("id_key")


def _table_names(n_source_tiers: int, n_top_tiers: int) -> list[str]:
    tiers = [
        *(f"source_tier_{n}" for n in range(n_source_tiers)),
        *(f"top_tier_{n}" for n in range(n_top_tiers)),
    ]
    return ["entries", "subroots", *tiers]


def _assign_positions(nodes: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Materialize the nodes with their ``position`` within their ``tree`` and that tree's ``n_nodes``.

    Range partitions are sorted independently, then offset by the row counts of the preceding partitions.
    """
    with scratch_scope(nodes.sparkSession) as materialize_result:
        ranges = (
            materialize(nodes)
            .repartitionByRange("tree", *sort_cols)
            .sortWithinPartitions("tree", *sort_cols)
        )
        ranges = ranges.withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
        ranges, tree_window = materialize(ranges), Window.partitionBy("tree")
        sizes = ranges.groupBy("tree", "range").agg(
            F.min("serial").alias("first"), count("*").alias("size")
        )
        offset = (
            F.sum("size").over(tree_window.orderBy("range"))
            - col("size")
            - col("first")
        )
        offsets = sizes.select(
            "tree",
            "range",
            offset.alias("shift"),
            F.sum("size").over(tree_window).alias("n_nodes"),
        )
        joined = ranges.join(
            broadcast_if_small(materialize(offsets)), ["tree", "range"]
        )
        return materialize_result(
            joined.selectExpr(*nodes.columns, "serial + shift AS position", "n_nodes")
        )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build the block tiers bottom-up from positioned nodes. The last tier has one row per tree: its root."""
    max_nodes = nodes.agg(F.max("n_nodes")).first()[0] or 0
    tiers = [materialize(_build_blocks(nodes, shape))]
    while max_nodes > shape.block_nodes ** len(tiers):
        tiers.append(materialize(_build_blocks(tiers[-1], shape)))
    return tiers


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Aggregate nodes into blocks, each with its ``level_<n>`` strings, root hash and position in the next tier."""
    sorted_nodes = sort_array(collect_list(struct("position", "node")))["node"]
    blocks = nodes.groupBy("tree", "n_nodes", _block_index(shape)).agg(
        array_join(sorted_nodes, "").alias("node")
    )
    width = shape.fan_out * _HASH_HEX_LENGTH
    level_cols = [f"level_{level}" for level in range(shape.block_levels)]
    for level, name in enumerate(level_cols):
        # Cast to binary for constant-time offsets; substr on a string scans from the start.
        blocks = blocks.withColumn(name, col("node").cast("binary"))
        starts = f"sequence(1, length({name}), {width})"
        parents = expr(
            f"array_join(transform({starts}, start -> sha2(substr({name}, start, {width}), 256)), '')"
        )
        blocks = blocks.withColumn(
            "node", when(_has_parents(level, shape), parents).otherwise(col("node"))
        )
    n_blocks = f"(n_nodes - 1) div {shape.block_nodes} + 1 AS n_nodes"
    return blocks.selectExpr("tree", "block AS position", n_blocks, "node", *level_cols)


def _propagate_paths(
    roots: DataFrame, tiers: Sequence[DataFrame], nodes: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate each tree's columns from ``roots`` down to ``nodes``, prepending each tier's steps to ``path``."""
    root_cols = [name for name in roots.columns if name != "tree"]
    level_cols = [f"level_{level}" for level in range(shape.block_levels)]
    steps = array_compact(
        array(*(_path_step(level, shape) for level in range(shape.block_levels)))
    )
    parents = tiers[-1].join(roots, "tree")
    for children in [*reversed(tiers[:-1]), nodes]:
        blocks = parents.select(
            "tree",
            col("position").alias("block"),
            array(*level_cols).alias("levels"),
            *root_cols,
        )
        joined = children.select("*", _block_index(shape)).join(
            blocks, ["tree", "block"]
        )
        parents = with_columns_evaluated_once(
            joined.withColumnRenamed("path", "rest"), path=concat(steps, "rest")
        )
    return parents


def _path_step(level: int, shape: TreeShape) -> Column:
    """Return the left and right siblings of a node's ancestor at one block level; null above the tree's root."""
    hashes = get("levels", level)
    index = expr(f"int((position % {shape.block_nodes}) div {shape.fan_out**level})")
    n_before = index % shape.fan_out
    before = substr(
        hashes, (index - n_before) * _HASH_HEX_LENGTH + 1, n_before * _HASH_HEX_LENGTH
    )
    after = substr(
        hashes,
        (index + 1) * _HASH_HEX_LENGTH + 1,
        (shape.fan_out - 1 - n_before) * _HASH_HEX_LENGTH,
    )
    step = struct(
        before.cast("string").alias("before"), after.cast("string").alias("after")
    )
    return when(_has_parents(level, shape), step)


def _has_parents(level: int, shape: TreeShape) -> Column:
    return col("n_nodes") > shape.fan_out**level


def _block_index(shape: TreeShape) -> Column:
    return expr(f"position div {shape.block_nodes} AS block")
