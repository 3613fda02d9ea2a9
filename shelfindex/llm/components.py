"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, posexplode, when

from shelfindex.llm.partitioning import with_group_min_max
from shelfindex.storage.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"

_MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``parent``, the smallest node in its component.

    ``edges`` has two integer columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes a number of rounds logarithmic in its size.
    """
    edges = _contract_and_materialize(edges.toDF("node", "parent"))
    while not _is_star_forest(edges):
        edges = _contract_and_materialize(_small_star(_large_star(edges)))
    return edges


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the component root (smallest node) of each node from 0 to ``n_nodes - 1``, computed in memory."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a star forest that links each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    parents = nodes[local_connected_components(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("parent", "node")).toDF(
        "centre", "neighbour"
    )
    with_min = with_group_min_max(
        symmetric_edges, "centre", least("centre", "neighbour"), salt_by="neighbour"
    )
    return with_min.filter("neighbour > centre").select(
        col("neighbour").alias("node"), col("least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to its smallest neighbour."""
    with_min = with_group_min_max(edges, "node", col("parent"), salt_by="parent")
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return with_min.select(child.alias("node"), col("least").alias("parent"))


def _contract_and_materialize(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars to reduce the number of rounds, then materialize them."""
    return materialize(
        edges.filter("node != parent")
        .distinct()
        .mapInArrow(_contract_partition, EDGE_SCHEMA)
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_edges = []
    for batch in batches:
        buffered_edges.append(
            np.array([batch["node"].to_numpy(), batch["parent"].to_numpy()], np.int64)
        )
        if sum(chunk.shape[1] for chunk in buffered_edges) >= _MAX_EDGES_IN_MEMORY:
            yield to_star_edges(*np.hstack(buffered_edges))
            buffered_edges = []
    if buffered_edges:
        yield to_star_edges(*np.hstack(buffered_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return nodes.filter("has_parent = 1 AND degree > 1").count() == 0
