"""Exact top-k inner-product search using tiled matrix multiplication, per-tile selection and tree aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from shelfindex.llm.arrays import sizes_to_bounds
from shelfindex.llm.partitioning import bucket_count, group_by_bucket
from shelfindex.storage.scratch import materialize

BLOCK_VALUES = 1 << 22
TILE_ROWS = 1024
FAN_IN = 32

_MAX_SCORE = np.iinfo(np.int64).max


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to the bigint ``floor(scale * x)``. Return null unless all components are finite."""
    return when(
        _is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
    tile_rows: int = TILE_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` columns. Ties go to the smaller ``vec_id``. Integer vectors produce
    exact bigint scores and raise an error if a returned score overflows; other vectors produce doubles. Shorter
    vectors are zero-padded. Rows with a null id, a null vector or a null or non-finite component are
    dropped, and rows are deduplicated by id, keeping the lexicographically smallest vector.

    Each task multiplies one query block by one corpus shard, each holding about ``block_values``
    components, so nothing is broadcast and either side can be arbitrarily large.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be positive and fan_in at least 2")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    element_type = "bigint" if is_integral else "double"
    (queries, n_query_values), (corpus, n_corpus_values) = _prepare_vectors(
        queries, element_type
    ), _prepare_vectors(corpus, element_type)
    n_blocks = max(math.ceil(n_query_values / block_values), 1)
    n_shards = bucket_count(corpus.sparkSession, n_corpus_values, block_values)

    def search_shard(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        shard_hits = _top_k_in_shard(
            block, shard.sort_by("vec_id"), k, skip_own_id, tile_rows
        )
        node_ids = np.full(len(block), key[0].as_py() % n_shards)
        return pa.table(
            {"query_id": block["vec_id"], "node": node_ids, "best": shard_hits}
        )

    blocks = _replicate_to_grid(
        queries, n_blocks, n_shards, lambda block, shard: block * n_shards + shard
    )
    shards = _replicate_to_grid(
        corpus, n_shards, n_blocks, lambda shard, block: block * n_shards + shard
    )
    schema = f"query_id bigint, node bigint, best array<struct<cost: {element_type}, vec_id: bigint>>"
    top_k_lists = blocks.cogroup(shards).applyInArrow(search_shard, schema)

    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    n_nodes = n_shards
    while n_nodes > 1:
        top_k_lists = top_k_lists.groupBy(
            "query_id", floor(col("node") / fan_in).alias("node")
        ).agg(merged_top_k)
        n_nodes = math.ceil(n_nodes / fan_in)
    hits = top_k_lists.select("query_id", posexplode("best").alias("place", "hit"))
    score = -col("hit.cost")
    if is_integral:
        # Overflowing products are clamped to the limit, so they tie with each other but never with a valid score.
        overflow_error = raise_error(
            "an inner product does not fit a bigint; use a smaller scale or doubles"
        )
        score = when(F.abs(score) == _MAX_SCORE, overflow_error).otherwise(score)
    return hits.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.vec_id", score.alias("score")
    )


def _is_finite(vector: Column) -> Column:
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _prepare_vectors(vectors: DataFrame, element_type: str) -> tuple[DataFrame, int]:
    """Materialize valid vectors, deduplicated by id. Return them with the element count of their padded matrix."""
    vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast(f"array<{element_type}>")
    )
    vectors = vectors.filter(col("vec_id").isNotNull() & _is_finite(col("vector")))
    vectors = materialize(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    return vectors, vectors.agg(count("*") * F.max(size("vector"))).first()[0] or 0


def _replicate_to_grid(
    vectors: DataFrame,
    n_partitions: int,
    n_replicas: int,
    bucket_fn: Callable[[Column, Column], Column],
) -> GroupedData:
    """Hash-partition vectors by id, replicate them once per partition of the other side, and group by grid cell."""
    replicated = vectors.withColumn(
        "other", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    bucketed = replicated.withColumn(
        "bucket", bucket_fn(pmod(F.hash("vec_id"), lit(n_partitions)), col("other"))
    )
    return group_by_bucket(bucketed.drop("other"), n_partitions * n_replicas)


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, tile_rows: int
) -> pa.Array:
    """Return each query's top ``k`` hits as ascending (negated score, id) pairs. The shard must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"])
    candidates = _to_matrix(shard["vector"])
    n_dims = min(queries.shape[1], candidates.shape[1])
    # Keep k + 1 candidates, because one of them may be the query itself.
    n_selected = min(k + 1, len(candidate_ids))
    costs = np.empty((len(block), n_selected), queries.dtype)
    indices = np.empty((len(block), n_selected), np.int64)
    for query_tile in _tile_slices(len(block) if n_selected else 0, tile_rows):
        tile_results = []
        for candidate_tile in _tile_slices(len(candidate_ids), tile_rows):
            tile_costs = -_inner_products(
                queries[query_tile, :n_dims], candidates[candidate_tile, :n_dims]
            )
            top_indices = _smallest_k_indices(tile_costs, n_selected)
            tile_results.append(
                (
                    np.take_along_axis(tile_costs, top_indices, 1),
                    top_indices + candidate_tile.start,
                )
            )
        merged_costs, merged_indices = (
            np.hstack(arrays) for arrays in zip(*tile_results)
        )
        order = np.argsort(merged_costs, axis=1, kind="stable")[:, :n_selected]
        costs[query_tile], indices[query_tile] = (
            np.take_along_axis(array, order, 1)
            for array in (merged_costs, merged_indices)
        )

    hit_mask = (
        candidate_ids[indices] != query_ids[:, None]
        if skip_own_id
        else np.ones(indices.shape, bool)
    )
    hit_mask &= np.cumsum(hit_mask, axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [costs[hit_mask], candidate_ids[indices[hit_mask]]], ["cost", "vec_id"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_bounds(hit_mask.sum(axis=1)).astype(np.int32), hits
    )


def _tile_slices(n_rows: int, tile_rows: int) -> Iterator[slice]:
    return (slice(start, start + tile_rows) for start in range(0, n_rows, tile_rows))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use doubles when exact, and arbitrary precision otherwise."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if queries.dtype.kind == "f":
        return np.nan_to_num(left @ right.T, copy=False)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ candidates.astype(object).T
    return np.clip(products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _smallest_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of the ``k`` smallest costs in each row. Ties go to the lower index."""
    k = min(k, costs.shape[1])
    cutoff = np.partition(costs, k - 1, axis=1)[:, k - 1 : k]
    is_selected = costs < cutoff
    is_tied = costs == cutoff
    is_selected |= is_tied & (
        np.cumsum(is_tied, axis=1, dtype=np.int32)
        <= k - is_selected.sum(axis=1, keepdims=True)
    )
    return np.nonzero(is_selected)[1].reshape(-1, k)
