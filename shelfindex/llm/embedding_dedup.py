"""Find near-duplicate embeddings with E8 lattice hashing; see :mod:`~shelfindex.llm.lattice` for the hash tables.

1. Identical vectors are deduplicated into one weighted point.
2. In each table a point's 32-byte sketch is replicated to its home cell and a few neighbouring probe cells. An
   oversized cell is split into parts, and every pair of parts forms a comparison group.
3. The full vector is shuffled only to cells that contain a similar sketch; most points have no such cell. Candidates
   are verified there by computing their cosine similarity in double precision.
4. A pair is counted only at its first collision, so tasks emit counts and a spanning forest instead of pairs.
5. A large cluster (the ``family`` column) lies within half the threshold angle of its centroid, so all members link.
   They are counted, and compared only with points outside the cluster, so its cost is linear in its size.

No pair below the threshold is linked. A pair at the threshold is found with probability ``recall``, and closer pairs
with higher probability. A sample of at most ``sample_rows`` points is used to tune the tables and pick the centroids;
every row is indexed. A vector that is null, empty or zero, or has a null or non-finite element, is never linked, nor
is a row with a null id. Shorter vectors are treated as zero-padded. Rows that share an id are separate vectors
in the same component. Other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from shelfindex.llm.arrays import (
    sizes_to_bounds,
    from_binary_array,
    segment_indices,
    run_bounds,
    to_binary_array,
)
from shelfindex.llm.components import connected_components, local_connected_components
from shelfindex.llm.lattice import LatticeHashTables, cells_collide
from shelfindex.llm.partitioning import (
    bucket_count,
    join_lookup_table,
    apply_per_bucket,
    spread,
)
from shelfindex.llm.sign_sketches import N_BITS, N_WORDS, SignSketches
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.storage.scratch import materialize, releasing_shuffles, scratch_scope

THRESHOLD = 0.9
RECALL = 0.99
N_PROBES = 2
PART_ROWS = 512
SAMPLE_ROWS = 2048

_NO_CLUSTER = -1
_SAMPLE_VALUES = 1 << 22
_MIN_SAMPLED_MEMBERS = 3
_ROUNDING_MARGIN = 1e-9
# Fraction of the false-negative budget (1 - recall) allocated to the sketches; the hash tables get the rest.
_SKETCH_MISS_FRACTION = 0.05
_PASS_BYTES = 256 << 20
_BUCKET_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 80
_PAIR_BATCH_SIZE = 1 << 18
_GROUP_KEY = ("table_no", "cell", "low", "high")

_POINT_SCHEMA = "point bigint, vec_id bigint, weight bigint, vector binary"
_MATCH_SCHEMA = "point bigint, n_links bigint, vec_id bigint, parent bigint"


def find_near_duplicate_vectors(vectors: DataFrame, **options: float) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``vector``) row.

    ``component_id`` is the smallest id in the row's connected component. Rows with that id are kept, as are
    rows with a null id. Options are passed to :meth:`LatticeIndex.build`.
    """
    with releasing_shuffles(vectors.sparkSession), scratch_scope(
        vectors.sparkSession
    ) as retain:
        return retain(LatticeIndex.build(vectors, **options).components())


def drop_near_duplicate_vectors(vectors: DataFrame, **options: float) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_vectors` marks as kept, with all their columns."""
    duplicate_ids = (
        find_near_duplicate_vectors(vectors, **options)
        .filter("NOT kept")
        .select("vec_id")
    )
    return vectors.join(
        broadcast_if_small(duplicate_ids),
        vectors["vec_id"] == duplicate_ids["vec_id"],
        "left_anti",
    )


@dataclass(frozen=True)
class LatticeIndex:
    """LSH index of ``members`` (each row's id and fingerprint) and distinct ``points`` with cluster, sketch and cells."""

    members: DataFrame
    points: DataFrame
    tables: LatticeHashTables
    sketches: SignSketches
    number: type
    vector_bytes: int
    threshold: float
    part_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        threshold: float = THRESHOLD,
        recall: float = RECALL,
        n_probes: int = N_PROBES,
        part_rows: int = PART_ROWS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 0,
    ) -> LatticeIndex:
        """Index all rows. Each comparison group holds at most two parts of about ``part_rows`` points each."""
        if (
            not (0 < threshold <= 1 and 0 < recall < 1)
            or min(part_rows, sample_rows, n_probes + 1) < 1
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and the counts must be positive"
            )
        dtype = (
            np.float32
            if isinstance(vectors.schema["vector"].dataType.elementType, FloatType)
            else np.float64
        )
        input_rows = spread(vectors.select(col("vec_id").cast("bigint"), "vector"))
        with scratch_scope(vectors.sparkSession) as retain:
            rows = input_rows.mapInArrow(
                partial(_serialize_vectors, dtype), "vec_id bigint, vector binary"
            )
            rows = materialize(
                rows.withColumn("fingerprint", unhex(sha2("vector", 256)))
            )
            unique_vectors = (
                rows.dropna()
                .groupBy("vector")
                .agg(F.min("vec_id").alias("vec_id"), count("*").alias("weight"))
            )
            unique_vectors = materialize(
                unique_vectors.select(monotonically_increasing_id().alias("point"), "*")
            )

            n_points, n_bytes = unique_vectors.agg(
                count("*"), F.max(length("vector"))
            ).first()
            n_dims = (n_bytes or 0) // np.dtype(dtype).itemsize
            n_sampled = min(sample_rows, max(_SAMPLE_VALUES // max(n_dims, 1), 1))
            sample = (
                unique_vectors.select("vector")
                .orderBy(xxhash64("vector"))
                .limit(n_sampled)
                .toArrow()
            )
            unit_vectors = _l2_normalize(
                _deserialize_vectors(sample["vector"], dtype, n_dims)
            )
            cosines = unit_vectors @ unit_vectors.T
            sample_weight = n_points / max(len(unit_vectors), 1)
            background = _estimate_background_cosines(cosines, threshold, sample_weight)
            sketch_miss_rate = (1 - recall) * _SKETCH_MISS_FRACTION
            sketches = SignSketches.tuned(threshold, sketch_miss_rate, seed)
            tables = LatticeHashTables.tuned(
                threshold, recall + sketch_miss_rate, *background, n_probes, seed
            )
            centroids = _find_cluster_centroids(
                unit_vectors, cosines, threshold, part_rows / max(sample_weight, 1)
            )

            index_partition = partial(
                _index_points,
                dtype,
                tables,
                sketches,
                centroids,
                _cluster_cosine_threshold(threshold),
            )
            points = spread(
                unique_vectors.select("point", "vec_id", "weight", "vector")
            )
            points = points.mapInArrow(
                index_partition,
                f"{_POINT_SCHEMA}, family bigint, sketch binary, cells array<bigint>",
            )
            members = retain(rows.drop("vector"))
            return cls(
                members,
                retain(points),
                tables,
                sketches,
                dtype,
                n_bytes or 0,
                threshold,
                part_rows,
            )

    def suspects(self) -> DataFrame:
        """Return candidate points with a sketch match outside their cluster. Cells without a match are set to null."""
        sketch_index = replace(
            self, points=self.points.select("point", "family", "sketch", "cells")
        )
        with scratch_scope(self.points.sparkSession) as retain:
            matches = sketch_index._per_group(
                partial(_filter_by_sketch, self.sketches),
                "point bigint, cell bigint",
                N_BITS // 8,
            )
            matched_cells = broadcast_if_small(
                matches.groupBy("point").agg(collect_set("cell").alias("wanted")),
                bounded_by=matches,
            )
            cells = transform(
                "cells", lambda cell: when(array_contains("wanted", cell), cell)
            )
            return retain(
                self.points.join(matched_cells, "point")
                .withColumn("cells", cells)
                .drop("wanted", "sketch")
            )

    def components(self) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row."""
        verify = partial(_verify_candidates, self.number, self.tables, self.threshold)
        matches = replace(self, points=self.suspects())._per_group(
            verify, _MATCH_SCHEMA, self.vector_bytes
        )
        matches = matches.union(materialize(self._links_in_families()))

        link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_outside"))
        unique_vectors = self.points.selectExpr(
            "point", "vec_id", "weight", "unhex(sha2(vector, 256)) AS fingerprint"
        )
        unique_vectors = unique_vectors.join(link_counts, "point", "left").selectExpr(
            "fingerprint",
            "vec_id AS first_id",
            "weight - 1 + coalesce(n_outside, 0) AS n_links",
        )
        rows = materialize(
            join_lookup_table(
                self.members,
                materialize(unique_vectors),
                "fingerprint",
                salt_by="vec_id",
                how="left",
            )
        )
        roots = connected_components(
            matches.select("vec_id", "parent").union(rows.select("vec_id", "first_id"))
        )
        rows = rows.join(
            broadcast_if_small(roots), col("vec_id") == col("node"), "left"
        )
        return rows.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(parent, vec_id) AS component_id",
            "parent IS NULL AS kept",
        )

    def groups(self, tables: range) -> DataFrame:
        """Replicate each point to all of its comparison groups, keyed by (``cell``, ``low`` part, ``high`` part).

        In an oversized cell the last parts are reserved for the largest cluster and are not compared with each other.
        """
        cells_per_table = 1 + self.tables.n_probes
        cells = F.slice(
            "cells", tables.start * cells_per_table + 1, len(tables) * cells_per_table
        )
        postings = self.points.select(
            "*", posexplode(cells).alias("slot", "cell")
        ).drop("cells")
        postings = postings.dropna(subset="cell").selectExpr(
            "*", f"{tables.start} + slot div {cells_per_table} AS table_no"
        )
        postings = postings.withColumn("is_home", col("slot") % cells_per_table == 0)

        size_and_cluster = when(col("family") != _NO_CLUSTER, struct("count", "family"))
        cell_sizes = postings.groupBy("cell", "family").count().groupBy("cell")
        cell_sizes = cell_sizes.agg(
            F.sum("count").alias("size"), F.max(size_and_cluster).alias("largest")
        )
        largest_cluster_size = coalesce("largest.count", lit(0))
        oversized_cells = cell_sizes.filter(col("size") > self.part_rows).select(
            "cell",
            col("largest.family").alias("main_family"),
            ceil((col("size") - largest_cluster_size) / self.part_rows).alias("n_open"),
            ceil(largest_cluster_size / self.part_rows).alias("n_closed"),
        )
        postings = postings.join(
            broadcast_if_small(materialize(oversized_cells)), "cell", "left"
        )
        postings = postings.fillna({"n_open": 1, "n_closed": 0})

        n_mixed_parts = col("n_open")
        n_cluster_parts = col("n_closed")
        in_largest_cluster = col("family") == col("main_family")
        salt = xxhash64("point")
        part = when(
            in_largest_cluster, n_mixed_parts + pmod(salt, n_cluster_parts)
        ).otherwise(pmod(salt, n_mixed_parts))
        n_paired_parts = when(in_largest_cluster, n_mixed_parts).otherwise(
            n_mixed_parts + n_cluster_parts
        )
        paired_part = explode(sequence(lit(0), n_paired_parts - 1))
        replicas = postings.filter(n_mixed_parts > 0).select(
            "*", part.alias("part"), paired_part.alias("partner")
        )
        bounds = ["least(part, partner) AS low", "greatest(part, partner) AS high"]
        return replicas.selectExpr(
            "cell",
            *bounds,
            "part",
            "table_no",
            "is_home",
            *self.points.drop("cells").columns,
        )

    def _per_group(
        self, function: Callable[[pa.Table], pa.Table], schema: str, payload_bytes: int
    ) -> DataFrame:
        """Apply ``function`` to all groups and materialize the results. Most groups are small, so they are bucketed.

        Large inputs are processed one hash table at a time, so the shuffle never holds more than one table's replicas.
        """
        row_bytes = payload_bytes + _ROW_OVERHEAD_BYTES
        table_bytes = (
            max(self.points.count(), 1) * (1 + self.tables.n_probes) * row_bytes
        )
        table_indices = range(self.tables.n_tables)
        tables_per_pass = max(_PASS_BYTES // table_bytes, 1)
        results = []
        for start in table_indices[::tables_per_pass]:
            groups = self.groups(table_indices[start : start + tables_per_pass])
            n_buckets = bucket_count(
                groups.sparkSession, groups.count() * row_bytes, _BUCKET_BYTES
            )
            groups = groups.withColumn(
                "bucket", pmod(F.hash(*_GROUP_KEY), lit(n_buckets))
            )
            results.append(
                materialize(apply_per_bucket(groups, n_buckets, function, schema))
            )
        return reduce(DataFrame.union, results)

    def _links_in_families(self) -> DataFrame:
        """Count intra-cluster links. Cluster totals are broadcast, as there are fewer clusters than sampled points."""
        clustered = self.points.filter(col("family") != _NO_CLUSTER)
        clusters = clustered.groupBy("family").agg(
            F.sum("weight").alias("size"), F.min("vec_id").alias("parent")
        )
        clustered = clustered.join(broadcast(clusters), "family")
        return clustered.selectExpr(
            "point", "size - weight AS n_links", "vec_id", "parent"
        )


def _serialize_vectors(
    number: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each vector to bytes, or to null if the vector is invalid or has a null id."""
    for batch in batches:
        bounds = sizes_to_bounds(
            pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        )
        values, row = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(
            number
        ), segment_indices(bounds)
        n_nonfinite, n_nonzero = (
            np.bincount(row, mask, len(batch))
            for mask in (~np.isfinite(values), values != 0)
        )
        is_valid = (
            (n_nonfinite == 0)
            & (n_nonzero > 0)
            & batch["vec_id"].is_valid().to_numpy(zero_copy_only=False)
        )
        serialized = pc.if_else(is_valid, to_binary_array(values, bounds), None)
        yield pa.record_batch({"vec_id": batch["vec_id"], "vector": serialized})


def _deserialize_vectors(
    serialized: pa.Array | pa.ChunkedArray, number: type, min_dims: int = 0
) -> np.ndarray:
    """Deserialize vectors into a float64 matrix, scaling each row by a power of two so products cannot overflow."""
    values, bounds = from_binary_array(serialized, number)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True, initial=0))[1]
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _estimate_background_cosines(
    cosines: np.ndarray, threshold: float, sample_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a histogram of sampled cosines below the threshold: bin midpoints and estimated neighbours per point."""
    counts, edges = np.histogram(
        cosines, bins=20, range=(-1, threshold - _ROUNDING_MARGIN)
    )
    midpoints = (edges[:-1] + edges[1:]) / 2
    return midpoints[counts > 0], counts[counts > 0] / len(cosines) * sample_weight


def _cluster_cosine_threshold(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a rounding margin."""
    return math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN


def _find_cluster_centroids(
    unit_vectors: np.ndarray, cosines: np.ndarray, threshold: float, min_size: float
) -> np.ndarray:
    """Return the normalized centroids of sampled clusters with at least ``min_size`` points, largest first."""
    is_neighbour, centroids = cosines >= threshold, []
    n_neighbours = is_neighbour.sum(1)
    is_unassigned = np.ones(len(unit_vectors), bool)
    while (n_neighbours * is_unassigned).max(initial=0) >= max(
        min_size, _MIN_SAMPLED_MEMBERS
    ):
        in_cluster = (
            is_neighbour[(n_neighbours * is_unassigned).argmax()] & is_unassigned
        )
        centroids.append(unit_vectors[in_cluster].mean(0))
        n_neighbours = n_neighbours - is_neighbour[in_cluster].sum(0)
        is_unassigned = is_unassigned & ~in_cluster
    return _l2_normalize(np.reshape(centroids, (len(centroids), unit_vectors.shape[1])))


def _index_points(
    number: type,
    tables: LatticeHashTables,
    sketches: SignSketches,
    centres: np.ndarray,
    family_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each point's cluster id (``family``), its sketch and its cells in all hash tables."""
    for batch in batches:
        unit_vectors, cluster_ids = _l2_normalize(
            _deserialize_vectors(batch["vector"], number)
        ), np.full(len(batch), _NO_CLUSTER)
        for index in reversed(range(len(centres))):
            cluster_ids[
                unit_vectors @ centres[index, : unit_vectors.shape[1]] >= family_cosine
            ] = index
        cells = np.hstack(
            [
                tables.cells(unit_vectors, table_no)
                for table_no in range(tables.n_tables)
            ]
        )
        cell_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * cells.shape[1], cells.ravel()
        )
        sketch = to_binary_array(
            sketches.of(unit_vectors).ravel(), np.arange(len(batch) + 1) * N_WORDS
        )
        enriched = batch.append_column("family", pa.array(cluster_ids)).append_column(
            "sketch", sketch
        )
        yield enriched.append_column("cells", cell_lists)


def _sort_home_cells_first(bucket: pa.Table) -> pa.Table:
    """Sort rows by group key, with home-cell rows before probe rows in each group."""
    return bucket.sort_by(
        [*((name, "ascending") for name in _GROUP_KEY), ("is_home", "descending")]
    )


def _filter_by_sketch(sketches: SignSketches, bucket: pa.Table) -> pa.Table:
    """Return rows with a sketch match. Home-cell rows are compared with later rows in their group, all groups at once."""
    bucket = _sort_home_cells_first(bucket)
    bounds = run_bounds(*(bucket[name].to_numpy() for name in _GROUP_KEY))
    cluster_ids = bucket["family"].to_numpy()
    sketch_words = np.ascontiguousarray(
        from_binary_array(bucket["sketch"], np.uint64)[0].reshape(-1, N_WORDS).T
    )
    is_last, is_candidate = np.zeros((2, len(bucket)), bool)
    is_last[bounds[1:] - 1] = True
    home_idx = other_idx = np.flatnonzero(bucket["is_home"].to_numpy())
    while len(home_idx):
        has_next = ~is_last[other_idx]
        home_idx = home_idx[has_next]
        other_idx = other_idx[has_next] + 1
        is_close = sketches.are_close(sketch_words, home_idx, other_idx)
        left = home_idx[is_close]
        right = other_idx[is_close]
        is_eligible = (cluster_ids[left] != cluster_ids[right]) | (
            cluster_ids[left] == _NO_CLUSTER
        )
        is_candidate[left[is_eligible]] = is_candidate[right[is_eligible]] = True
    return bucket.select(["point", "cell"]).filter(is_candidate)


def _verify_candidates(
    number: type, tables: LatticeHashTables, threshold: float, bucket: pa.Table
) -> pa.Table:
    """Verify candidates by exact cosine and return each linked row's link count and parent id within this bucket."""
    bucket = _sort_home_cells_first(bucket)
    columns = ("point", "weight", "family", "part", "low", "high", "table_no")
    point_ids, weights, cluster_ids, part, low, high, table_indices = (
        bucket[name].to_numpy() for name in columns
    )
    matrix = _deserialize_vectors(bucket["vector"], number)
    n_rows = len(bucket)
    n_links = np.zeros(n_rows, np.int64)
    parent = np.arange(n_rows)
    for home_idx, other_idx in _find_similar_rows(bucket, matrix, threshold):
        is_eligible = (part[home_idx] != part[other_idx]) | (
            low[home_idx] == high[home_idx]
        ) & (home_idx != other_idx)
        is_eligible &= (cluster_ids[home_idx] != cluster_ids[other_idx]) | (
            cluster_ids[home_idx] == _NO_CLUSTER
        )
        home_idx, other_idx = _deduplicate_pairs(
            tables,
            table_indices,
            matrix,
            point_ids,
            home_idx[is_eligible],
            other_idx[is_eligible],
        )
        np.add.at(n_links, home_idx, weights[other_idx])
        np.add.at(n_links, other_idx, weights[home_idx])
        parent = np.minimum(
            parent, local_connected_components(n_rows, home_idx, other_idx)
        )
    matches = {
        "point": point_ids,
        "n_links": n_links,
        "vec_id": bucket["vec_id"],
        "parent": bucket["vec_id"].take(parent),
    }
    return pa.table(matches).filter(n_links > 0)


def _find_similar_rows(
    bucket: pa.Table, matrix: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield (home-cell row, same-group row) index pairs that meet the cosine threshold, in batches of whole groups."""
    bounds = run_bounds(*(bucket[name].to_numpy() for name in _GROUP_KEY))
    home_ends = bounds[:-1] + np.add.reduceat(
        bucket["is_home"].to_numpy(), bounds[:-1], dtype=np.int64
    )
    groups = np.column_stack((bounds[:-1], home_ends, bounds[1:]))[
        (home_ends > bounds[:-1]) & (np.diff(bounds) > 1)
    ]
    squared_norms = np.square(matrix).sum(1)
    pairs = []
    n_pairs = 0
    for start, home_end, end in groups.tolist():
        home_rows = slice(start, home_end)
        group_rows = slice(start, end)
        cosines = (
            matrix[home_rows]
            @ matrix[group_rows].T
            / np.sqrt(squared_norms[home_rows, None] * squared_norms[group_rows])
        )
        pairs.append(start + np.array(np.nonzero(cosines >= threshold)))
        n_pairs += pairs[-1].shape[1]
        if n_pairs >= _PAIR_BATCH_SIZE or end == groups[-1, 2]:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0


def _deduplicate_pairs(
    tables: LatticeHashTables,
    table_indices: np.ndarray,
    matrix: np.ndarray,
    point_ids: np.ndarray,
    home_idx: np.ndarray,
    other_idx: np.ndarray,
) -> np.ndarray:
    """Keep each pair only in the first hash table where it collides, preferring the smaller point id's home cell."""
    unique_pairs = [np.empty((2, 0), np.int64)]
    for table_no in range(table_indices[home_idx].max(initial=-1) + 1):
        is_paired = (
            np.bincount(np.append(home_idx, other_idx), minlength=len(matrix)) > 0
        )
        cells = tables.cells(_l2_normalize(matrix[is_paired]), table_no)
        row = np.cumsum(is_paired) - 1
        home_row_cells = cells[row[home_idx]]
        other_row_cells = cells[row[other_idx]]
        in_current_table = table_indices[home_idx] == table_no
        is_canonical = in_current_table & (
            (point_ids[home_idx] < point_ids[other_idx])
            | (other_row_cells[:, :1] != home_row_cells).all(1)
        )
        unique_pairs.append(np.array([home_idx[is_canonical], other_idx[is_canonical]]))
        is_pending = ~in_current_table & ~cells_collide(home_row_cells, other_row_cells)
        home_idx = home_idx[is_pending]
        other_idx = other_idx[is_pending]
    return np.hstack(unique_pairs)
