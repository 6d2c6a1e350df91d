"""Approximate maximum inner product search (MIPS) using Gaussian random projections.

Vectors are augmented with one extra coordinate so that they all have the same norm, which reduces
MIPS to Euclidean nearest neighbour search. Gaussian (2-stable) projections map them to a
low-dimensional space, where they are indexed with a kd-tree. Each query visits the leaves in order
of distance and scores their vectors exactly. The ratio of squared projected distance to squared
true distance is chi-square distributed, so the search terminates early once any better neighbour
would have been found with high probability (Sun et al., "SRS", VLDB 2014). Pruning is less
effective when the vectors are spread evenly across all dimensions.

Vectors are hash-partitioned by id into shards and queries into blocks; a tile is one (shard, block)
pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.arrays import lengths_to_segment_ids, concat_ranges
from careflow.llm.runtime import Columns, map_groups
from careflow.session import get_fixed_partition_count

SHARD_ROWS = 8_192
QUERIES_PER_BLOCK = 1_024

_SENTINEL_ID = np.iinfo(np.int64).max
# Upper bound on the relative rounding error of a matrix multiplication.
_FLOAT_TOLERANCE = 1e-10


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Compute the chi-square quantile by bisection. ``dimensions`` must be even."""
    low, high = 0.0, 100.0 + 10 * dimensions
    for _ in range(60):
        half_mid = (low + high) / 4
        tail = math.exp(-half_mid) * sum(
            half_mid**i / math.factorial(i) for i in range(dimensions // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


def build_kd_tree_leaves(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> list[np.ndarray]:
    """Recursively split ``indices`` into leaves at the median of the highest-variance dimension."""
    if len(indices) <= leaf_size:
        return [indices]
    node_points = points[indices]
    sorted_indices = indices[
        np.argsort(node_points[:, node_points.var(axis=0).argmax()], kind="stable")
    ]
    halves = np.array_split(sorted_indices, 2)
    return [
        leaf
        for half in halves
        for leaf in build_kd_tree_leaves(points, half, leaf_size)
    ]


class _TopKBuffer:
    """Running top-``k`` vectors for each query, with ties broken by the lower vector index."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self._queries, self._vectors = queries, vectors
        max_norm = np.linalg.norm(vectors, axis=1).max()
        self._slack = _FLOAT_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.positions = np.full((len(queries), k), _SENTINEL_ID)
        self.verified = 0

    def verify(self, query_idx: np.ndarray, leaf: np.ndarray) -> None:
        """Score a leaf's vectors against the given queries and update their top-k results."""
        self.verified += len(query_idx) * len(leaf)
        approx_scores = self._queries[query_idx] @ self._vectors[leaf].T
        is_candidate = (
            approx_scores
            >= (self.scores[query_idx, -1] - self._slack[query_idx])[:, None]
        )
        counts = is_candidate.sum(axis=1)
        query_idx = query_idx[counts > 0]
        is_candidate = is_candidate[counts > 0]
        counts = counts[counts > 0]
        rows, columns = np.nonzero(is_candidate)
        shape = (len(query_idx), counts.max(initial=0))
        slots = (rows, concat_ranges(0, counts))
        scores = np.full(shape, -np.inf)
        positions = np.full(shape, _SENTINEL_ID)
        # Rescore with a row-wise sum so identical vectors get identical scores at any position.
        scores[slots] = (
            self._queries[query_idx[rows]] * self._vectors[leaf[columns]]
        ).sum(axis=1)
        positions[slots] = leaf[columns]
        scores = np.hstack([self.scores[query_idx], scores])
        positions = np.hstack([self.positions[query_idx], positions])
        order = np.lexsort((positions, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, order, axis=1)
        self.positions[query_idx] = np.take_along_axis(positions, order, axis=1)


@dataclass(frozen=True)
class ProjectedSearch:
    """Random projection search that finds each true neighbour with probability >= ``confidence``."""

    dimensions: int = 8
    confidence: float = 0.99
    leaf_size: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 2 or self.dimensions % 2 or not 0 < self.confidence < 1:
            raise ValueError("dimensions must be even, and confidence between 0 and 1")

    def search(self, queries: np.ndarray, vectors: np.ndarray, k: int) -> _TopKBuffer:
        """Index the vectors and return the top ``k`` by inner product for each query."""
        squared_norms = (vectors**2).sum(axis=1)
        max_norm = np.sqrt(squared_norms.max())
        query_norms = np.linalg.norm(queries, axis=1)
        augmented = np.column_stack(
            [vectors / max_norm, np.sqrt(1 - squared_norms / squared_norms.max())]
        )
        shape = (augmented.shape[1], self.dimensions)
        projection = np.random.default_rng(self.seed).standard_normal(shape)
        points = augmented @ projection
        query_points = queries / query_norms[:, None] @ projection[:-1]

        leaves = build_kd_tree_leaves(points, np.arange(len(points)), self.leaf_size)
        boxes = [
            (points[leaf].min(axis=0), points[leaf].max(axis=0)) for leaf in leaves
        ]
        leaf_sq_dists = np.column_stack(
            [
                ((query_points - query_points.clip(*box)) ** 2).sum(axis=1)
                for box in boxes
            ]
        )
        leaf_ranks = leaf_sq_dists.argsort(axis=1).argsort(axis=1)
        quantile = chi_square_quantile(self.confidence, self.dimensions)

        # Each iteration visits every query's next nearest leaves, about three times as many as it
        # has visited so far, so that many queries share one matrix multiplication per leaf.
        top_k = _TopKBuffer(queries, vectors, k)
        num_visited = 0
        while num_visited < len(leaves):
            kth_sq_dist = (
                2
                - 2 * top_k.scores[:, -1] / (max_norm * query_norms)
                + _FLOAT_TOLERANCE
            )
            within_radius = leaf_sq_dists <= quantile * kth_sq_dist[:, None]
            should_visit = (
                within_radius
                & (leaf_ranks >= num_visited)
                & (leaf_ranks <= 4 * num_visited)
            )
            for leaf_idx in np.flatnonzero(should_visit.any(axis=0)):
                top_k.verify(
                    np.flatnonzero(should_visit[:, leaf_idx]), leaves[leaf_idx]
                )
            num_visited = 4 * num_visited + 1
        return top_k


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and an embedding with a finite, non-zero norm."""
    vector = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
    has_valid_norm = F.col("square").between(
        math.ulp(0), np.finfo(np.float64).max.item()
    )
    with_norm_df = df.select(
        F.col("vec_id").cast("long"), "embedding", squared_norm.alias("square")
    )
    return with_norm_df.filter(has_valid_norm & F.isnotnull("vec_id")).drop("square")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_tile(tile: pa.Table, k: int, method: ProjectedSearch) -> Columns:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return [], [], []
    sides = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    query_idx, vector_idx = (
        side[np.unique(ids[side], return_index=True)[1]] for side in sides
    )
    matrix = _to_matrix(tile["embedding"].combine_chunks())
    # Fetch k + 1 results because a query may match itself.
    top_k = method.search(matrix[query_idx], matrix[vector_idx], k + 1)
    is_found = top_k.positions != _SENTINEL_ID
    query_ids = np.repeat(ids[query_idx], is_found.sum(axis=1))
    return query_ids, ids[vector_idx][top_k.positions[is_found]], top_k.scores[is_found]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    method: ProjectedSearch = ProjectedSearch(),
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank``, ``vec_id`` and the exact double-precision ``score``, with ties broken by the lower id.
    Rows with a null id are dropped, as are vectors that are null, all zeros or contain a null or
    non-finite value. Shorter vectors are zero-padded, duplicate rows are counted once, and empty
    input yields an empty result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
        )
        return bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    tiled_vectors = assign_tiles(
        vectors, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", F.lit(False))
    tiled_queries = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", F.lit(True))
    # Tiles are small but CPU-intensive, so fix the partition count to stop AQE coalescing by size.
    num_partitions = get_fixed_partition_count(vectors.sparkSession)
    candidates_df = map_groups(
        tiled_vectors.unionByName(tiled_queries).repartition(
            num_partitions, "shard", "block"
        ),
        ["shard", "block"],
        lambda tile: _search_tile(tile, k, method),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    neighbours_df = candidates_df.filter(F.col("vec_id") != F.col("query_id"))
    ranked_df = neighbours_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)
