"""Test nearest neighbour search against brute-force scoring."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from careflow.llm.neighbours import (
    ProjectedSearch,
    chi_square_quantile,
    find_nearest_neighbours,
)
from careflow.llm.queries import embedding_neighbours
from tests.compare import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>, score string"


def check_scores_and_compute_recall(neighbours, ids, vectors, k):
    hits = 0
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        scores = dict(zip(ids, vectors @ vectors[ids.index(query_id)]))
        del scores[query_id]
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            [scores[n] for n in rows.vec_id], rel=1e-12
        )
        hits += len(set(rows.vec_id) & set(sorted(scores, key=scores.get)[-k:]))
    return hits / len(neighbours)


def test_recall_on_embeddings_table(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").to_pydict()
    result = embedding_neighbours(spark, large_dir).toPandas()
    assert set(result.query_id) == {n for n in table["vec_id"] if n % 20 == 0}
    assert (
        check_scores_and_compute_recall(
            result, table["vec_id"], np.array(table["embedding"]), 20
        )
        >= 0.98
    )


def test_recall_across_shards_with_unnormalised_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 12)) * rng.lognormal(size=(900, 1))).astype(
        np.float32
    )
    df = spark.createDataFrame(
        [(n, v, "") for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    queries = df.where("vec_id % 9 = 0")
    result = find_nearest_neighbours(
        df, queries, 5, shard_rows=200, block_queries=30
    ).toPandas()
    assert (
        check_scores_and_compute_recall(result, [*range(900)], vectors.astype(float), 5)
        >= 0.98
    )


def test_early_stopping_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 48)).repeat(200, axis=0) + 0.1 * rng.normal(
        size=(8000, 48)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[::80]
    top_k = ProjectedSearch().search(queries, vectors, 10)
    exact = np.argsort(-queries @ vectors.T)[:, :10]
    assert np.mean([np.isin(*pair) for pair in zip(exact, top_k.positions)]) >= 0.98
    assert top_k.verified < 0.15 * len(queries) * len(vectors)


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    valid = {1: [1.0, 0.0], 2: [2.0, 1.0], 3: [2.0, 1.0], 4: [2.0], 5: [-1.0, 0.0, 9.0]}
    rows = [*enumerate(invalid, 10), *valid.items(), (2, valid[2]), (None, [5.0, 0.0])]
    df = spark.createDataFrame([(*row, "") for row in rows], SCHEMA)
    queries = df.where("vec_id = 1 OR vec_id >= 10")
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0), (1, 4, 5, -1.0)]
    assert_rows_equal(find_nearest_neighbours(df, queries.union(queries)), expected)
    assert_rows_equal(
        find_nearest_neighbours(df, queries, 2, ProjectedSearch(leaf_size=1)),
        expected[:2],
    )
    assert find_nearest_neighbours(df.limit(0), queries).count() == 0
    assert find_nearest_neighbours(df, queries.limit(0)).count() == 0


def test_chi_square_quantiles():
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))
