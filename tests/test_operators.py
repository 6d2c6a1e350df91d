"""Test join, ordering, distribution, sampling and flattening operators against reference results."""

import json
import math
from collections import Counter
from fractions import Fraction
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow import schemas
from careflow.operators import distributions, nested, sampling
from careflow.operators.correlation import compute_correlations
from careflow.operators.joins import lookup_join
from careflow.operators.ordering import add_running_total, top_k
from careflow.operators.skew import cluster_for_write
from tests.compare import assert_rows_equal, to_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_join_matches_standard_join(spark, how, broadcast_bytes):
    rows = [(1, 0)] * 3000 + [(key, key) for key in range(2, 3000)] + [(None, 0)] * 900
    facts_df = spark.createDataFrame(rows, "key int, fact int")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (7, "c"), (None, "d")], "key int, v string"
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how, broadcast_bytes)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_join_splits_hot_key_without_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts_df = spark.range(0, 40_000, numPartitions=40).select(F.lit(1).alias("key"))
    lookup_df = spark.range(5).select(F.col("id").cast("int").alias("key"), "id")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], broadcast_bytes=0)
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 40_000 / 3


@pytest.mark.parametrize("hot", [0, None])
def test_cluster_for_write_splits_only_skewed_partitions(spark, hot):
    partition_col = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(
        F.col("id") % 200
    )
    df = spark.range(0, 40_000, numPartitions=40).select(partition_col.alias("folder"))
    clustered_df = cluster_for_write(df, ["folder"]).withColumn(
        "task", F.spark_partition_id()
    )
    row_counts = Counter(to_sorted_rows(clustered_df))
    assert row_counts.total() == 40_000 and max(row_counts.values()) < 40_000 / 4
    assert sum(partition != hot for partition, _ in row_counts) == 100


@pytest.mark.parametrize("n_rows", [2_000_000, 8_000_000])
def test_cluster_for_write_bounds_task_size_as_table_grows(spark, settings, n_rows):
    settings({"spark.sql.shuffle.partitions": "1"})
    df = spark.range(n_rows).withColumn(
        "folder", F.greatest(F.col("id") % 100, F.lit(50))
    )
    clustered_df = cluster_for_write(df, ["folder"])
    task_sizes = [
        size
        for _, size in to_sorted_rows(
            clustered_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(task_sizes) == n_rows and max(task_sizes) < 1_200_000


def test_top_k_breaks_ties_at_cutoff(spark):
    df = spark.createDataFrame([(3, 5), (2, 5), (1, 9), (4, 1)], "id int, score int")
    top_df = top_k(df, 2, [F.desc("score"), "id"])
    assert [tuple(row) for row in top_df.collect()] == [(1, 1, 9), (2, 2, 5)]


def test_running_total_spans_buckets_and_keeps_null_keys(spark):
    rows = [
        (key, position, position % 5) for key in ("a", None) for position in range(50)
    ]
    df = spark.createDataFrame(rows, "key string, place int, weight int")
    totals_df = add_running_total(
        df, ["key"], ["place"], F.col("weight"), F.floor(F.col("place") / 7)
    )
    expected = [
        (*row, sum(position % 5 for position in range(row[1] + 1)), 100) for row in rows
    ]
    assert_rows_equal(totals_df, expected)


def test_exact_quantiles_match_nearest_rank(spark):
    rng = Random(1)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(500)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(300)],
        "hundred": [float(value) for value in range(100)],
        "copies": [2.0] * 90 + [0.0] * 10,
        None: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts_df = distributions.count_values(
        spark.createDataFrame(rows, "key string, v double"), "key", "v"
    )
    probabilities = ["0.07", "0.5", "0.9", "0.99"]
    quantiles = {f"q{index}": float(p) for index, p in enumerate(probabilities)}
    expected = {
        (
            key,
            *(
                sorted(values)[math.ceil(Fraction(p) * len(values)) - 1]
                for p in probabilities
            ),
        )
        for key, values in groups.items()
    }
    assert (
        set(
            to_sorted_rows(
                distributions.exact_quantiles(counts_df, ["key"], "v", quantiles)
            )
        )
        == expected
    )


@pytest.mark.parametrize("factor", [0.5, 1, 4])
def test_filter_above_median_matches_brute_force(spark, factor):
    rng = Random(3)
    groups = {
        "spread": [round(rng.lognormvariate(6, 1), 2) for _ in range(1000)],
        "one band": [100 + rng.random() for _ in range(101)],
        "copies": [5.0] * 300 + [20.0, 20.01],
        "zeros": [0.0, -0.0, 0.0, 3.0],
        "extremes": [-7.0, 1e-300, 2e-300, 1e300],
        "single": [8.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = {
        key: sorted(values)[(len(values) - 1) // 2] for key, values in groups.items()
    }
    df = spark.createDataFrame(rows, "key string, v double")
    expected = [
        (key, value, medians[key])
        for key, value in rows
        if value > factor * medians[key]
    ]
    assert sorted(
        to_sorted_rows(distributions.filter_above_median(df, ["key"], "v", factor))
    ) == sorted(expected)


@pytest.mark.parametrize("values", [list(range(61)), [3, 3, 4, 17, 50], [7, 7]])
def test_histogram_matches_numpy(spark, values):
    counts_df = distributions.count_values(
        spark.createDataFrame([(v,) for v in values], "v int"), "v"
    )
    bins_df = distributions.compute_histogram(
        counts_df, [], "v", distributions.get_histogram_bounds(counts_df, "v"), 30
    )
    frequencies, edges = (array.tolist() for array in np.histogram(values, 30))
    assert_rows_equal(
        bins_df.drop("share"), list(zip(range(1, 31), edges, edges[1:], frequencies))
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 8.0, 0.1), (9.0, None, 0.1)]
    correlations_df = compute_correlations(
        spark.createDataFrame(rows, "a double, b double, c double"), "cba"
    )
    pearson = float(np.corrcoef([1, 2, 4], [2, 1, 8])[0, 1])
    assert_rows_equal(
        correlations_df,
        [("a", "b", 3, pearson), ("a", "c", 4, None), ("b", "c", 3, None)],
    )


class TestSampling:
    @pytest.fixture
    def rows(self, spark):
        """Return 300,000 rows: a third are identical, and two differ only in which column is null."""
        row_id = F.col("id")
        return spark.range(300_000).select(
            F.when(row_id % 3 == 0, -1).when(row_id != 1, row_id).alias("left"),
            F.when(row_id == 1, 2).cast("long").alias("right"),
        )

    def test_sample_has_exact_size_and_draws_duplicates_independently(self, rows):
        sample_counts = Counter(to_sorted_rows(sampling.sample_rows(rows, 20_000)))
        assert sample_counts.total() == 20_000
        assert sample_counts.pop((-1, None)) / 20_000 == pytest.approx(1 / 3, abs=0.012)
        assert set(sample_counts.values()) == {1}
        assert np.mean([left for left, _ in sample_counts if left]) == pytest.approx(
            150_000, rel=0.02
        )

    def test_sample_depends_on_seed_but_not_partitioning(self, rows):
        sample = to_sorted_rows(sampling.sample_rows(rows, 500))
        assert (
            to_sorted_rows(sampling.sample_rows(rows.repartition(5, F.rand(1)), 500))
            == sample
        )
        assert to_sorted_rows(sampling.sample_rows(rows, 500, seed=1)) != sample

    def test_sample_size_near_or_above_row_count(self, spark):
        rows = [("a", None), (None, "a"), ("b", "b"), ("b", "b")]
        df = spark.createDataFrame(rows, "left string, right string")
        sample_counts = Counter(to_sorted_rows(sampling.sample_rows(df, 3)))
        assert sample_counts.total() == 3 and sample_counts <= Counter(rows)
        assert_rows_equal(sampling.sample_rows(df, 9), rows)

    @pytest.mark.parametrize(
        "size, held_out", [(1, 1), (5, 1), (6, 2), (15, 3), (1001, 201)]
    )
    def test_split_holds_out_20_percent_rounded_up(self, spark, size, held_out):
        split = to_sorted_rows(sampling.train_test_split(spark.range(size), ["id"]))
        assert sorted(key for key, _ in split) == list(range(size))
        assert sum(is_test for _, is_test in split) == held_out

    def test_split_is_independent_of_partitioning(self, spark):
        splits = [
            sampling.train_test_split(spark.range(99).repartition(n), ["id"])
            for n in (1, 6)
        ]
        assert to_sorted_rows(splits[0]) == to_sorted_rows(splits[1])

    def test_folds_are_balanced_and_grouped_by_key(self, spark):
        df = spark.range(309).select((F.col("id") % 103).alias("key"))
        assignments = to_sorted_rows(sampling.assign_folds(df, ["key"], 5))
        assert len(assignments) == 309 and len(set(assignments)) == 103
        assert Counter(fold for _, fold in set(assignments)) == {
            0: 21,
            1: 21,
            2: 21,
            3: 20,
            4: 20,
        }


class TestNested:
    def test_flattens_structs_but_not_arrays(self, spark):
        df = spark.sql(
            "SELECT 1 a, named_struct('c', 2, 'e', named_struct('f', 3)) b, array(1) d"
        )
        flat_row = nested.flatten_records(df).first().asDict()
        assert flat_row == {"a": 1, "b.c": 2, "b.e.f": 3, "d": [1]}

    @staticmethod
    def flattened(spark, *bodies):
        records_df = spark.createDataFrame(
            enumerate(bodies), "id int, body string"
        ).select("id", F.parse_json("body").alias("record"))
        return nested.flatten_json(
            records_df, ["id"], schemas.struct(n=schemas.LONG, m=schemas.TEXT)
        )

    def test_flatten_json_infers_lossless_type_for_every_field(self, spark):
        first = {"n": 1, "N": True, "id": 5, "mixed": 1, "tags": ["a"], "sizes": [1, 2]}
        second = {
            "n": "1",
            "mixed": "two",
            "tags": [],
            "parts": [{"a": 1}, 2],
            "huge": 10**30,
        }
        nested_fields = {
            "x": {"y `z`": 1.5, "a": {"b": {"c": {"d": 1}}}},
            "never": None,
            "hollow": {},
        }
        flat_df = self.flattened(
            spark, json.dumps(first | nested_fields), json.dumps(second | {"x": 2})
        )
        assert dict(flat_df.dtypes) == {
            **dict.fromkeys(["n", "huge", "mixed", "parts"], "variant"),
            **dict.fromkeys(["id_", "x", "x.a.b.c.d"], "bigint"),
            **{
                "id": "int",
                "m": "string",
                "never": "string",
                "N_": "boolean",
                "x.y `z`": "double",
            },
            **{"sizes": "array<bigint>", "tags": "array<string>"},
        }
        renamed_fields = {
            "N_": first.pop("N"),
            "id_": 5,
            "id": 0,
            "x.y `z`": 1.5,
            "x.a.b.c.d": 1,
        }
        rows = [
            json.loads(row)
            for (row,) in flat_df.select(F.to_json(F.struct("*"))).collect()
        ]
        assert rows == [first | renamed_fields, second | {"id": 1, "x": 2}]

    def test_flatten_json_has_no_field_limit(self, spark):
        flat_df = self.flattened(
            spark, json.dumps({"wide": {f"f{n}": n for n in range(2001)}})
        )
        assert len(flat_df.columns) == 2004
        assert_rows_equal(flat_df.select(nested.column("wide.f2000")), [(2000,)])
