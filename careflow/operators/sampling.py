"""Exact-size samples and splits that depend on the seed and the data, not on partitioning.

Randomness comes from hashing values, so a retried task selects the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.hashing import (
    FINGERPRINT_COLUMNS,
    fingerprint_columns,
    row_hash,
)
from careflow.operators.distributions import count_values
from careflow.operators.joins import lookup_join
from careflow.operators.layout import get_parallelism
from careflow.operators.nested import column
from careflow.operators.ordering import add_running_total

SEED = 42

_COPIES_PER_BLOCK = 65_536
_SHUFFLE_BUCKET_BITS = 14


def _hash_columns(seed: int, column_names: Sequence[str]) -> Column:
    return row_hash(seed, [column(name) for name in column_names])


def _explode_counts(counts: DataFrame) -> DataFrame:
    """Explode value counts into one row per occurrence, numbered in ``_copy``.

    Hot values are split into blocks and spread across tasks to avoid skew.
    """
    copies = F.col("copies")
    block_start = F.col("_first")
    block_starts = F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_BLOCK)))
    hot_blocks = counts.filter(copies > _COPIES_PER_BLOCK).withColumn(
        "_first", block_starts
    )
    other_blocks = counts.filter(copies <= _COPIES_PER_BLOCK).withColumn(
        "_first", F.lit(1)
    )
    blocks = hot_blocks.repartition(
        get_parallelism(counts), *hot_blocks.columns
    ).unionByName(other_blocks)
    block_end = F.least(block_start + (_COPIES_PER_BLOCK - 1), copies)
    return blocks.withColumn(
        "_copy", F.explode(F.sequence(block_start, block_end))
    ).drop("copies", "_first")


def sample_value_counts(
    counts: DataFrame, total: int, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` of ``total`` occurrences without replacement and return their value counts."""
    if total <= size:
        return counts
    keys = [name for name in counts.columns if name != "copies"]
    hashed = _explode_counts(counts).withColumn(
        "_ticket", _hash_columns(seed, [*keys, "_copy"])
    )
    # Select the rows with the smallest hashes. Only those up to twelve standard deviations above the
    # expected cutoff are sorted; the probability that this leaves too few is below 1e-30.
    fraction = (size + 12 * math.sqrt(size) + 150) / total
    if fraction < 1:
        hashed = hashed.filter(F.col("_ticket") < int(fraction * 2**64) - 2**63)
    return count_values(hashed.orderBy("_ticket", *keys).limit(size), *keys)


def sample_rows(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer.

    Duplicate rows are sampled individually. Sampling shuffles only 128-bit fingerprints;
    a second scan fetches the selected rows.
    """
    total = df.count()
    if total <= size:
        return df
    fingerprinted = df.withColumns(
        fingerprint_columns([column(name) for name in df.columns])
    )
    sample_counts = sample_value_counts(
        count_values(fingerprinted, *FINGERPRINT_COLUMNS), total, size, seed
    )
    sampled = lookup_join(
        fingerprinted,
        sample_counts.withColumnRenamed("copies", "_drawn"),
        FINGERPRINT_COLUMNS,
    )
    return (
        sampled.distinct()
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_drawn")))
        .select(*map(column, df.columns))
    )


def _assign_random_order(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add ``running``, each row's 1-based position in a random order. Keys must be unique."""
    key_hash = _hash_columns(seed, keys)
    bucket = F.shiftright(key_hash, 64 - _SHUFFLE_BUCKET_BITS)
    return add_running_total(df, [], [key_hash, *keys], F.lit(1), bucket)


def train_test_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for exactly ``ceil(test_fraction * n)`` rows. Keys must be unique."""
    ratio = Fraction(test_fraction).limit_denominator(100_000)
    held_out = (F.col("running") - 1) * ratio.denominator < F.col(
        "total"
    ) * ratio.numerator
    return _assign_random_order(df, keys, seed).select(
        *df.columns, held_out.alias("held_out")
    )


def assign_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold``, distributing non-null keys evenly. Rows with equal keys share a fold."""
    fold = ((F.col("running") - 1) % num_folds).cast("int").alias("fold")
    key_folds = _assign_random_order(df.select(*keys).distinct(), keys, seed).select(
        *keys, fold
    )
    return df.join(key_folds, list(keys))
