"""Build model features from table columns. Nulls are imputed as 0; source columns are unchanged."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.numeric import has_multiple_values

ROWS_PER_TRAINING_TASK = 50_000


def zero_filled(name: str) -> Column:
    """Cast a column to double and replace nulls with 0."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into the vector column ``features``."""
    return df.withColumn(
        "features", array_to_vector(F.array(*map(zero_filled, columns)))
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes columns to z-scores using their means and population standard deviations."""

    columns: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> FeatureScaler:
        """Compute the mean and standard deviation of each column in a single pass."""
        values = [zero_filled(name) for name in columns]
        means, stddevs = df.agg(
            F.array(*[F.avg(value) for value in values]),
            F.array(
                *[
                    F.when(has_multiple_values(v), F.stddev_pop(v)).otherwise(0.0)
                    for v in values
                ]
            ),
        ).first()
        return cls(list(columns), means, stddevs)

    def scores(self) -> list[Column]:
        """Return one z-score expression per column, or 0 for a column that was constant."""
        return [
            (zero_filled(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]


@contextmanager
def training_rows(df: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache ``df`` for iterative training, deterministically partitioned and sorted by ``keys``.

    MLlib seeds its random draws per partition and consumes them in row order, so a reproducible fit
    needs a deterministic layout. This also gives a lost partition the same draws when recomputed.
    """
    num_partitions = max(1, math.ceil(df.count() / ROWS_PER_TRAINING_TASK))
    cached_df = (
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
