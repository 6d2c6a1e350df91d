"""Control partitioning and avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before costly parsing. Large scans are unchanged."""
    return (
        df.repartition(get_parallelism(df))
        if df.rdd.getNumPartitions() < get_parallelism(df)
        else df
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a regular column's expression into every filter on it. Filters cannot
    be pushed through a generator, so a single-row generator serves as an optimization barrier.
    """
    temp_columns = {f"_draft_{name}": expr for name, expr in columns.items()}
    barrier = F.inline(F.array(F.struct(*temp_columns))).alias(*columns)
    return df.withColumns(temp_columns).select("*", barrier).drop(*temp_columns)
