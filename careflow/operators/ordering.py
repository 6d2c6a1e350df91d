"""Rankings and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], rank: str = "posicao"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order_by: Sequence[Column | str],
    rank: str = "posicao",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    band: Column,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` per group, and the group ``total``.

    ``band`` splits the sort order into range buckets and must be non-decreasing in that order.
    Buckets are summed in separate tasks, and only their subtotals are combined per group.
    """
    # Struct equality is null-safe, so a null key forms a regular group.
    bucketed_df = df.withColumn("_band", F.struct(*keys, band.alias("_range")))
    subtotals_df = bucketed_df.groupBy("_band").agg(F.sum(weight).alias("_weight"))
    group_window = Window.partitionBy(*[F.col("_band")[key] for key in keys])
    offsets_df = subtotals_df.select(
        "_band",
        (
            F.sum("_weight").over(group_window.orderBy("_band._range"))
            - F.col("_weight")
        ).alias("_before"),
        F.sum("_weight").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy("_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn("running", F.sum(weight).over(running_window))
        .join(offsets_df, "_band")
        .withColumn("running", F.col("running") + F.col("_before"))
        .drop("_band", "_before")
    )
