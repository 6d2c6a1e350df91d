"""Mitigate data skew by salting hot keys to spread their rows across tasks."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.operators.nested import column
from careflow.session import checkpoint, get_fixed_partition_count, run_with_metrics

ROWS_PER_WRITE_TASK = 400_000

_SALTS_PER_TASK = 4
_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")


class HotKeys:
    """Detect and salt keys that hold more than ``1 / parts`` of the rows, with one salt per part.

    By definition there are fewer than ``parts`` hot keys, so they are safe to broadcast.
    ``parts`` is increased if a part would otherwise exceed ``max_part_rows`` rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        parts: int,
        max_part_rows: float = math.inf,
    ) -> None:
        # Struct comparison is null-safe, so a null key can be detected as hot like any other.
        self._key = F.struct(*keys)
        counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
        counts, (total,) = run_with_metrics(checkpoint, counts, F.sum("_rows"))
        self.parts = max(parts, math.ceil((total or 0) / max_part_rows))
        num_salts = F.ceil(F.col("_rows") * self.parts / (total or 1)).alias("_salts")
        self._hot = F.broadcast(
            counts.select(self._key.alias("_hot"), num_salts).filter("_salts > 1")
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add ``_salt``, assigning each row one of its key's salt values."""
        # Include the partition ID to spread exact duplicates, which would otherwise get the same salt.
        hashable_cols = [
            column(name)
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *hashable_cols), F.col("_salts")
        )
        return self._with_salts(rows).withColumn("_salt", salt).drop("_salts")

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return self._with_salts(rows).withColumn("_salt", salt).drop("_salts")

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        joined = rows.withColumn("_hot", self._key).join(self._hot, "_hot", "left")
        return joined.drop("_hot").fillna({"_salts": 1})


def cluster_for_write(
    rows: DataFrame,
    partition_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_WRITE_TASK,
) -> DataFrame:
    """Repartition so each output partition is written by one task, or by several if it is skewed.

    A write task sorts all its rows by the partition columns, so the task count scales with the
    table to keep the average at or below ``rows_per_task``.
    """
    min_parts = get_fixed_partition_count(rows.sparkSession) * _SALTS_PER_TASK
    hot_keys = HotKeys(rows, partition_cols, min_parts, rows_per_task / _SALTS_PER_TASK)
    num_tasks = math.ceil(hot_keys.parts / _SALTS_PER_TASK)
    return (
        hot_keys.deal(rows)
        .repartition(num_tasks, *partition_cols, "_salt")
        .drop("_salt")
    )
