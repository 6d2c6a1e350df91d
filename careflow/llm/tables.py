"""Read corpus tables from a data directory and select bounded subsets for use by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators.sampling import sample_value_counts
from careflow.session import checkpoint, run_with_metrics
from careflow.sources import landing


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(landing.path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def sample_labels(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Hash-sample at most ``max_rows`` rows of ``doc_id`` and ``label``, safe to broadcast.

    Labels other than 0 and 1 are ignored. A document with both labels resolves to 1.
    """
    valid_df = labels_df.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    copies_col = F.lit(1).cast("long").alias("copies")
    deduped_df = (
        valid_df.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), copies_col)
    )
    deduped_df, (total,) = run_with_metrics(checkpoint, deduped_df, F.count("*"))
    return sample_value_counts(deduped_df, total, max_rows).drop("copies")


def filter_most_frequent(counts_df: DataFrame, max_rows: int) -> DataFrame:
    """Filter on ``count`` using the lowest power-of-two threshold that keeps at most ``max_rows``.

    Unlike a sort with a limit, this avoids a single-task bottleneck. ``counts_df`` is read twice.
    """
    bit_length_col = F.length(F.bin("count")).alias("magnitude")
    cumulative_rows = 0
    for bit_length, n_rows in sorted(
        counts_df.groupBy(bit_length_col).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return counts_df.filter(F.col("count") >= 2**bit_length)
    return counts_df
