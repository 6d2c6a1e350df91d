"""Exact quantiles and histograms, computed from value counts instead of raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.operators.joins import lookup_join
from careflow.operators.ordering import add_running_total
from careflow.session import checkpoint, materialize

UPPER_QUANTILES = {"mediana": 0.5, "p90": 0.9, "p99": 0.99}

# Buckets per natural-log unit: each spans about 6%, and 23,000 of them cover all doubles.
_BUCKETS_PER_LOG_UNIT = 16
_SPLITS_PER_BUCKET = 1024


def value_bucket(value: Column) -> Column:
    """Map a value to one of a bounded set of narrow log-scale buckets, in ascending order."""
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )


def count_values(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per distinct combination of values, with its row count in ``copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute each group's quantiles from value counts, as the value at rank ``ceil(p * n)``.

    ``probabilities`` maps output column names to ``p``. There is no interpolation, and nulls are
    ignored. ``aggregates`` are additional aggregates over the value counts. Without keys the result
    is always a single row.
    """
    value = F.col(value_col)
    non_null_df = checkpoint(counts_df).filter(value.isNotNull())
    cumulative_df = add_running_total(
        non_null_df, keys, [value_col], F.col("copies"), value_bucket(value)
    )

    def quantile(probability: float) -> Column:
        # Use integer arithmetic: in floating point, 0.07 * 100 would slightly exceed rank 7.
        fraction = Fraction(probability).limit_denominator(100_000)
        reaches_rank = (
            F.col("running") * fraction.denominator
            >= F.col("total") * fraction.numerator
        )
        return F.min(F.when(reaches_rank, value))

    quantiles = [quantile(p).alias(name) for name, p in probabilities.items()]
    return cumulative_df.groupBy(*keys).agg(*quantiles, *aggregates)


def filter_above_median(
    df: DataFrame, keys: Sequence[str], value_col: str, factor: float
) -> DataFrame:
    """Keep rows above ``factor`` times their group's exact median, and add the ``median`` column.

    This suits high-cardinality values, whose value counts would be as large as the table. The first
    pass counts rows per bucket to find the bucket that contains each median. The second keeps only
    the rows in that bucket or above ``factor`` times its minimum. Keys and values must be non-null,
    and ``factor`` must be non-negative.
    """
    value = F.col(value_col)
    row_count = F.col("copies")
    group_window = Window.partitionBy(*keys)
    # Rank of the group's median row relative to the end of each bucket.
    median_offset = F.ceil(F.sum(row_count).over(group_window) / 2) - F.sum(
        row_count
    ).over(group_window.orderBy("_band"))
    median_buckets_df = (
        df.groupBy(*keys, value_bucket(value).alias("_band"))
        .agg(
            F.count("*").alias("copies"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )
        .withColumn("_depth", median_offset + row_count)
        .filter(F.col("_depth").between(1, row_count))
        .select(*keys, "_low", "_high", "_depth")
    )
    low, high = F.col("_low"), F.col("_high")
    in_median_bucket = value.between(low, high)
    is_candidate = value > factor * low
    filtered_df = materialize(
        lookup_join(df, median_buckets_df, keys).filter(in_median_bucket | is_candidate)
    )

    counts_df = count_values(
        filtered_df.filter(in_median_bucket), *keys, low, high, "_depth", value
    )
    sub_bucket = F.floor(F.try_divide(value - low, high - low) * _SPLITS_PER_BUCKET)
    medians_df = (
        add_running_total(counts_df, keys, [value_col], row_count, sub_bucket)
        .filter(F.col("running") >= F.col("_depth"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"))
    )
    candidates_df = filtered_df.filter(is_candidate).select(*df.columns)
    return lookup_join(candidates_df, medians_df, keys).filter(
        value > factor * F.col("median")
    )


def approximate_quantiles(
    value: Column, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return quantile aggregates from one mergeable sketch, within ``rank_error * n`` ranks."""
    sketch = F.percentile_approx(
        value, list(probabilities.values()), round(1 / rank_error)
    )
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]


def get_histogram_bounds(counts_df: DataFrame, value_col: str) -> tuple[float, float]:
    """Return the minimum and maximum value, padded by 0.5 on each side if they are equal."""
    low, high = (
        float(bound or 0)
        for bound in counts_df.agg(F.min(value_col), F.max(value_col)).first()
    )
    return (low, high) if low < high else (low - 0.5, high + 0.5)


def compute_histogram(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bounds: tuple[float, float],
    num_bins: int,
) -> DataFrame:
    """Aggregate value counts into ``num_bins`` equal-width bins per group, including empty bins.

    A bin includes its ``lower_edge`` and excludes its ``upper_edge``; the last bin includes both.
    ``share`` is the bin's ``frequency`` divided by the total over the group's bins.
    """
    low, high = bounds
    raw_bin = (
        F.floor((F.col(value_col).cast("double") - low) * num_bins / (high - low)) + 1
    )
    groups_df = (
        counts_df.filter(F.col(value_col).between(low, high))
        .groupBy(*keys, F.least(raw_bin, F.lit(num_bins)).cast("int").alias("bin"))
        .agg(F.sum("copies").alias("frequency"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "frequency"))).alias(
                "filled"
            ),
            F.sum("frequency").alias("total"),
        )
        .filter(F.col("total") > 0)
    )
    bin_number = F.col("bin")
    frequency = F.coalesce(F.try_element_at("filled", bin_number), F.lit(0))
    return groups_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    ).select(
        *keys,
        "bin",
        (low + float(high - low) * (bin_number - 1) / num_bins).alias("lower_edge"),
        (low + float(high - low) * bin_number / num_bins).alias("upper_edge"),
        frequency.alias("frequency"),
        (frequency / F.col("total")).alias("share"),
    )
