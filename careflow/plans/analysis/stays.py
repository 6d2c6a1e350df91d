"""Length-of-stay statistics and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.numeric import sum_where
from careflow.operators.distributions import (
    UPPER_QUANTILES,
    approximate_quantiles,
    exact_quantiles,
    compute_histogram,
    count_values,
    get_histogram_bounds,
)
from careflow.operators.sampling import SEED, sample_rows, sample_value_counts
from careflow.plans.inputs import LONG_STAY_DAYS, read_valid_admissions
from careflow.plans.medallion.silver import read_admissions_in_scope
from careflow.schemas import ADMISSION_RECORD
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import checkpoint, run_with_metrics
from careflow.sources import landing

SAMPLE_SIZE = 50_000
HISTOGRAM_BINS = 30
HISTOGRAM_CAP_DAYS = 60

_STAY_COLUMN = "dias_permanencia"
_QUANTILE_RELATIVE_ERROR = 0.0001


def summarise_stays(
    admissions: DataFrame, long_stay_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Return one row with min, max, approximate quantiles and long-stay count, in a single pass."""
    stay_days = F.col(_STAY_COLUMN)
    return admissions.agg(
        F.min(stay_days).alias("minimo"),
        *approximate_quantiles(stay_days, UPPER_QUANTILES, _QUANTILE_RELATIVE_ERROR),
        F.max(stay_days).alias("maximo"),
        F.count_if(stay_days > long_stay_days).alias("internacoes_longa_permanencia"),
    )


def summarise_stays_exactly(
    admissions: DataFrame, by: Sequence[str] = (), long_stay_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Like :func:`summarise_stays`, but per group, with exact quantiles and an admission count."""
    long_stay_column = "internacoes_longa_permanencia"
    return exact_quantiles(
        count_values(admissions, *by, _STAY_COLUMN),
        by,
        _STAY_COLUMN,
        UPPER_QUANTILES,
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total_internacoes"),
        F.min(_STAY_COLUMN).alias("minimo"),
        F.max(_STAY_COLUMN).alias("maximo"),
        sum_where(F.col(_STAY_COLUMN) > long_stay_days, F.col("copies")).alias(
            long_stay_column
        ),
    ).select(
        *by, "total_internacoes", "minimo", *UPPER_QUANTILES, "maximo", long_stay_column
    )


def _count_capped_stays(admissions: DataFrame, cap_days: int, *by: str) -> DataFrame:
    return count_values(
        admissions, *by, F.least(_STAY_COLUMN, F.lit(cap_days)).alias(_STAY_COLUMN)
    )


def sampled_stay_histogram(
    admissions: DataFrame,
    size: int = SAMPLE_SIZE,
    cap_days: int = HISTOGRAM_CAP_DAYS,
    num_bins: int = HISTOGRAM_BINS,
    seed: int = SEED,
) -> DataFrame:
    """Bin a uniform sample of stays, each capped at ``cap_days``, over the sample's range."""
    stay_counts, (total,) = run_with_metrics(
        checkpoint, _count_capped_stays(admissions, cap_days), F.sum("copies")
    )
    sample = checkpoint(sample_value_counts(stay_counts, total or 0, size, seed))
    return compute_histogram(
        sample, [], _STAY_COLUMN, get_histogram_bounds(sample, _STAY_COLUMN), num_bins
    ).drop("share")


def stay_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarise length of stay: min, max, approximate percentiles and stays over 90 days."""
    return summarise_stays(read_admissions_in_scope(spark, data_dir, scope))


def stay_summary_exact(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarise length of stay with exact percentiles, for use in published statistics."""
    return summarise_stays_exactly(read_admissions_in_scope(spark, data_dir, scope))


def stay_histogram_sampled(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build histogram chart data from a sample of 50,000 stays, each capped at 60 days."""
    return sampled_stay_histogram(read_admissions_in_scope(spark, data_dir, scope))


def stay_histogram_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a length-of-stay histogram per state, with fixed two-day bins for comparability."""
    admissions = read_valid_admissions(spark, data_dir, "codigo_uf", _STAY_COLUMN)
    stay_counts = _count_capped_stays(
        admissions.dropna(subset="codigo_uf"), HISTOGRAM_CAP_DAYS, "codigo_uf"
    )
    histogram = compute_histogram(
        stay_counts,
        ["codigo_uf"],
        _STAY_COLUMN,
        (0, HISTOGRAM_CAP_DAYS),
        HISTOGRAM_BINS,
    )
    return histogram.withColumns(
        {c: F.col(c).cast("int") for c in ("lower_edge", "upper_edge")}
    )


def stay_quantiles_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles and long-stay counts per treating municipality."""
    admissions = read_valid_admissions(
        spark, data_dir, "municipio_codigo", _STAY_COLUMN
    )
    with_municipality_df = admissions.dropna(subset="municipio_codigo")
    return summarise_stays_exactly(with_municipality_df, ["municipio_codigo"])


def long_stays_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stays over 90 days, and their bed days, by diagnosis group."""
    is_long_stay = F.col(_STAY_COLUMN) > LONG_STAY_DAYS
    group_totals = (
        read_valid_admissions(spark, data_dir, "grupo", _STAY_COLUMN)
        .groupBy("grupo")
        .agg(
            F.count("*").alias("total_internacoes"),
            F.count_if(is_long_stay).alias("long_stays"),
            sum_where(is_long_stay, F.col(_STAY_COLUMN)).alias("long_stay_days"),
        )
    )
    # The unpartitioned window is safe: at most 27 rows, one per letter plus the null group.
    total_long_stays = F.sum("long_stays").over(Window.partitionBy())
    return group_totals.withColumns(
        {
            "long_stay_rate": F.col("long_stays") / F.col("total_internacoes"),
            "share_of_long_stays": F.try_divide("long_stays", total_long_stays),
        }
    )


def admission_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of raw admissions, valid or not, for inspection."""
    records = landing.admissions(spark, data_dir).select(*ADMISSION_RECORD.names)
    return sample_rows(records, size, seed)
