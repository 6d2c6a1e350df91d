"""Data quality audits for admissions in the landing zone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.errors import DataQualityError, MissingDataError
from careflow.functions.numeric import amount_sum, sum_where
from careflow.functions.periods import MONTH_STRINGS, utc_date
from careflow.functions.text import file_name
from careflow.operators.distributions import exact_quantiles, count_values
from careflow.operators.layout import repartition_small_scan
from careflow.plans.inputs import (
    admission_field,
    validate_admissions,
    read_valid_admissions,
    filter_rejected_admissions,
)
from careflow.schemas import SOURCE_COLUMNS
from careflow.scope import DEFAULT_SCOPE, MONTHLY_FILE_NAME
from careflow.session import checkpoint, create_literal_df
from careflow.sources import landing
from careflow.sources.lake import Lake, Table

log = logging.getLogger(__name__)

QUARANTINE = Table("quarantine", "internacoes")
LATE_AFTER_DAYS = 90


def measure_coverage(raw: DataFrame, states: DataFrame, year: int) -> DataFrame:
    """Count rows and files per state and month of ``year``, and check the expected file landed."""
    month = F.when(F.col("ano_cmpt") == str(year), F.col("mes_cmpt")).alias("month")
    state = admission_field("codigo_uf").alias("codigo_uf")
    counts_by_file = checkpoint(count_values(raw, "file_path", state, month))
    monthly_counts = counts_by_file.groupBy("codigo_uf", "month").agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("file_count")
    )
    landed_files = counts_by_file.select(
        file_name(F.col("file_path")).alias("expected_file"),
        F.lit(True).alias("file_landed"),
    ).distinct()
    month_number = F.col("month").cast("int")
    expected_file = F.format_string(
        MONTHLY_FILE_NAME, "uf", F.lit(year % 100), month_number
    )
    return (
        states.withColumn("month", F.explode(F.lit(MONTH_STRINGS)))
        .withColumn("expected_file", expected_file)
        .join(monthly_counts, ["codigo_uf", "month"], "left")
        .join(landed_files, "expected_file", "left")
        .fillna({"row_count": 0, "file_count": 0, "file_landed": False})
        .select(
            "uf",
            (year * 100 + month_number).alias("competencia"),
            "row_count",
            "file_count",
            (F.col("row_count") == 0).alias("is_missing"),
            "expected_file",
            "file_landed",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string columns in one scan: null, blank and distinct counts, max length and mode."""
    value, frequency = F.col("value"), F.col("copies")
    value_counts = count_values(
        df.unpivot([], df.columns, "column_name", "value"), "column_name", value
    )
    # Add a zero-count row per column so every column is profiled even when the input is empty.
    placeholder_rows = [(name, None, 0) for name in df.columns]
    value_counts = value_counts.union(
        create_literal_df(
            df.sparkSession, placeholder_rows, "name string, v string, n bigint"
        )
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return value_counts.groupBy("column_name").agg(
        sum_where(value.isNull(), frequency).alias("null_rows"),
        sum_where(F.trim(value) == "", frequency).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_rows"),
    )


def period_coverage(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_SCOPE.year
) -> DataFrame:
    """Report coverage per state and month; warn on missing months and raise if all are missing."""
    raw = landing.admissions(spark, data_dir)
    states = landing.states(spark, data_dir)
    coverage = checkpoint(measure_coverage(raw, states, year))
    gap_label = F.when(F.col("is_missing"), F.concat_ws(" ", "uf", "competencia"))
    gaps, expected_count = coverage.agg(
        F.sort_array(F.collect_list(gap_label)), F.count("*")
    ).first()
    if len(gaps) == expected_count:
        raise MissingDataError(f"no state has admissions for any month of {year}")
    if gaps:
        log.warning(
            "no admissions for %d of %d months: %s",
            len(gaps),
            expected_count,
            ", ".join(gaps),
        )
    return coverage


def admission_quarantine(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Quarantine the full rows rejected by the silver layer and list them with their reasons."""
    rejected = filter_rejected_admissions(landing.admissions(spark, data_dir))
    quarantined = Lake(spark, base).store(QUARANTINE, rejected)
    return quarantined.select(
        "n_aih", "file_path", "cnes", "dias_perm", "val_tot", "reason"
    )


def admission_date_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count malformed, missing and inconsistent dates per landed file.

    With ``strict``, any malformed date raises ``DataQualityError`` listing up to ten failing files.
    """
    date_columns = {"dt_inter": "data_internacao", "dt_saida": "data_saida"}
    admissions = read_valid_admissions(
        spark,
        data_dir,
        "file_path",
        "dias_permanencia",
        *date_columns,
        *date_columns.values(),
    )
    malformed_admission, malformed_discharge = (
        F.col(raw).isNotNull() & F.col(parsed).isNull()
        for raw, parsed in date_columns.items()
    )
    stay_days = F.datediff("data_saida", "data_internacao")
    file_stats = (
        admissions.groupBy("file_path")
        .agg(
            F.count("*").alias("valid_rows"),
            F.count_if(malformed_admission | malformed_discharge).alias(
                "malformed_rows"
            ),
            F.count_if(F.isnull("dt_inter") | F.isnull("dt_saida")).alias(
                "missing_rows"
            ),
            F.count_if(stay_days < 0).alias("reversed_rows"),
            F.count_if(
                (stay_days >= 0) & (stay_days != F.col("dias_permanencia"))
            ).alias("mismatch_rows"),
        )
        .withColumn("passes", F.col("malformed_rows") == 0)
    )
    if strict and (
        failed_files := file_stats.filter(~F.col("passes"))
        .orderBy("file_path")
        .take(10)
    ):
        details = ", ".join(
            f"{row.file_path} ({row.malformed_rows} rows)" for row in failed_files
        )
        raise DataQualityError(f"malformed dates, first in: {details}")
    return file_stats


def admission_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw admission column: null, blank and distinct counts, max length and mode."""
    return profile_columns(
        repartition_small_scan(
            landing.admissions(spark, data_dir).select(*SOURCE_COLUMNS)
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts per state and month: invalid, missing a municipality or included."""
    raw = landing.admissions(spark, data_dir)
    keys = ["codigo_uf", "ano_cmpt", "mes_cmpt"]
    is_valid = F.col("reason").isNull()
    has_municipality = F.col("municipio_codigo").isNotNull()
    totals = (
        validate_admissions(raw, *keys, "municipio_codigo", "valor_total")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_valid).alias("invalid_rows"),
            F.count_if(is_valid & ~has_municipality).alias("no_municipality_rows"),
            F.count_if(is_valid & has_municipality).alias("municipal_rows"),
            amount_sum(F.when(is_valid, F.col("valor_total")).otherwise(0.0)).alias(
                "valor_total"
            ),
        )
    )
    # n_aih is nearly unique, so count it separately to keep the other measures out of its shuffle.
    duplicate_counts = raw.groupBy(
        *[admission_field(key).alias(f"_{key}") for key in keys]
    ).agg((F.count("n_aih") - F.count_distinct("n_aih")).alias("surplus_rows"))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return totals.join(duplicate_counts, join_condition).select(
        *totals.columns, "surplus_rows"
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from discharge to landing, to tell when a month's figures are complete."""
    keys = ["codigo_uf", "competencia"]
    delay = F.col("delay")
    delay_counts = (
        read_valid_admissions(spark, data_dir, *keys, "data_saida", "landed_at")
        .dropna(subset=keys)
        .withColumn("delay", F.datediff(utc_date(F.col("landed_at")), "data_saida"))
        .filter(delay >= 0)
        .groupBy(*keys, delay)
        .agg(F.count("*").alias("copies"), F.max("landed_at").alias("landed_at"))
    )
    quantiles = {"median_delay": 0.5, "p90_delay": 0.9}
    return exact_quantiles(
        delay_counts,
        keys,
        "delay",
        quantiles,
        F.sum("copies").alias("row_count"),
        sum_where(delay > LATE_AFTER_DAYS, F.col("copies")).alias("late_rows"),
        F.max("landed_at").alias("last_landed_at"),
    ).select(*keys, "row_count", *quantiles, "late_rows", "last_landed_at")
