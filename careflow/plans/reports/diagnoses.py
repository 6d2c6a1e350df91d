"""Diagnosis reports: admission volume, length of stay and billed amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators.distributions import (
    UPPER_QUANTILES,
    filter_above_median,
    approximate_quantiles,
)
from careflow.operators.joins import lookup_join
from careflow.operators.ordering import top_k_per_group
from careflow.plans.inputs import read_valid_admissions
from careflow.session import checkpoint

_STAY_COLUMN = "dias_permanencia"
_AMOUNT_QUANTILE_ERROR = 0.001


def _read_diagnosed_admissions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    admissions = read_valid_admissions(spark, data_dir, "diagnostico", *columns)
    return admissions.dropna(subset="diagnostico")


def _aggregate_diagnosis_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admission count and mean stay by municipality and diagnosis, checkpointed for reuse."""
    return checkpoint(
        _read_diagnosed_admissions(spark, data_dir, "municipio_codigo", _STAY_COLUMN)
        .dropna(subset="municipio_codigo")
        .groupBy("municipio_codigo", "diagnostico")
        .agg(
            F.count("*").alias("total_internacoes"),
            F.avg(_STAY_COLUMN).alias("permanencia_media_dias"),
        )
    )


def top_diagnoses_by_municipality(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the top ``size`` diagnoses per treating municipality, with their share of admissions."""
    demand = _aggregate_diagnosis_demand(spark, data_dir)
    admission_count = F.col("total_internacoes")
    totals = demand.groupBy("municipio_codigo").agg(
        F.sum(admission_count).alias("all_rows")
    )
    top_diagnoses = top_k_per_group(
        demand, ["municipio_codigo"], size, [admission_count.desc(), "diagnostico"]
    )
    return top_diagnoses.join(totals, "municipio_codigo").select(
        "municipio_codigo",
        "posicao",
        "diagnostico",
        admission_count,
        (admission_count / F.col("all_rows")).alias("share"),
        "permanencia_media_dias",
    )


def frequent_demand_pairs(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return the (municipality, diagnosis) pairs with at least ``1 / one_in`` of the admissions.

    Counts are exact: there are far fewer pairs than admissions, and they are partially aggregated
    before the shuffle.
    """
    demand = _aggregate_diagnosis_demand(spark, data_dir)
    admission_count = F.col("total_internacoes")
    total = F.lit(demand.agg(F.sum(admission_count)).first()[0]).cast("bigint")
    return demand.filter(admission_count * one_in >= total).select(
        "municipio_codigo",
        "diagnostico",
        admission_count.alias("estimated_rows"),
        total.alias("total_rows"),
    )


def case_mix_adjusted_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's bed days with those expected from the national mean per diagnosis."""

    def read_stays(*columns: str) -> DataFrame:
        admissions = read_valid_admissions(
            spark, data_dir, "diagnostico", _STAY_COLUMN, *columns
        )
        return admissions.fillna({"diagnostico": ""})

    mean_stays = (
        read_stays().groupBy("diagnostico").agg(F.avg(_STAY_COLUMN).alias("usual"))
    )
    return (
        lookup_join(
            read_stays("cnes").dropna(subset="cnes"), mean_stays, ["diagnostico"]
        )
        .groupBy("cnes")
        .agg(
            F.count("*").alias("total_internacoes"),
            F.sum(_STAY_COLUMN).alias("observed_days"),
            F.sum("usual").alias("expected_days"),
        )
        .withColumn("stay_ratio", F.try_divide("observed_days", "expected_days"))
    )


def amount_outliers(spark: SparkSession, data_dir: str, factor: float = 4) -> DataFrame:
    """Return the admissions billed at over ``factor`` times the exact median for their diagnosis."""
    admissions = _read_diagnosed_admissions(
        spark, data_dir, "n_aih", "cnes", _STAY_COLUMN, "valor_total"
    )
    amount = F.col("valor_total")
    median = F.col("median_amount")
    return (
        filter_above_median(admissions, ["diagnostico"], "valor_total", factor)
        .withColumnRenamed("median", "median_amount")
        .filter(median > 0)
        .select("n_aih", "cnes", "diagnostico", _STAY_COLUMN, amount, median)
        .withColumn("multiple", amount / median)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and approximate quantiles of billed amounts per diagnosis."""
    amount = F.col("valor_total")
    return (
        _read_diagnosed_admissions(spark, data_dir, "valor_total")
        .groupBy("diagnostico")
        .agg(
            F.count("*").alias("total_internacoes"),
            F.min(amount).alias("minimo"),
            *approximate_quantiles(amount, UPPER_QUANTILES, _AMOUNT_QUANTILE_ERROR),
            F.max(amount).alias("maximo"),
        )
    )
