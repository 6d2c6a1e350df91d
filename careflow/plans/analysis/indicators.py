"""Chart data and exploratory analysis of the gold indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.numeric import divide_if_positive
from careflow.functions.periods import MONTH_STRINGS
from careflow.functions.text import count_label, month_label
from careflow.operators.correlation import compute_correlations
from careflow.operators.ordering import top_k
from careflow.plans.medallion.gold import (
    BED_MEASURES,
    DEMAND_MEASURES,
    PRESSURE_RATIO,
    compute_pressure_in_scope,
    total_by_month,
)
from careflow.plans.medallion.silver import read_admissions_in_scope
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.sources import landing

RANKING_SIZE = 15


def add_month_labels(seasonality: DataFrame) -> DataFrame:
    """Add a chronological position, month name and formatted count to a year's monthly totals."""
    return top_k(seasonality, len(MONTH_STRINGS), ["mes_competencia"]).select(
        "mes_competencia",
        "posicao",
        month_label(F.col("mes_competencia")).alias("mes_label"),
        "total_internacoes",
        count_label(F.col("total_internacoes")).alias("total_label"),
    )


def rank_by_pressure(indicator: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top municipalities by non-null pressure ratio, breaking ties by lowest code."""
    non_null_df = indicator.select(
        "municipio_codigo", PRESSURE_RATIO, "total_internacoes"
    ).dropna(subset=PRESSURE_RATIO)
    return top_k(non_null_df, size, [F.desc(PRESSURE_RATIO), "municipio_codigo"])


def add_population(indicator: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add names and rates per 1,000 inhabitants. Unmatched municipalities are labelled by code."""
    code = F.col("municipio_codigo").cast("string")
    lookup_df = municipalities.select(
        F.col("municipio_codigo").alias("code"), "nome", "populacao"
    )

    def per_thousand(measure: str) -> Column:
        return divide_if_positive(1000 * F.col(measure), F.col("populacao"))

    return indicator.join(lookup_df, code == F.col("code"), "left").select(
        "municipio_codigo",
        F.coalesce("nome", code).alias("rotulo"),
        "populacao",
        "total_internacoes",
        PRESSURE_RATIO,
        per_thousand("total_internacoes").alias("internacoes_por_mil"),
        per_thousand("leitos_existentes_total").alias("leitos_por_mil"),
    )


def seasonality_series(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build chart data for admissions per month, with month names and formatted counts."""
    return add_month_labels(
        total_by_month(read_admissions_in_scope(spark, data_dir, scope))
    )


def pressure_ranking(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    size: int = RANKING_SIZE,
) -> DataFrame:
    """Build chart data for the municipalities with the most admissions per bed."""
    return rank_by_pressure(compute_pressure_in_scope(spark, data_dir, scope), size)


def indicator_correlations(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute pairwise correlations between municipal indicators to identify redundant ones."""
    indicator = compute_pressure_in_scope(spark, data_dir, scope)
    matrix = compute_correlations(
        indicator, [*DEMAND_MEASURES, *BED_MEASURES, PRESSURE_RATIO]
    )
    return matrix.withColumnRenamed("rows", "municipios")


def pressure_with_population(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return care pressure by municipality name, with admissions and beds per 1,000 inhabitants."""
    indicator = compute_pressure_in_scope(spark, data_dir, scope)
    return add_population(indicator, landing.municipalities(spark, data_dir))
