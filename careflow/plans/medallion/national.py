"""National silver and gold jobs that process all states and periods in a single run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.numeric import amount_sum
from careflow.functions.periods import period_to_year
from careflow.functions.text import decode
from careflow.operators.layout import evaluate_once
from careflow.operators.skew import cluster_for_write
from careflow.plans.inputs import admission_field, read_valid_admissions
from careflow.plans.medallion.gold import (
    PRESSURE_RATIO,
    aggregate_facility_activity,
    compute_pressure_from_activity,
)
from careflow.plans.medallion.silver import average_capacity, type_admissions
from careflow.schemas import SOURCE_COLUMNS
from careflow.scope import Scope
from careflow.sources import landing
from careflow.sources.lake import Lake, Table

ADMISSIONS = Table("silver", "internacoes_nacional", partition_by=("uf", "competencia"))
PRESSURE = Table("gold", "indicador_capacidade_nacional", partition_by=("uf", "ano"))

STATE_YEAR_KEYS = ["uf", "ano"]
DEFAULT_RELOAD_SCOPE = Scope(months=(12,))


def with_partition_columns(raw: DataFrame, state_codes: Mapping[str, str]) -> DataFrame:
    """Add the ``uf`` and ``competencia`` partition columns, dropping rows where either is null."""
    state = decode(
        admission_field("codigo_uf"), {code: uf for uf, code in state_codes.items()}
    )
    partition_cols = {"uf": state, "competencia": admission_field("competencia")}
    return evaluate_once(raw.select(*SOURCE_COLUMNS), **partition_cols).dropna(
        subset=list(partition_cols)
    )


def type_partitioned_admissions(admissions: DataFrame) -> DataFrame:
    """Convert to the silver schema, keeping the columns added by :func:`with_partition_columns`."""
    return type_admissions(admissions, *map(F.col, ADMISSIONS.partition_by))


def backfill(lake: Lake, raw: DataFrame, states: DataFrame) -> None:
    """Overwrite the entire national silver table."""
    admissions = with_partition_columns(raw, landing.collect_state_codes(states))
    lake.write(
        ADMISSIONS,
        type_partitioned_admissions(
            cluster_for_write(admissions, ADMISSIONS.partition_by)
        ),
    )


def reload_months(lake: Lake, raw: DataFrame, states: DataFrame, scope: Scope) -> None:
    """Overwrite only the national silver partitions for the state and months in ``scope``."""
    in_scope = raw.filter(scope.covers_admission())
    state_codes = landing.collect_state_codes(states)
    for month, period in zip(scope.month_texts, scope.periods):
        typed = type_partitioned_admissions(
            with_partition_columns(
                in_scope.filter(F.col("mes_cmpt") == month), state_codes
            )
        )
        lake.write_partition(
            ADMISSIONS, {"uf": scope.state, "competencia": period}, typed
        )


def compute_pressure_by_state_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute municipal care pressure for each state and year, using all twelve months."""
    admissions = read_valid_admissions(
        spark,
        data_dir,
        "codigo_uf",
        "competencia",
        "municipio_codigo",
        "cnes",
        "dias_permanencia",
    ).withColumn("ano", period_to_year(F.col("competencia")))
    activity = aggregate_facility_activity(
        admissions.dropna(subset="competencia"), ["codigo_uf", "ano"]
    ).join(landing.states(spark, data_dir), "codigo_uf")
    beds = landing.beds(spark, data_dir).withColumn(
        "ano", period_to_year(F.col("comp"))
    )
    return compute_pressure_from_activity(
        activity, average_capacity(beds, STATE_YEAR_KEYS), STATE_YEAR_KEYS
    )


def national_silver_backfill(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    reload: Scope | None = DEFAULT_RELOAD_SCOPE,
) -> DataFrame:
    """Write typed admissions partitioned by state and month, and return per-partition totals.

    After the backfill, the partitions in ``reload`` are reloaded to pick up late-arriving data
    that landed while it was running.
    """
    lake = Lake(spark, base)
    states = landing.states(spark, data_dir)
    backfill(lake, landing.admissions(spark, data_dir), states)
    if reload:
        reload_months(lake, landing.admissions(spark, data_dir), states, reload)
    return (
        lake.read(ADMISSIONS)
        .groupBy(*ADMISSIONS.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("dias_permanencia").alias("total_dias"),
            amount_sum(F.col("valor_total")).alias("valor_total"),
            F.min("data_internacao").alias("first_admission"),
            F.max("data_internacao").alias("last_admission"),
        )
    )


def national_care_pressure(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write municipal admissions per bed, ranked within each state and year; ties share a rank."""
    rank_window = Window.partitionBy(*STATE_YEAR_KEYS).orderBy(
        F.desc_nulls_last(PRESSURE_RATIO)
    )
    ranked = compute_pressure_by_state_and_year(spark, data_dir).withColumn(
        "posicao", F.when(F.col(PRESSURE_RATIO).isNotNull(), F.rank().over(rank_window))
    )
    return Lake(spark, base).store(PRESSURE, ranked)
