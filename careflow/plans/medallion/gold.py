"""Gold layer: seasonality, demand, capacity and care pressure (admissions per bed).

Care pressure is a relative metric for comparing municipalities, not an occupancy rate: it divides
all admissions in the period by all beds, public or private, where the patients were treated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.numeric import exact_mean, amount_sum, round_to
from careflow.plans.medallion.silver import (
    read_admissions_in_scope,
    read_capacity_in_scope,
    locate_facilities,
)
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.sources.lake import Lake, Table
from careflow.sources.sinks import register_external_table

SEASONALITY = Table("gold", "sazonalidade_mensal")
VOLUME = Table("gold", "volume_por_municipio")
CAPACITY = Table("gold", "capacidade_por_municipio")
PRESSURE = Table("gold", "indicador_capacidade_municipio")

DEMAND_MEASURES = (
    "total_internacoes",
    "permanencia_media_dias",
    "estabelecimentos_distintos",
)
BED_MEASURES = ("leitos_existentes_total", "leitos_sus_total")
PRESSURE_RATIO = "internacoes_por_leito"

BUSIEST_MUNICIPALITIES = """
SELECT row_number() OVER (ORDER BY total_internacoes DESC, municipio_codigo) AS posicao, *
FROM (
    SELECT municipio_codigo, total_internacoes, leitos_existentes_total, internacoes_por_leito
    FROM IDENTIFIER(:indicator)
    ORDER BY total_internacoes DESC, municipio_codigo
    LIMIT 5
)
"""


def _with_municipality_key(admissions: DataFrame) -> DataFrame:
    renamed = admissions.withColumnRenamed(
        "municipio_estabelecimento", "municipio_codigo"
    )
    return renamed.filter(F.col("municipio_codigo").isNotNull())


def _bed_total_columns(*bed_types: str) -> list[Column]:
    return [
        F.sum(f"{bed_type}_media").alias(f"{bed_type}_total") for bed_type in bed_types
    ]


def _with_pressure_ratio(totals: DataFrame) -> DataFrame:
    ratio = F.try_divide("total_internacoes", "leitos_existentes_total")
    return totals.withColumn(PRESSURE_RATIO, round_to(ratio, 2))


def sort_by_month(seasonality: DataFrame) -> DataFrame:
    """Sort seasonality by month. Stored tables do not preserve row order, so sort after reading."""
    return seasonality.orderBy("mes_competencia")


def sort_by_pressure(indicator: DataFrame) -> DataFrame:
    """Sort the indicator by pressure ratio in descending order, with nulls last."""
    return indicator.orderBy(F.desc_nulls_last(PRESSURE_RATIO), "municipio_codigo")


def total_by_month(admissions: DataFrame) -> DataFrame:
    """Aggregate admission count, mean length of stay and spending by reporting month.

    Admissions with a null municipality are included.
    """
    amount = F.col("valor_total")
    return admissions.groupBy("mes_competencia").agg(
        F.count("*").alias("total_internacoes"),
        round_to(F.avg("dias_permanencia"), 1).alias("permanencia_media_dias"),
        round_to(exact_mean(amount), 2).alias("valor_medio_aih"),
        amount_sum(amount).alias("valor_total_periodo"),
    )


def total_by_municipality(admissions: DataFrame) -> DataFrame:
    """Count admissions and facilities and average stay, age and amount by treating municipality."""
    return (
        _with_municipality_key(admissions)
        .groupBy("municipio_codigo")
        .agg(
            F.count("*").alias("total_internacoes"),
            round_to(F.avg("dias_permanencia"), 1).alias("permanencia_media_dias"),
            round_to(F.avg("idade"), 1).alias("idade_media"),
            round_to(exact_mean(F.col("valor_total")), 2).alias("valor_medio_aih"),
            F.count_distinct("cnes").alias("estabelecimentos_distintos"),
        )
    )


def roll_up_capacity(capacity: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sum facility beds by municipality.

    A facility mapped to multiple municipalities contributes its full bed count to each.
    """
    return (
        crosswalk.join(capacity, "cnes")
        .groupBy("municipio_codigo")
        .agg(
            *_bed_total_columns("leitos_existentes", "leitos_sus", "uti_existentes"),
            F.count("*").alias("estabelecimentos_com_leito"),
        )
    )


def pressure_from_totals(volume: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute care pressure from municipal volume and capacity.

    The left join retains municipalities without beds.
    """
    totals = volume.join(capacity, "municipio_codigo", "left")
    return _with_pressure_ratio(
        totals.select("municipio_codigo", *DEMAND_MEASURES, *BED_MEASURES)
    )


def aggregate_facility_activity(
    admissions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate admissions and bed days by municipality and facility for care pressure."""
    return (
        _with_municipality_key(admissions)
        .groupBy(*by, "municipio_codigo", "cnes")
        .agg(F.count("*").alias("admissions"), F.sum("dias_permanencia").alias("days"))
    )


def compute_pressure_from_activity(
    activity: DataFrame, capacity: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute care pressure from :func:`aggregate_facility_activity` output and facility capacity.

    ``activity`` provides both the volume and the crosswalk, so row-level admissions are scanned
    once and never joined.
    """
    totals = (
        activity.join(capacity, [*by, "cnes"], "left")
        .groupBy(*by, "municipio_codigo")
        .agg(
            F.sum("admissions").alias("total_internacoes"),
            round_to(F.sum("days") / F.sum("admissions"), 1).alias(
                "permanencia_media_dias"
            ),
            F.count("cnes").alias("estabelecimentos_distintos"),
            *_bed_total_columns("leitos_existentes", "leitos_sus"),
        )
    )
    return _with_pressure_ratio(totals)


def compute_pressure_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    """Compute care pressure directly from the landing tables, without writing to the lake."""
    activity = aggregate_facility_activity(
        read_admissions_in_scope(spark, data_dir, scope)
    )
    return compute_pressure_from_activity(
        activity, read_capacity_in_scope(spark, data_dir, scope)
    )


def monthly_seasonality(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write monthly admissions, mean stay and spending, and return them sorted by month."""
    monthly_totals = total_by_month(read_admissions_in_scope(spark, data_dir, scope))
    return sort_by_month(Lake(spark, base, scope).store(SEASONALITY, monthly_totals))


def municipal_volume(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write admission volume metrics for each treating municipality."""
    volume = total_by_municipality(read_admissions_in_scope(spark, data_dir, scope))
    return Lake(spark, base, scope).store(VOLUME, volume)


def municipal_capacity(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write bed totals per municipality, counting the facilities that treated patients there."""
    crosswalk = locate_facilities(read_admissions_in_scope(spark, data_dir, scope))
    bed_totals = roll_up_capacity(
        read_capacity_in_scope(spark, data_dir, scope), crosswalk
    )
    return Lake(spark, base, scope).store(CAPACITY, bed_totals)


def care_pressure(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write admissions per bed by treating municipality, and return the rows highest first."""
    indicator = compute_pressure_in_scope(spark, data_dir, scope)
    return sort_by_pressure(Lake(spark, base, scope).store(PRESSURE, indicator))


def gold_external_table(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write care pressure as an external table and query the top 5 municipalities by admissions."""
    lake = Lake(spark, base, scope)
    lake.write(PRESSURE, compute_pressure_in_scope(spark, data_dir, scope))
    register_external_table(spark, PRESSURE.name, lake.path(PRESSURE))
    return spark.sql(BUSIEST_MUNICIPALITIES, args={"indicator": PRESSURE.name})
