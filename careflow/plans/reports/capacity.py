"""Reports comparing demand with bed capacity by facility, month and night.

Admissions are always aggregated to one row per facility and period before the join with beds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.numeric import divide_if_positive, sum_where
from careflow.functions.periods import (
    is_valid_period,
    month_index,
    period_at,
    date_to_period,
    period_to_year,
)
from careflow.plans.inputs import (
    bed_reports,
    aggregate_monthly_beds,
    read_valid_admissions,
)
from careflow.plans.medallion.gold import aggregate_facility_activity
from careflow.plans.medallion.silver import (
    read_admissions_in_scope,
    average_capacity,
    read_capacity_in_scope,
)
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.sources import landing

_DAYS_OF_MONTH = range(1, 32)


def compute_nightly_census(stays: DataFrame) -> DataFrame:
    """Return the non-zero nightly patient counts per facility and calendar month in ``patients``.

    Stays are split at month boundaries and partially aggregated by night within each task, so even
    the busiest facility contributes only one row per task and month to the single shuffle.
    """
    start_date = F.col("data_internacao")
    end_date = F.date_sub("data_saida", 1)
    month_span = month_index(date_to_period(end_date)) - month_index(
        date_to_period(start_date)
    )
    month_start = F.add_months(F.trunc(start_date, "month"), F.col("offset"))
    stay_segments = (
        stays.filter(start_date <= end_date)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), month_span)))
        .select(
            "cnes",
            date_to_period(month_start).alias("competencia"),
            F.dayofmonth(F.greatest(start_date, month_start)).alias("first_night"),
            F.dayofmonth(F.least(end_date, F.last_day(month_start))).alias(
                "last_night"
            ),
        )
    )
    first_night = F.col("first_night")
    last_night = F.col("last_night")
    nightly_counts = [
        sum_where(F.lit(day).between(first_night, last_night), F.lit(1))
        for day in _DAYS_OF_MONTH
    ]
    # Keep rows narrow, as a downstream join sorts them. Like bed counts, nightly counts fit an int.
    nonzero_counts = F.array_remove(F.array(*nightly_counts), 0).cast("array<int>")
    return stay_segments.groupBy("cnes", "competencia").agg(
        nonzero_counts.alias("patients")
    )


def facility_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute admissions per bed and per public bed for each facility and year."""
    demand = (
        read_valid_admissions(spark, data_dir, "cnes", "ano", "dias_permanencia")
        .dropna(subset=["cnes", "ano"])
        .groupBy("cnes", "ano")
        .agg(
            F.count("*").alias("total_internacoes"),
            F.avg("dias_permanencia").alias("permanencia_media_dias"),
        )
    )
    beds = landing.beds(spark, data_dir).withColumn(
        "ano", period_to_year(F.col("comp"))
    )
    capacity = average_capacity(beds, ["ano"]).select(
        "cnes",
        "ano",
        F.col("leitos_existentes_media").alias("leitos"),
        F.col("leitos_sus_media").alias("leitos_sus"),
    )
    admissions = F.col("total_internacoes")
    return demand.join(capacity, ["cnes", "ano"], "left").withColumns(
        {
            "internacoes_por_leito": divide_if_positive(admissions, F.col("leitos")),
            "internacoes_por_leito_sus": divide_if_positive(
                admissions, F.col("leitos_sus")
            ),
        }
    )


def apportioned_care_pressure(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute care pressure without double-counting beds across municipalities.

    The main indicator counts all of a facility's beds in every municipality it appears in. This
    report apportions them by share of admissions and returns both ratios, unrounded.
    """
    admissions = F.col("admissions")
    beds = F.col("leitos_existentes_media")
    share = admissions / F.sum(admissions).over(Window.partitionBy("cnes"))
    return (
        aggregate_facility_activity(read_admissions_in_scope(spark, data_dir, scope))
        .join(read_capacity_in_scope(spark, data_dir, scope), "cnes", "left")
        .withColumn("own_beds", beds * share)
        .groupBy("municipio_codigo")
        .agg(
            F.sum(admissions).alias("total_internacoes"),
            F.sum(beds).alias("leitos_existentes_total"),
            F.sum("own_beds").alias("leitos_rateados"),
            divide_if_positive(F.sum(admissions), F.sum(beds)).alias(
                "internacoes_por_leito"
            ),
            divide_if_positive(F.sum(admissions), F.sum("own_beds")).alias(
                "pressao_rateada"
            ),
        )
    )


def monthly_pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's admissions per bed month over month and year over year."""
    monthly_pressure = (
        read_valid_admissions(
            spark, data_dir, "municipio_codigo", "competencia", "cnes"
        )
        .dropna(subset=["municipio_codigo", "competencia"])
        .groupBy("municipio_codigo", "competencia", "cnes")
        .agg(F.count("*").alias("admissions"))
        .join(
            aggregate_monthly_beds(landing.beds(spark, data_dir)),
            ["cnes", "competencia"],
            "left",
        )
        .groupBy("municipio_codigo", "competencia")
        .agg(
            F.sum("admissions").alias("total_internacoes"),
            F.sum("leitos").alias("leitos"),
        )
        .withColumn(
            "internacoes_por_leito",
            divide_if_positive(F.col("total_internacoes"), F.col("leitos")),
        )
        .withColumn("month", month_index(F.col("competencia")))
    )
    municipality_window = Window.partitionBy("municipio_codigo").orderBy("month")

    def lag_pressure(months: int) -> Column:
        return F.max("internacoes_por_leito").over(
            municipality_window.rangeBetween(-months, -months)
        )

    with_lags = monthly_pressure.withColumns(
        {"previous_month": lag_pressure(1), "previous_year": lag_pressure(12)}
    )
    return with_lags.drop("month")


def bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual bed occupancy per facility and month from patient-nights.

    Only stays whose dates match their length of stay are counted, which excludes placeholder dates.
    """
    stays = read_valid_admissions(
        spark, data_dir, "cnes", "data_internacao", "data_saida", "dias_permanencia"
    ).filter(
        F.col("cnes").isNotNull()
        & (F.datediff("data_saida", "data_internacao") == F.col("dias_permanencia"))
    )
    census = compute_nightly_census(stays).join(
        aggregate_monthly_beds(landing.beds(spark, data_dir)),
        ["cnes", "competencia"],
        "left",
    )
    beds = F.col("leitos")
    period = F.col("competencia")
    patient_nights = F.aggregate(
        "patients", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    nights_over_capacity = F.size(F.filter("patients", lambda count: count > beds))
    days_in_month = F.dayofmonth(
        F.last_day(F.make_date(period_to_year(period), period % 100, F.lit(1)))
    )
    return census.withColumn("patient_nights", patient_nights).select(
        "cnes",
        period.alias("comp"),
        "patient_nights",
        F.array_max("patients").cast("long").alias("peak_patients"),
        beds,
        divide_if_positive(
            F.col("patient_nights"), beds.cast("long") * days_in_month
        ).alias("occupancy"),
        F.when(beds > 0, nights_over_capacity).alias("nights_over_capacity"),
    )


def bed_panel_filled(
    spark: SparkSession, data_dir: str, closing_month: int = 202412
) -> DataFrame:
    """Forward-fill each facility's monthly bed count through ``closing_month``."""
    period = F.col("competencia")
    month = F.col("month")
    reports = bed_reports(landing.beds(spark, data_dir)).withColumnRenamed(
        "comp", "competencia"
    )
    monthly_beds = (
        reports.filter(F.col("cnes").isNotNull() & (F.col("leitos_existentes") >= 0))
        .filter(is_valid_period(period) & (period <= closing_month))
        .groupBy("cnes", period)
        .agg(F.max("leitos_existentes").alias("leitos_existentes"))
    )
    next_period = F.lead(period).over(Window.partitionBy("cnes").orderBy(period))
    fill_end_month = F.coalesce(
        month_index(F.col("next")) - 1, month_index(F.lit(closing_month))
    )
    return (
        monthly_beds.withColumn("next", next_period)
        .withColumn("month", F.explode(F.sequence(month_index(period), fill_end_month)))
        .select(
            "cnes",
            period_at(month).alias("comp"),
            "leitos_existentes",
            period.alias("source_comp"),
            (month - month_index(period)).alias("months_stale"),
        )
    )
