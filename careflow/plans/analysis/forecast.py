"""Forecast monthly admissions per municipality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.periods import month_index, period_at, period_to_year
from careflow.models.metrics import mean_absolute_error
from careflow.plans.inputs import read_valid_admissions
from careflow.session import checkpoint, run_with_metrics

log = logging.getLogger(__name__)

HALF_LIFE_MONTHS = 12


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute each calendar ``month``'s admissions relative to an average month in the same years.

    Only municipalities that report a month contribute to its factor, so a missing file is not
    mistaken for low demand. The factor is shrunk towards 1 according to its variance across years,
    or by half if only one year is available.
    """
    year_window = Window.partitionBy("municipio_codigo", "year")
    effect = F.col("effect")
    noise = F.coalesce("noise", F.col("effect") ** 2)
    shrinkage_weight = F.coalesce(
        F.try_divide(effect**2, effect**2 + noise), F.lit(0.0)
    )
    return (
        history.withColumn("year", period_to_year(F.col("competencia")))
        .withColumn("usual", F.avg("actual").over(year_window))
        .groupBy("year", "month")
        .agg((F.sum("actual") / F.sum("usual") - 1).alias("excess"))
        .groupBy("month")
        .agg(
            F.avg("excess").alias("effect"),
            (F.var_samp("excess") / F.count("*")).alias("noise"),
        )
        .select("month", (1 + shrinkage_weight * effect).alias("factor"))
    )


def forecast_demand(counts: DataFrame, last_known: int, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months ahead from the ``actual`` counts up to the period ``last_known``.

    The forecast is a municipality's exponentially weighted, seasonally adjusted level times the
    national factor for the calendar month. ``baseline`` is the unweighted mean of its history.
    """
    period = F.col("competencia")
    cutoff_index = month_index(F.lit(last_known))
    history = counts.filter(period <= last_known).withColumn("month", period % 100)
    factors = checkpoint(_seasonal_factors(history))

    latest_index = F.max(month_index(period)).over(
        Window.partitionBy("municipio_codigo")
    )
    weight = F.col("weight")
    levels = (
        history.join(factors, "month")
        .withColumn(
            "weight",
            F.pow(0.5, (latest_index - month_index(period)) / HALF_LIFE_MONTHS),
        )
        .groupBy("municipio_codigo")
        .agg(
            F.avg("actual").alias("baseline"),
            (F.sum(weight * F.col("actual")) / F.sum(weight * F.col("factor"))).alias(
                "level"
            ),
        )
    )
    future_periods = F.explode(
        F.transform(F.sequence(cutoff_index + 1, cutoff_index + horizon), period_at)
    )
    forecast = F.col("level") * F.coalesce("factor", F.lit(1.0))
    return (
        levels.withColumn("competencia", future_periods)
        .withColumn("month", period % 100)
        .join(factors, "month", "left")
        .join(counts, ["municipio_codigo", "competencia"], "left")
        .select(
            "municipio_codigo",
            "competencia",
            "actual",
            "baseline",
            forecast.alias("forecast"),
        )
    )


def monthly_demand_forecast(
    spark: SparkSession, data_dir: str, last_known: int = 202409, horizon: int = 3
) -> DataFrame:
    """Forecast each municipality's next ``horizon`` months, and log the MAE against actuals."""
    counts = (
        read_valid_admissions(spark, data_dir, "municipio_codigo", "competencia")
        .dropna()
        .groupBy("municipio_codigo", "competencia")
        .agg(F.count("*").alias("actual"))
    )
    forecasts = forecast_demand(checkpoint(counts), last_known, horizon)
    mae_exprs = [
        mean_absolute_error(F.col("actual"), F.col(c)) for c in ("forecast", "baseline")
    ]
    forecasts, mae_values = run_with_metrics(checkpoint, forecasts, *mae_exprs)
    log.info("mean absolute error: forecast %s, baseline %s", *mae_values)
    return forecasts
