"""Admission-level models that are trained on one year, persisted, and applied to the next."""

from __future__ import annotations

import logging
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.numeric import clamp
from careflow.models.metrics import area_under_roc, mean_absolute_error, r2_score
from careflow.models.multipliers import (
    apply_multipliers,
    event_rate,
    fit_multipliers,
    geometric_mean,
)
from careflow.plans.inputs import LONG_STAY_DAYS, filter_valid_admissions
from careflow.sources import landing
from careflow.sources.lake import Lake, Table

log = logging.getLogger(__name__)

RISK_MODEL = Table("models", "risco_longa_permanencia")
RISK_SCORES = Table("gold", "risco_longa_permanencia")
AMOUNT_MODEL = Table("models", "valor_esperado")
AMOUNT_PREDICTIONS = Table("gold", "valor_esperado")

# Coarse features come first, so a rare diagnosis falls back to its group. Length of stay is fitted
# twice because its first pass also absorbs the effect of diagnoses that cause long stays.
RISK_FEATURE_STEPS = ("grupo", "age_band", "sexo", "diagnostico", "cnes")
AMOUNT_FEATURE_STEPS = ("stay_band", "diagnostico", "age_band", "sexo", "stay_band")

_RISK_PRIOR_EVENTS = 2.0
_AMOUNT_PRIOR_ROWS = 0.5
_MAX_BANDED_STAY_DAYS = 365


def _stay_band(days: Column) -> Column:
    """Bin length of stay on a log scale, from single days for short stays to months near a year."""
    return F.floor(6 * F.log1p(F.least(days, F.lit(_MAX_BANDED_STAY_DAYS))))


def _prepare_risk_features(raw: DataFrame, *extra_cols: str | Column) -> DataFrame:
    admissions = filter_valid_admissions(
        raw, *extra_cols, *RISK_FEATURE_STEPS, "dias_permanencia"
    )
    return admissions.withColumn(
        "long_stay", F.col("dias_permanencia") > LONG_STAY_DAYS
    )


def _prepare_amount_features(raw: DataFrame, *extra_cols: str) -> DataFrame:
    required_cols = (
        "dias_permanencia",
        "valor_total",
        "diagnostico",
        "age_band",
        "sexo",
    )
    admissions = filter_valid_admissions(raw, *extra_cols, *required_cols)
    return admissions.withColumn("stay_band", _stay_band(F.col("dias_permanencia")))


def fit_long_stay_model(raw: DataFrame) -> DataFrame:
    """Fit a multiplicative model of the long-stay rate on diagnosis, age, sex and facility."""
    label = F.col("long_stay").cast("int")
    return fit_multipliers(
        _prepare_risk_features(raw),
        RISK_FEATURE_STEPS,
        label,
        event_rate,
        _RISK_PRIOR_EVENTS,
    )


def score_long_stays(model: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each valid admission's predicted ``risk`` and its actual ``long_stay`` label."""
    admissions = _prepare_risk_features(
        raw, "n_aih", "diag_princ", F.col("cnes").alias("cnes_text")
    )
    return apply_multipliers(admissions, RISK_FEATURE_STEPS, model).select(
        "n_aih",
        F.col("cnes_text").alias("cnes"),
        "diag_princ",
        "long_stay",
        clamp(F.col("predicted"), 0.0, 1.0).alias("risk"),
    )


def fit_amount_model(raw: DataFrame) -> DataFrame:
    """Fit a multiplicative model of the billed amount on length of stay, diagnosis, age and sex.

    The target is transformed with ``log1p`` because amounts can be 0.
    """
    log_amount = F.log1p("valor_total")
    train_df = _prepare_amount_features(raw)
    return fit_multipliers(
        train_df, AMOUNT_FEATURE_STEPS, log_amount, geometric_mean, _AMOUNT_PRIOR_ROWS
    )


def predict_amounts(model: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each valid admission's ``predicted`` typical amount and its actual billed amount."""
    scored = apply_multipliers(
        _prepare_amount_features(raw, "n_aih", "diag_princ"),
        AMOUNT_FEATURE_STEPS,
        model,
    )
    amount = clamp(F.col("predicted") - 1, 0.0, sys.float_info.max).alias("predicted")
    return scored.select(
        "n_aih", "diag_princ", "dias_permanencia", "valor_total", amount
    )


def _read_admissions_for_year(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    return landing.admissions(spark, data_dir).filter(F.col("ano_cmpt") == str(year))


def long_stay_risk(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    training_year: int = 2023,
) -> DataFrame:
    """Write each admission's risk of lasting over 90 days, and log the ROC AUC."""
    lake, year = Lake(spark, base), training_year + 1
    model = lake.store(
        RISK_MODEL,
        fit_long_stay_model(_read_admissions_for_year(spark, data_dir, training_year)),
    )
    risk_scores = lake.store(
        RISK_SCORES,
        score_long_stays(model, _read_admissions_for_year(spark, data_dir, year)),
    )
    auc = area_under_roc(risk_scores, F.col("long_stay"), F.col("risk"))
    log.info("long-stay risk in %d: area under the ROC curve %s", year, auc)
    return risk_scores


def admission_amount_model(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    training_year: int = 2023,
) -> DataFrame:
    """Write each admission's predicted amount, and log R2 and MAE against the billed amounts."""
    lake, year = Lake(spark, base), training_year + 1
    model = lake.store(
        AMOUNT_MODEL,
        fit_amount_model(_read_admissions_for_year(spark, data_dir, training_year)),
    )
    predictions = lake.store(
        AMOUNT_PREDICTIONS,
        predict_amounts(model, _read_admissions_for_year(spark, data_dir, year)),
    )
    metric_inputs = (F.col("valor_total"), F.col("predicted"))
    r2, mae = predictions.agg(
        r2_score(*metric_inputs), mean_absolute_error(*metric_inputs)
    ).first()
    log.info("amount model in %d: R2 %s, mean absolute error %s", year, r2, mae)
    return predictions
