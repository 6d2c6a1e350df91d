"""Evaluation metrics. Regression metrics are aggregates, so one pass can evaluate many groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.numeric import has_multiple_values

# For ranking, probabilities are clipped this far from 0 and 1 and binned by log-odds at this step.
_LOG_ODDS_STEP = 0.001
_MIN_PROBABILITY = 1e-15


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the mean of the absolute residuals."""
    return F.avg(F.abs(actual - predicted))


def r2_score(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values are constant."""
    scored_actual = F.when(predicted.isNotNull(), actual)
    unexplained_ratio = F.try_divide(
        F.avg(F.pow(scored_actual - predicted, 2)), F.var_pop(scored_actual)
    )
    return F.when(has_multiple_values(scored_actual), 1 - unexplained_ratio)


def area_under_roc(df: DataFrame, label: Column, probability: Column) -> float | None:
    """Return the ROC AUC, or None unless there are both positive and negative labels.

    Rows are aggregated into at most 70,000 narrow probability bins, and only the bins are sorted.
    """
    epsilon = F.lit(_MIN_PROBABILITY)
    log_odds = F.log(
        F.greatest(probability, epsilon) / F.greatest(1 - probability, epsilon)
    )
    bins_df = df.groupBy(F.floor(log_odds / _LOG_ODDS_STEP).alias("step")).agg(
        F.count_if(label).cast("double").alias("cases"),
        F.count_if(~label).cast("double").alias("others"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - F.col("others") / 2
    concordant_df = bins_df.withColumn("wins", F.col("cases") * negatives_below)
    return concordant_df.agg(
        F.try_divide(F.sum("wins"), F.sum("cases") * F.sum("others"))
    ).first()[0]
