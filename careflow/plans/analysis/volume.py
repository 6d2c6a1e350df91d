"""Regression models of admission volume per municipality."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.errors import ModelError
from careflow.functions.numeric import round_half_even
from careflow.models.forest import DEFAULT_FOREST_SETTINGS, FittedForest, ForestSettings
from careflow.models.metrics import mean_absolute_error, r2_score
from careflow.operators.ordering import top_k
from careflow.operators.sampling import assign_folds, train_test_split
from careflow.plans.analysis.profiles import modelling_base, filter_known_capacity
from careflow.plans.medallion.national import (
    STATE_YEAR_KEYS,
    compute_pressure_by_state_and_year,
)
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import checkpoint, map_concurrently, create_literal_df

log = logging.getLogger(__name__)

TARGET_COLUMN = "total_internacoes"
VOLUME_FEATURES = (
    "leitos_existentes_total",
    "leitos_sus_total",
    "estabelecimentos_distintos",
    "permanencia_media_dias",
)
NUM_FOLDS = 5

_KEY_COLUMNS = ["municipio_codigo"]


@dataclass(frozen=True)
class VolumeModel:
    """A random forest fitted on 80% of the municipalities, with its train/test split."""

    forest: FittedForest
    split: DataFrame

    @classmethod
    def fit(
        cls,
        municipalities: DataFrame,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> VolumeModel:
        """Hold out 20% of the municipalities as a test set and train on the rest."""
        split = checkpoint(
            train_test_split(municipalities, _KEY_COLUMNS, seed=settings.seed)
        )
        train_df = split.filter(~F.col("held_out"))
        if train_df.isEmpty():
            raise ModelError(
                "the volume model needs at least two municipalities with capacity"
            )
        return cls(
            FittedForest.fit(
                train_df, _KEY_COLUMNS, VOLUME_FEATURES, TARGET_COLUMN, settings
            ),
            split,
        )

    def predictions(self) -> DataFrame:
        """Return predicted admissions and the residual (actual - predicted) per municipality."""
        residual = (F.col(TARGET_COLUMN) - F.col("predicted")).alias("residual")
        predictions_df = self.forest.predict(self.split)
        return predictions_df.select(
            *_KEY_COLUMNS, TARGET_COLUMN, "held_out", "predicted", residual
        )

    def explanation(self) -> DataFrame:
        """Rank features by descending importance, with the test-set scores on every row."""
        is_held_out = F.col("held_out")
        test_prediction = F.when(is_held_out, F.col("predicted"))
        scores = (
            self.predictions()
            .agg(
                r2_score(F.col(TARGET_COLUMN), test_prediction),
                mean_absolute_error(F.col(TARGET_COLUMN), test_prediction),
                F.count_if(~is_held_out),
                F.count_if(is_held_out),
            )
            .first()
        )
        features = create_literal_df(
            self.split.sparkSession,
            [
                (name, importance, *scores)
                for name, importance in self.forest.importances().items()
            ],
            "feature string, importance double, r2 double, mae double,"
            " train_rows bigint, test_rows bigint",
        ).withColumn("importance", round_half_even(F.col("importance"), 3))
        ranked_df = top_k(
            features, len(VOLUME_FEATURES), [F.desc("importance"), "feature"]
        )
        return ranked_df.select(*features.columns[:2], "posicao", *features.columns[2:])


def cross_validate(
    df: DataFrame,
    num_folds: int = NUM_FOLDS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Return out-of-fold predictions for each state-year row, with folds grouped by municipality.

    ``baseline`` is the mean target of the fold's training set. Folds are fitted concurrently.
    """
    keys = [*STATE_YEAR_KEYS, *_KEY_COLUMNS]
    folds_df = checkpoint(assign_folds(df, _KEY_COLUMNS, num_folds, settings.seed))

    def predict_fold(fold: int) -> DataFrame:
        test_df = folds_df.filter(F.col("fold") == fold)
        train_df = folds_df.filter(F.col("fold") != fold)
        if train_df.isEmpty():
            null_double = F.lit(None).cast("double")
            return test_df.withColumns(
                {"predicted": null_double, "baseline": null_double}
            )
        forest = FittedForest.fit(
            train_df, keys, VOLUME_FEATURES, TARGET_COLUMN, settings
        )
        return checkpoint(
            forest.predict(test_df).withColumn("baseline", F.lit(forest.mean))
        )

    fold_predictions = map_concurrently(df.sparkSession, predict_fold, range(num_folds))
    return reduce(DataFrame.unionByName, fold_predictions).select(
        *keys, TARGET_COLUMN, "fold", "predicted", "baseline"
    )


def volume_drivers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank the random forest's feature importances for admission volume, with holdout scores."""
    return VolumeModel.fit(modelling_base(spark, data_dir, scope)).explanation()


def volume_predictions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare each municipality's actual admissions with those predicted from its capacity."""
    return VolumeModel.fit(modelling_base(spark, data_dir, scope)).predictions()


def volume_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a baseline that predicts admissions in proportion to beds, per state and year."""
    actual = F.col(TARGET_COLUMN)
    beds = F.col("leitos_existentes_total")
    pressure = checkpoint(
        compute_pressure_by_state_and_year(spark, data_dir).filter(beds > 0)
    )
    totals = pressure.groupBy(*STATE_YEAR_KEYS).agg(
        F.sum(actual).alias("all_admissions"), F.sum(beds).alias("all_beds")
    )
    predicted = beds * F.col("all_admissions") / F.col("all_beds")
    return (
        pressure.join(totals, STATE_YEAR_KEYS)
        .groupBy(*STATE_YEAR_KEYS)
        .agg(
            F.count("*").alias("municipios"),
            (F.sum(actual) / F.sum(beds)).alias("rate"),
            mean_absolute_error(actual, predicted).alias("mae"),
            r2_score(actual, predicted).alias("r2"),
        )
    )


def volume_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the volume model on nationwide data and log each fold's scores."""
    predictions = cross_validate(
        filter_known_capacity(compute_pressure_by_state_and_year(spark, data_dir))
    )
    metric_args = (F.col(TARGET_COLUMN), F.col("predicted"))
    scores = predictions.groupBy("fold").agg(
        r2_score(*metric_args), mean_absolute_error(*metric_args)
    )
    for fold, r2, mae in sorted(scores.take(NUM_FOLDS)):
        log.info("volume model, fold %d: R2 %s, mean absolute error %s", fold, r2, mae)
    return predictions
