"""Random-forest regression with feature importances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.errors import ModelError
from careflow.functions.numeric import clamp
from careflow.models.features import assemble_features, training_rows
from careflow.operators.sampling import SEED


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest hyperparameters. ``bins`` limits the candidate split thresholds per feature."""

    trees: int = 200
    depth: int = 6
    bins: int = 256
    seed: int = SEED


DEFAULT_FOREST_SETTINGS = ForestSettings()


class _LazyForestModel(RandomForestRegressionModel):
    """Creates Python tree wrappers lazily. PySpark's model does it eagerly, which takes seconds."""

    trees = property(RandomForestRegressionModel.trees.func)


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _LazyForestModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class FittedForest:
    """A fitted random forest, with the minimum, maximum and mean of its training target."""

    model: RandomForestRegressionModel
    features: list[str]
    lowest: float
    highest: float
    mean: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        target: str,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> FittedForest:
        """Fit on all rows of ``df``, considering every feature at every split."""
        labelled_df = assemble_features(df, features).select(
            *keys, "features", F.col(target).cast("double").alias("label")
        )
        with training_rows(labelled_df, keys) as train_df:
            min_label, max_label, mean_label = train_df.agg(
                F.min("label"), F.max("label"), F.avg("label")
            ).first()
            if mean_label is None:
                raise ModelError("a forest needs at least one training row")
            model = _LazyForestRegressor(
                numTrees=settings.trees,
                maxDepth=settings.depth,
                maxBins=settings.bins,
                featureSubsetStrategy="all",
                seed=settings.seed,
            ).fit(train_df)
        return cls(model, list(features), min_label, max_label, mean_label)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, clamped to the training range as averaging trees can round past it."""
        predicted = clamp(F.col("prediction"), self.lowest, self.highest)
        scored_df = self.model.transform(assemble_features(df, self.features))
        return scored_df.select(*df.columns, predicted.alias("predicted"))

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its share of the reduction in squared error."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )
