"""K-means with random restarts, and profile models that label clusters by rank."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.errors import MissingDataError, ModelError
from careflow.models.features import FeatureScaler, training_rows
from careflow.operators.sampling import SEED
from careflow.session import map_concurrently
from careflow.sources import storage

NUM_RESTARTS = 10
MAX_ITERATIONS = 300

# MLlib samples its initial centres in a few steps. Extreme outliers can exhaust those steps and
# leave too few centres; if that happens on every restart for some k, it is retried with more steps.
_SEEDING_PASSES = (2, 12)


@dataclass(frozen=True)
class ClusteringResult:
    """The centres and sizes of non-empty clusters, and the within-cluster sum of squares."""

    centres: list[list[float]]
    sizes: list[int]
    inertia: float


def fit_kmeans(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Column],
    k_values: Sequence[int],
    starts: int = NUM_RESTARTS,
    seed: int = SEED,
) -> dict[int, ClusteringResult]:
    """Return the best of ``starts`` fits for each k that has enough distinct points.

    The fits run concurrently as independent MLlib jobs over one cached copy of the points.
    """
    points_df = df.select(*keys, F.array(*features).alias("point"))
    num_distinct = points_df.select("point").distinct().limit(max(k_values)).count()
    vectors_df = points_df.select(
        *keys, array_to_vector(F.col("point")).alias("features")
    )
    best_by_k: dict[int, ClusteringResult] = {}
    with training_rows(vectors_df, keys) as train_df:

        def fit_estimator(estimator: KMeans) -> ClusteringResult:
            model = estimator.fit(train_df)
            centres = [centre.tolist() for centre in model.clusterCenters()]
            return ClusteringResult(
                centres, model.summary.clusterSizes, model.summary.trainingCost
            )

        for init_steps in _SEEDING_PASSES:
            pending_k_values = [
                k for k in k_values if k <= num_distinct and k not in best_by_k
            ]
            estimators = [
                KMeans(
                    k=k,
                    seed=seed + restart,
                    initSteps=init_steps,
                    maxIter=MAX_ITERATIONS,
                )
                for k, restart in product(pending_k_values, range(starts))
            ]
            results = map_concurrently(df.sparkSession, fit_estimator, estimators)
            for clustering in sorted(results, key=lambda result: result.inertia):
                if all(clustering.sizes):
                    best_by_k.setdefault(len(clustering.sizes), clustering)
    return best_by_k


def nearest_centre(
    features: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the zero-based index of the nearest centre. Ties go to the lowest index."""
    distances = F.array(
        *[
            sum(F.pow(value - coord, 2) for value, coord in zip(features, centre))
            for centre in centres
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class ProfileModel:
    """The feature scaler, cluster centres and cluster names used to assign profiles to new rows."""

    scaling: FeatureScaler
    centres: list[list[float]]
    names: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        rank_by: str,
        names: Sequence[str],
        seed: int = SEED,
    ) -> ProfileModel:
        """Fit one cluster per name and assign the names by descending mean of ``rank_by``.

        The mean ignores nulls, and a cluster with only nulls ranks last.
        """
        scaler = FeatureScaler.fit(df, features)
        z_scores = scaler.scores()
        clustering = fit_kmeans(df, keys, z_scores, [len(names)], seed=seed).get(
            len(names)
        )
        if clustering is None:
            raise ModelError(
                f"{len(names)} profiles need as many rows with different features"
            )
        ranked = (
            df.groupBy(nearest_centre(z_scores, clustering.centres).alias("cluster"))
            .agg(F.avg(rank_by).alias("mean"))
            .orderBy(F.desc_nulls_last("mean"), "cluster")
            .take(len(names))
        )
        if len(ranked) < len(names):
            raise ModelError(
                f"only {len(ranked)} of {len(names)} clusters have members"
            )
        return cls(
            scaler, [clustering.centres[row.cluster] for row in ranked], list(names)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` index and profile name, ``perfil``."""
        clustered_df = df.withColumn(
            "cluster", nearest_centre(self.scaling.scores(), self.centres)
        )
        return clustered_df.withColumn(
            "perfil", F.get(F.lit(self.names), F.col("cluster"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        storage.write_json_file(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProfileModel:
        """Load a saved model."""
        payload = storage.read_json_file(spark, path)
        if payload is None:
            raise MissingDataError(f"no profile model at {path}")
        return cls(
            FeatureScaler(**payload["scaling"]), payload["centres"], payload["names"]
        )
