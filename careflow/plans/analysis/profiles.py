"""Cluster municipalities and facilities into high-pressure, stable and idle-capacity profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.numeric import round_half_even
from careflow.models.clustering import ClusteringResult, ProfileModel, fit_kmeans
from careflow.models.features import FeatureScaler
from careflow.operators.ordering import top_k
from careflow.plans.medallion.gold import PRESSURE_RATIO, compute_pressure_in_scope
from careflow.plans.reports.capacity import facility_pressure
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import checkpoint, create_literal_df
from careflow.sources.lake import Lake, Table
from careflow.sources.sinks import sink_csv

PROFILE_EXPORT = Table("gold", "municipios_com_cluster")
FACILITY_MODEL = Table("models", "perfis_estabelecimento.json")

# Ordered from highest to lowest mean pressure.
PROFILE_NAMES = ("Alta pressão", "Estável", "Capacidade ociosa")
PROFILE_FEATURES = ("total_internacoes", "permanencia_media_dias", PRESSURE_RATIO)

_Z_SCORE_COLUMNS = ("z_internacoes", "z_permanencia", "z_pressao")
_MEAN_COLUMNS = ("internacoes_media", "permanencia_media", "pressao_media")


def filter_known_capacity(indicator: DataFrame) -> DataFrame:
    """Return the training rows: those with a non-null bed total, including zero.

    The result is checkpointed because every model scans it many times.
    """
    return checkpoint(indicator.dropna(subset="leitos_existentes_total"))


def fit_profile_model(df: DataFrame, keys: Sequence[str]) -> ProfileModel:
    """Fit the three profiles on standardised admission volume, length of stay and pressure."""
    return ProfileModel.fit(df, keys, PROFILE_FEATURES, PRESSURE_RATIO, PROFILE_NAMES)


def profile_municipalities(municipalities: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``perfil`` to the modelling dataset."""
    return fit_profile_model(municipalities, ["municipio_codigo"]).assign(
        municipalities
    )


def describe_profiles(profiled: DataFrame) -> DataFrame:
    """Return each profile's size and unscaled feature means, ranked by descending size."""
    means = [
        round_half_even(F.avg(f), 1).alias(name)
        for f, name in zip(PROFILE_FEATURES, _MEAN_COLUMNS)
    ]
    profiles = profiled.groupBy("perfil").agg(F.count("*").alias("municipios"), *means)
    ranked = top_k(profiles, len(PROFILE_NAMES), [F.desc("municipios"), "perfil"])
    return ranked.select("perfil", "posicao", "municipios", *_MEAN_COLUMNS)


def modelling_base(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the municipalities with known capacity and the indicators used for modelling."""
    return filter_known_capacity(compute_pressure_in_scope(spark, data_dir, scope))


def modelling_features(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the three clustering features of each municipality, raw and as z-scores."""
    municipalities = modelling_base(spark, data_dir, scope)
    z_scores = FeatureScaler.fit(municipalities, PROFILE_FEATURES).scores()
    z_score_cols = [
        score.alias(name) for score, name in zip(z_scores, _Z_SCORE_COLUMNS)
    ]
    return municipalities.select("municipio_codigo", *PROFILE_FEATURES, *z_score_cols)


def municipal_profiles(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Cluster municipalities into three pressure profiles and export them as CSV."""
    profiled = profile_municipalities(modelling_base(spark, data_dir, scope))
    sink_csv(profiled, Lake(spark, base, scope).path(PROFILE_EXPORT))
    return profiled


def profile_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarise the municipal profiles by size and by mean volume, length of stay and pressure."""
    return describe_profiles(
        profile_municipalities(modelling_base(spark, data_dir, scope))
    )


def cluster_count_comparison(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    most_clusters: int = 8,
) -> DataFrame:
    """Compare k-means fits for k from 1 to ``most_clusters`` to check that three profiles fit."""
    municipalities = modelling_base(spark, data_dir, scope)
    row_count = municipalities.count()
    scaler = FeatureScaler.fit(municipalities, PROFILE_FEATURES)
    k_values = range(2, most_clusters + 1)
    fits = fit_kmeans(municipalities, ["municipio_codigo"], scaler.scores(), k_values)
    # k=1 needs no fit: each non-constant z-score has mean 0 and variance 1.
    total_inertia = float(row_count * sum(stddev > 0 for stddev in scaler.deviations))
    if row_count:
        fits[1] = ClusteringResult(
            [[0.0] * len(PROFILE_FEATURES)], [row_count], total_inertia
        )
    metrics_df = create_literal_df(
        spark,
        [
            (k, row_count, fit.inertia, min(fit.sizes), max(fit.sizes))
            for k, fit in sorted(fits.items())
        ],
        "k int, municipios bigint, inertia double, smallest bigint, largest bigint",
    )
    explained_variance = (1 - F.try_divide("inertia", F.lit(total_inertia))).alias(
        "explained"
    )
    return metrics_df.select(
        "k", "municipios", "inertia", explained_variance, "smallest", "largest"
    )


def facility_profile_transitions(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    training_year: int = 2023,
) -> DataFrame:
    """Fit and save facility profiles on one year, then track profile changes in the next."""
    year = F.col("ano")
    facilities = checkpoint(
        facility_pressure(spark, data_dir)
        .filter(
            year.between(training_year, training_year + 1) & F.col("leitos").isNotNull()
        )
        .select("cnes", "ano", *PROFILE_FEATURES)
    )
    model_path = Lake(spark, base).path(FACILITY_MODEL)
    fit_profile_model(facilities.filter(year == training_year), ["cnes"]).save(
        spark, model_path
    )
    profiled = ProfileModel.load(spark, model_path).assign(facilities).drop("cluster")
    previous_profile = F.lag("perfil").over(Window.partitionBy("cnes").orderBy(year))
    return profiled.withColumn("perfil_anterior", previous_profile)
