"""Run the full analysis on a lake's stored silver and gold tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.plans.analysis import indicators, profiles, stays
from careflow.plans.analysis.volume import VolumeModel
from careflow.plans.medallion import gold, silver
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import run_concurrently, create_literal_df
from careflow.sources.lake import Lake, Table
from careflow.sources.sinks import sink_csv

log = logging.getLogger(__name__)

SEASONALITY_CHART = Table("charts", "seasonality")
RANKING_CHART = Table("charts", "pressure_ranking")
STAY_CHART = Table("charts", "stay_histogram")
PROFILE_CHART = Table("charts", "profile_scatter")
IMPORTANCE_CHART = Table("charts", "feature_importances")

_SUMMARY_METRIC_TYPES = {
    "total_internacoes": "bigint",
    "longa_permanencia": "bigint",
    "mes_pico": "string",
    "maior_pressao": "double",
    "municipios_base": "bigint",
    "alta_pressao": "bigint",
    "estavel": "bigint",
    "capacidade_ociosa": "bigint",
    "r2": "double",
    "mae": "double",
    "top_feature": "string",
}
_PROFILE_METRIC_NAMES = dict(
    zip(profiles.PROFILE_NAMES, ("alta_pressao", "estavel", "capacidade_ociosa"))
)


def _write_indicator_charts(lake: Lake) -> dict:
    months = lake.store(
        SEASONALITY_CHART, indicators.add_month_labels(lake.read(gold.SEASONALITY))
    )
    ranking = lake.store(
        RANKING_CHART, indicators.rank_by_pressure(lake.read(gold.PRESSURE))
    )
    peak_month = F.min_by(
        "mes_competencia", F.struct(-F.col("total_internacoes"), "posicao")
    )
    return {
        "mes_pico": months.agg(peak_month).first()[0],
        "maior_pressao": ranking.agg(F.max(gold.PRESSURE_RATIO)).first()[0],
    }


def _write_stay_chart(lake: Lake) -> dict:
    admissions = lake.read(silver.ADMISSIONS)
    lake.write(STAY_CHART, stays.sampled_stay_histogram(admissions))
    summary = stays.summarise_stays(admissions).first()
    log.info("length of stay: %s", summary.asDict())
    return {
        "total_internacoes": lake.receipt(silver.ADMISSIONS)["rows"],
        "longa_permanencia": summary.internacoes_longa_permanencia,
    }


def _write_profile_outputs(lake: Lake, municipalities: DataFrame) -> dict:
    profiled_df = profiles.profile_municipalities(municipalities)
    sink_csv(profiled_df, lake.path(profiles.PROFILE_EXPORT))
    chart_columns = (
        "municipio_codigo",
        "leitos_existentes_total",
        "total_internacoes",
        "perfil",
    )
    lake.write(PROFILE_CHART, profiled_df.select(*chart_columns))
    profile_counts = {}
    for profile in profiles.describe_profiles(profiled_df).take(
        len(_PROFILE_METRIC_NAMES)
    ):
        log.info("profile: %s", profile.asDict())
        profile_counts[_PROFILE_METRIC_NAMES[profile.perfil]] = profile.municipios
    return {"municipios_base": sum(profile_counts.values()), **profile_counts}


def _write_importance_chart(lake: Lake, municipalities: DataFrame) -> dict:
    model = VolumeModel.fit(municipalities)
    top_row = (
        lake.store(IMPORTANCE_CHART, model.explanation()).orderBy("posicao").first()
    )
    log.info(
        "volume model on held-out rows: R2 %s, mean absolute error %s",
        top_row.r2,
        top_row.mae,
    )
    return {"r2": top_row.r2, "mae": top_row.mae, "top_feature": top_row.feature}


def run_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Write the five chart tables and the profile export, and return the summary metrics.

    Reads only from the lake at ``base``. The four steps are independent and run concurrently.
    """
    lake = Lake(spark, base)
    lake.require(silver.ADMISSIONS, gold.SEASONALITY, gold.PRESSURE)
    municipalities = profiles.filter_known_capacity(lake.read(gold.PRESSURE))
    results = run_concurrently(
        spark,
        lambda: _write_indicator_charts(lake),
        lambda: _write_stay_chart(lake),
        lambda: _write_profile_outputs(lake, municipalities),
        lambda: _write_importance_chart(lake, municipalities),
    )
    metrics = {name: value for result in results for name, value in result.items()}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUMMARY_METRIC_TYPES.items()
    )
    return create_literal_df(
        spark, [[metrics[name] for name in _SUMMARY_METRIC_TYPES]], schema
    )


def analysis_full_run(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Build the required silver and gold tables, run the analysis and return summary metrics."""
    lake = Lake(spark, base, scope)
    admissions = silver.silver_admissions(spark, data_dir, lake.base, scope)
    capacity = silver.read_capacity_in_scope(spark, data_dir, scope)
    pressure = gold.compute_pressure_from_activity(
        gold.aggregate_facility_activity(admissions), capacity
    )
    run_concurrently(
        spark,
        lambda: lake.write(gold.SEASONALITY, gold.total_by_month(admissions)),
        lambda: lake.write(gold.PRESSURE, pressure),
    )
    return run_analysis(spark, lake.base)
