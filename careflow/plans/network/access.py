"""Distance-based analyses of access to care and patient redistribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    is_valid_coordinate,
    length,
    to_cartesian,
)
from careflow.operators.spatial import (
    rebalance_within_distance,
    nearest_neighbor_join,
    distance_join,
)
from careflow.plans.medallion.gold import PRESSURE_RATIO, compute_pressure_in_scope
from careflow.plans.reports.capacity import bed_panel_filled
from careflow.plans.upkeep.registry import current_facilities
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import materialize, run_with_metrics
from careflow.sources import landing


def get_geolocated_facilities(pages: DataFrame, *attributes: str) -> DataFrame:
    """Return ``attributes`` and Cartesian coordinates of each facility.

    Facilities whose current record has no valid latitude and longitude are dropped.
    """
    lat_lon = (F.col("latitude"), F.col("longitude"))
    facilities = current_facilities(pages, [*attributes, "latitude", "longitude"])
    return facilities.filter(is_valid_coordinate(*lat_lon)).select(
        "cnes", *attributes, *to_cartesian(*lat_lon)
    )


def compute_municipal_centroids(facilities: DataFrame) -> DataFrame:
    """Compute the centroid of each municipality's facilities, rounded to the nearest metre."""
    mean_coords = facilities.groupBy("municipio_codigo").agg(
        *[F.avg(a).alias(a) for a in AXES]
    )
    scale_factor = F.try_divide(F.lit(EARTH_RADIUS_KM), length(map(F.col, AXES)))
    surface_coords = [
        F.round(F.col(axis) * scale_factor, 3).alias(axis) for axis in AXES
    ]
    return mean_coords.select("municipio_codigo", *surface_coords).dropna()


def plan_transfers(
    indicator: DataFrame, centroids: DataFrame, max_km: float
) -> DataFrame:
    """Plan admission transfers from municipalities above target pressure to nearby ones below it.

    The target pressure is total admissions divided by total beds. No sender falls below it and no
    receiver rises above it; the largest deviations from it take priority. Municipalities without
    beds or a centroid are excluded.
    """
    admissions = F.col("total_internacoes")
    beds = F.col("leitos_existentes_total")
    with_beds = indicator.filter(beds > 0)
    with_beds, (overall_ratio,) = run_with_metrics(
        materialize, with_beds, F.sum(admissions) / F.sum(beds)
    )
    target_pressure = F.lit(overall_ratio).cast("double")
    municipalities = with_beds.join(centroids, "municipio_codigo").withColumns(
        {
            "balance": (admissions - target_pressure * beds).cast("bigint"),
            "priority": F.abs(admissions / beds - target_pressure),
        }
    )

    def select_pressure(join_key: str, output_col: str) -> DataFrame:
        return with_beds.select(
            F.col("municipio_codigo").alias(join_key),
            F.col(PRESSURE_RATIO).alias(output_col),
        )

    return (
        rebalance_within_distance(municipalities, "municipio_codigo", max_km)
        .join(select_pressure("sender", "pressao_origem"), "sender")
        .join(select_pressure("receiver", "pressao_destino"), "receiver")
        .select(
            F.col("sender").alias("origem"),
            F.col("receiver").alias("destino"),
            F.col("units").alias("internacoes"),
            "distance_km",
            "pressao_origem",
            "pressao_destino",
            target_pressure.alias("pressao_alvo"),
        )
    )


def nearest_surgical_facility(
    spark: SparkSession, data_dir: str, max_km: float = 50
) -> DataFrame:
    """Find the nearest surgical facility within ``max_km`` of each non-surgical facility."""
    surgery_flag_col = "possui_centro_cirurgico"
    pages = landing.facility_pages(spark, data_dir)
    facilities = materialize(get_geolocated_facilities(pages, surgery_flag_col))
    non_surgical, surgical = (
        facilities.filter(F.col(surgery_flag_col) == flag) for flag in (0, 1)
    )
    nearest = nearest_neighbor_join(non_surgical, surgical, "cnes", max_km)
    return nearest.withColumnRenamed("nearest", "nearest_cnes")


def patient_redistribution_plan(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    max_km: float = 100,
) -> DataFrame:
    """Propose admission transfers from high- to low-pressure municipalities within ``max_km``."""
    facilities = get_geolocated_facilities(
        landing.facility_pages(spark, data_dir), "municipio_codigo"
    )
    indicator = compute_pressure_in_scope(spark, data_dir, scope)
    return plan_transfers(indicator, compute_municipal_centroids(facilities), max_km)


def resident_bed_access(
    spark: SparkSession, data_dir: str, month: int = 202412, max_km: float = 50
) -> DataFrame:
    """Allocate each hospital's beds to municipalities within ``max_km``, weighted by population.

    This also estimates capacity for municipalities without a hospital. Municipalities must have a
    population and valid coordinates; hospitals must have current coordinates and beds in ``month``.
    """
    lat_lon = (F.col("latitude"), F.col("longitude"))
    population = F.col("populacao")
    municipalities = (
        landing.municipalities(spark, data_dir)
        .join(
            landing.read(spark, data_dir, "municipality_locations"), "municipio_codigo"
        )
        .filter((population > 0) & is_valid_coordinate(*lat_lon))
        .select("municipio_codigo", "uf", population, *to_cartesian(*lat_lon))
    )
    beds = F.col("leitos_existentes")
    bed_panel = bed_panel_filled(spark, data_dir, month)
    facility_beds = bed_panel.filter((F.col("comp") == month) & (beds > 0)).select(
        "cnes", beds
    )
    hospitals = get_geolocated_facilities(landing.facility_pages(spark, data_dir)).join(
        facility_beds, "cnes"
    )
    catchment_population = F.sum(population.cast("double")).over(
        Window.partitionBy("cnes")
    )
    accessible_beds = (
        distance_join(hospitals, municipalities, max_km)
        .withColumn("part", beds * (population / catchment_population))
        .groupBy("municipio_codigo")
        .agg(
            F.count("*").alias("hospitals_in_reach"),
            F.sum("part").alias("leitos_acessiveis"),
        )
    )
    return (
        municipalities.drop(*AXES)
        .join(accessible_beds, "municipio_codigo", "left")
        .fillna(0, ["hospitals_in_reach", "leitos_acessiveis"])
        .withColumn("leitos_por_mil", 1000 * F.col("leitos_acessiveis") / population)
    )
