"""Registry of jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from careflow.plans.analysis import (
    admission_models,
    forecast,
    indicators,
    profiles,
    questions,
    stays,
    volume,
)
from careflow.plans.analysis import run as analysis
from careflow.plans.medallion import bronze, gold, national, silver
from careflow.plans.medallion import run as medallion
from careflow.plans.network import access, referrals
from careflow.plans.quality import (
    admission_audits,
    bed_audits,
    key_audits,
    registry_audits,
)
from careflow.plans.reports import capacity, demand, diagnoses
from careflow.plans.upkeep import bed_releases, corrections, registry
from careflow.streaming import beds, feeds, records, totals

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Layers": (
        medallion.medallion_full_run,
        medallion.medallion_monthly_files_run,
        medallion.medallion_resume,
        medallion.silver_layer_rerun,
        medallion.gold_layer_rerun,
        bronze.bronze_admissions,
        bronze.bronze_admissions_monthly_files,
        bronze.bronze_facilities,
        bronze.bronze_beds,
        silver.silver_admissions,
        silver.facility_capacity,
        silver.facility_attributes,
        silver.facility_crosswalk,
        gold.monthly_seasonality,
        gold.municipal_volume,
        gold.municipal_capacity,
        gold.care_pressure,
        gold.gold_external_table,
        national.national_silver_backfill,
        national.national_care_pressure,
    ),
    "Exploration": (
        analysis.analysis_full_run,
        indicators.seasonality_series,
        indicators.pressure_ranking,
        indicators.indicator_correlations,
        indicators.pressure_with_population,
        stays.stay_summary,
        stays.stay_summary_exact,
        stays.stay_histogram_sampled,
        stays.stay_histogram_by_state,
        stays.stay_quantiles_by_municipality,
        stays.long_stays_by_diagnosis,
        stays.admission_sample,
        questions.gold_question_answering,
    ),
    "Models": (
        profiles.modelling_base,
        profiles.modelling_features,
        profiles.municipal_profiles,
        profiles.profile_summary,
        profiles.cluster_count_comparison,
        profiles.facility_profile_transitions,
        volume.volume_drivers,
        volume.volume_predictions,
        volume.volume_baseline_scores,
        volume.volume_cross_validation,
        admission_models.long_stay_risk,
        admission_models.admission_amount_model,
        forecast.monthly_demand_forecast,
    ),
    "Audits": (
        admission_audits.period_coverage,
        admission_audits.admission_quarantine,
        admission_audits.admission_date_gate,
        admission_audits.admission_column_profile,
        admission_audits.layer_reconciliation,
        admission_audits.reporting_delay,
        bed_audits.bed_file_audit,
        bed_audits.bed_report_checks,
        bed_audits.bed_municipality_matching,
        registry_audits.facility_records_flattened,
        registry_audits.facility_archive_restore,
        registry_audits.facility_feed_audit,
        registry_audits.facility_field_census,
        key_audits.facility_source_coverage,
        key_audits.crosswalk_conflicts,
    ),
    "Upkeep": (
        corrections.admission_corrections_upsert,
        corrections.gold_incremental_refresh,
        bed_releases.bed_revision_merge,
        registry.facility_registry_upsert,
        registry.facility_history,
        registry.admission_facility_enrichment,
    ),
    "Reports": (
        capacity.facility_pressure,
        capacity.apportioned_care_pressure,
        capacity.monthly_pressure_trend,
        capacity.bed_occupancy,
        capacity.bed_panel_filled,
        demand.state_seasonality,
        demand.dashboard_cube,
        demand.approx_distinct_rollup,
        diagnoses.top_diagnoses_by_municipality,
        diagnoses.frequent_demand_pairs,
        diagnoses.case_mix_adjusted_stay,
        diagnoses.amount_outliers,
        diagnoses.approx_amount_quantiles,
    ),
    "Care network": (
        referrals.patient_flows,
        referrals.care_regions,
        referrals.referral_hierarchy,
        referrals.referral_hub_rank,
        access.nearest_surgical_facility,
        access.patient_redistribution_plan,
        access.resident_bed_access,
    ),
    "Streams": (
        records.stream_silver_admissions,
        records.stream_admission_dedup,
        totals.stream_monthly_totals,
        totals.stream_care_pressure,
        totals.stream_admission_windows,
        beds.stream_capacity_alerts,
        beds.stream_current_capacity,
        feeds.stream_facility_feeds,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]
