"""Upsert new releases into the bed report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.functions.periods import is_valid_period, period_to_year
from careflow.operators.versions import greatest_per_key
from careflow.plans.inputs import bed_file_reports, bed_reports
from careflow.schemas import BED_COUNT_COLUMNS
from careflow.session import checkpoint, run_with_metrics
from careflow.sources import landing
from careflow.sources.lake import Lake, Table
from careflow.sources.versioned import VersionedTable

BED_REPORT = Table("silver", "leitos_vigentes")

_MERGE_KEYS = ["cnes", "comp"]


def deduplicate_bed_reports(reports: DataFrame, *order_by: str) -> DataFrame:
    """Keep the top report per facility and month, by descending ``order_by`` and then bed counts."""
    keyed_reports = bed_reports(reports).dropna(subset=_MERGE_KEYS)
    return greatest_per_key(
        keyed_reports, _MERGE_KEYS, [*order_by, *BED_COUNT_COLUMNS]
    ).drop(*order_by)


def get_bed_report_table(lake: Lake) -> VersionedTable:
    """Return the bed report table (one row per facility and month), partitioned by year to match releases."""
    schema = schemas.struct(
        **dict.fromkeys([*_MERGE_KEYS, *BED_COUNT_COLUMNS], schemas.INT)
    )
    year = F.when(is_valid_period(F.col("comp")), period_to_year(F.col("comp")))
    return VersionedTable(lake.spark, lake.path(BED_REPORT), schema, year)


def upsert_release(table: VersionedTable, release: DataFrame) -> DataFrame:
    """Upsert a release and return the table's rows, each with its merge outcome.

    A release row overwrites all four counts, even with nulls. Only the year partitions present in
    the release are compared with it; rows from other years are kept and need no shuffle.
    """
    release, (years,) = run_with_metrics(checkpoint, release, table.partition_set())
    affected_rows = table.read(years)
    unaffected_rows = table.read_except(years)
    table.upsert(release, _MERGE_KEYS)
    outcome_columns = {
        "previous_leitos": F.col("leitos_existentes"),
        "outcome": F.lit("kept"),
    }
    return _compute_merge_outcomes(affected_rows, release).unionByName(
        unaffected_rows.withColumns(outcome_columns)
    )


def _compute_merge_outcomes(existing: DataFrame, release: DataFrame) -> DataFrame:
    """Return the merged counts, previous bed count and merge outcome for each key on either side."""
    old, new = (
        F.struct(*[f"{side}.{name}" for name in BED_COUNT_COLUMNS])
        for side in ("old", "new")
    )
    is_kept = F.isnull("new.cnes")
    counts = [
        F.when(is_kept, old[name]).otherwise(new[name]).alias(name)
        for name in BED_COUNT_COLUMNS
    ]
    outcome = (
        F.when(is_kept, "kept")
        .when(F.isnull("old.cnes"), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = existing.alias("old").join(release.alias("new"), _MERGE_KEYS, "full")
    return joined.select(
        *_MERGE_KEYS,
        *counts,
        old["leitos_existentes"].alias("previous_leitos"),
        outcome.alias("outcome"),
    )


def bed_revision_merge(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Load the bed report table if new, upsert the later CSV release, and return the merge outcomes."""
    table = get_bed_report_table(Lake(spark, base))
    if table.is_new:
        table.append(deduplicate_bed_reports(landing.beds(spark, data_dir)))
    recency_columns = ("fetched_at", "file_id")
    release = bed_file_reports(landing.bed_files(spark, data_dir), *recency_columns)
    return upsert_release(table, deduplicate_bed_reports(release, *recency_columns))
