"""Bronze layer: raw data from each source, filtered to one state."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.errors import MissingDataError
from careflow.functions.text import file_name
from careflow.operators.nested import select_declared_fields, flatten_json
from careflow.operators.paging import DEFAULT_STOP_RULES, StopRules, consolidate_pages
from careflow.plans.inputs import bed_file_reports, is_of_requested_state
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import checkpoint, run_with_metrics, run_concurrently
from careflow.sources import landing, parquet_files
from careflow.sources.json_pages import (
    RECORD_KEY,
    configure_json,
    unnest_pages_with_text,
)
from careflow.sources.lake import Lake, Table
from careflow.sources.listing import FileListing
from careflow.sources.sinks import sink_json_text

log = logging.getLogger(__name__)

ADMISSIONS = Table("bronze", "sih", per_scope=True)
FACILITIES = Table("bronze", "cnes", per_scope=True)
FACILITY_ARCHIVE = Table("bronze", "cnes_json", per_scope=True)
BEDS = Table("bronze", "leitos", per_scope=True)


def select_admissions(
    raw_df: DataFrame, scope: Scope, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns`` and the source columns of in-scope admissions; raise if none match.

    Rows are filtered on their own state and period columns, never on their source file.
    """
    in_scope_df = raw_df.filter(scope.covers_admission()).select(
        *extra_columns, *schemas.SOURCE_COLUMNS
    )
    if in_scope_df.isEmpty():
        raise MissingDataError(f"no admissions have landed for {scope}")
    return in_scope_df


def ingest_admissions(lake: Lake, selected: DataFrame) -> DataFrame:
    """Store the result of :func:`select_admissions` and log a warning for each empty month."""
    scope = lake.scope
    months_metric = F.collect_set("mes_cmpt")
    stored_df, (found_months,) = run_with_metrics(
        partial(lake.store, ADMISSIONS), selected, months_metric
    )
    for month in scope.month_texts:
        if month not in found_months:
            log.warning("no admissions for %s %d-%s", scope.state, scope.year, month)
    return stored_df


def deduplicate_monthly_files(df: DataFrame, scope: Scope) -> DataFrame:
    """Keep rows from one file per month: the smallest ``file_path`` with the expected file name."""
    name_col = file_name(F.col("file_path"))
    candidates_df = df.filter(name_col.isin(scope.file_names))
    path_by_name = dict(
        candidates_df.groupBy(name_col).agg(F.min("file_path")).collect()
    )
    if not path_by_name:
        raise MissingDataError(f"none of {', '.join(scope.file_names)} has landed")
    for expected_name in scope.file_names:
        if expected_name in path_by_name:
            log.info("reading %s", path_by_name[expected_name])
        else:
            log.warning("%s has not landed; its month is skipped", expected_name)
    return df.filter(F.col("file_path").isin(*path_by_name.values()))


def scan_period_files(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Read one admission file per month, searching ``root`` recursively by file name."""
    listing = FileListing.under(spark, root, parquet_files.PARQUET_GLOB)
    paths_df = deduplicate_monthly_files(parquet_files.list_file_paths(listing), scope)
    return parquet_files.read_parquet_files(listing, paths_df, schemas.ADMISSION_RECORD)


def select_facilities(
    pages: DataFrame, scope: Scope, rules: StopRules = DEFAULT_STOP_RULES
) -> DataFrame:
    """Select the state's registry records within the stop rules, as ``record`` and ``text``."""
    in_scope_pages = pages.filter(scope.covers_page())
    records = consolidate_pages(
        in_scope_pages, is_of_requested_state, rules, unnest_pages_with_text
    )
    return records.select(*RECORD_KEY, "record", "text")


def archive_facilities(lake: Lake, selected: DataFrame) -> None:
    """Overwrite the JSON archive with the result of :func:`select_facilities`."""
    with lake.replacing(lake.path(FACILITY_ARCHIVE)) as staging_path:
        sink_json_text(
            selected.select(*RECORD_KEY, F.col("text").alias("record")),
            staging_path,
            "record",
        )


def read_facility_archive(lake: Lake) -> DataFrame:
    """Read the archived registry records: the record key and the full JSON ``record``."""
    configure_json(lake.spark)
    schema = "feed_id string, page_no int, record_no int, record variant"
    return lake.spark.read.json(lake.path(FACILITY_ARCHIVE), schema, mode="FAILFAST")


def ingest_facilities(
    lake: Lake, pages: DataFrame, rules: StopRules = DEFAULT_STOP_RULES
) -> DataFrame:
    """Archive the state's registry records and store them flattened to one column per field."""
    selected = checkpoint(select_facilities(pages, lake.scope, rules))
    _, flattened_df = run_concurrently(
        lake.spark,
        partial(archive_facilities, lake, selected),
        partial(flatten_json, selected, RECORD_KEY, schemas.FACILITY_RECORD),
    )
    return lake.store(FACILITIES, flattened_df)


def ingest_beds(lake: Lake, reports: DataFrame) -> DataFrame:
    """Store the in-scope bed reports."""
    return lake.store(BEDS, reports.filter(lake.scope.covers_bed_report()))


def bronze_admissions(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Store one state's admissions for the requested months, keeping the raw string values."""
    selected = select_admissions(landing.admissions(spark, data_dir), scope)
    return ingest_admissions(Lake(spark, base, scope), selected)


def bronze_admissions_monthly_files(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Store admissions from exactly one file per month, ignoring unexpected and duplicate files."""
    deduplicated_df = deduplicate_monthly_files(
        landing.admissions(spark, data_dir), scope
    )
    selected = select_admissions(deduplicated_df, scope, "file_path")
    return ingest_admissions(Lake(spark, base, scope), selected)


def bronze_facilities(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    rules: StopRules = DEFAULT_STOP_RULES,
) -> DataFrame:
    """Store one state's records from the paginated registry feeds and return their identifiers."""
    pages = landing.facility_pages(spark, data_dir)
    stored_df = ingest_facilities(Lake(spark, base, scope), pages, rules)
    facilities = select_declared_fields(stored_df, RECORD_KEY, schemas.FACILITY_RECORD)
    return facilities.select(
        *RECORD_KEY, "codigo_cnes", "codigo_municipio", "nome_fantasia"
    )


def bronze_beds(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Store one state's bed reports for the requested months from the raw CSV files."""
    reports = bed_file_reports(landing.bed_files(spark, data_dir), having=scope.state)
    return ingest_beds(Lake(spark, base, scope), reports)
