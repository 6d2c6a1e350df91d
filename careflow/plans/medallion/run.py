"""Orchestrate the medallion layers: full runs, single-layer runs and resumed runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.errors import ConfigurationError
from careflow.operators.paging import DEFAULT_STOP_RULES, StopRules
from careflow.plans.inputs import bed_file_reports
from careflow.plans.medallion import bronze, gold, silver
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import run_concurrently, create_literal_df
from careflow.sources import landing, storage
from careflow.sources.csv_files import scan_csv
from careflow.sources.json_pages import scan_page_files
from careflow.sources.lake import Lake, Table
from careflow.sources.parquet_files import scan_parquet
from careflow.sources.sinks import register_external_table

log = logging.getLogger(__name__)

BRONZE_TABLES = (bronze.ADMISSIONS, bronze.FACILITIES, bronze.BEDS)
SILVER_TABLES = (
    silver.ADMISSIONS,
    silver.CAPACITY,
    silver.FACILITIES,
    silver.CROSSWALK,
)
GOLD_TABLES = (gold.SEASONALITY, gold.VOLUME, gold.CAPACITY, gold.PRESSURE)
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES


@dataclass(frozen=True)
class Sources:
    """Lazy source readers. Each is called only if its bronze table needs to be written."""

    admissions: Callable[[Scope], DataFrame]
    facility_pages: Callable[[Scope], DataFrame]
    bed_reports: Callable[[Scope], DataFrame]

    @classmethod
    def landed(
        cls, spark: SparkSession, data_dir: str, monthly_files: bool = False
    ) -> Sources:
        """Create readers for the landing tables in ``data_dir``, using the raw CSV files for beds.

        With ``monthly_files``, admissions are read from one file per month, selected by file name.
        """

        def read_admissions(scope: Scope) -> DataFrame:
            df = landing.admissions(spark, data_dir)
            return bronze.deduplicate_monthly_files(df, scope) if monthly_files else df

        return cls(
            read_admissions,
            lambda _: landing.facility_pages(spark, data_dir),
            lambda scope: bed_file_reports(
                landing.bed_files(spark, data_dir), having=scope.state
            ),
        )

    @classmethod
    def downloaded(
        cls, spark: SparkSession, download_dir: str, monthly_files: bool = False
    ) -> Sources:
        """Like :meth:`landed`, but scan ``download_dir`` recursively for raw source files.

        Admissions are read from ``.parquet`` files, the state's registry pages from ``.json``
        files and bed reports from ``.csv`` files.
        """

        def read_admissions(scope: Scope) -> DataFrame:
            if monthly_files:
                return bronze.scan_period_files(spark, download_dir, scope)
            return scan_parquet(spark, download_dir, schemas.ADMISSION_RECORD)

        def read_facility_pages(scope: Scope) -> DataFrame:
            state_code = F.lit(int(scope.state_code))
            return scan_page_files(spark, download_dir).withColumn(
                "codigo_uf", state_code
            )

        return cls(
            read_admissions,
            read_facility_pages,
            lambda _: scan_csv(spark, download_dir, schemas.BEDS),
        )


class MedallionRun:
    """A single pipeline run against a lake. Independent tables are written concurrently.

    With ``resume``, continues the lake's latest run and skips the tables that run completed.
    Tables written by earlier runs are stale and are overwritten as usual.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str | None = None,
        scope: Scope = DEFAULT_SCOPE,
        resume: bool = False,
    ) -> None:
        base = Lake(spark, base).base
        self._note_path = f"{base}/_run.json"
        self._is_recorded = False
        last_run = storage.read_json_file(spark, self._note_path) if resume else None
        if last_run and last_run["scope"] != str(scope):
            raise ConfigurationError(
                f"cannot resume a run for {last_run['scope']} as {scope}"
            )
        self.lake = Lake(
            spark, base, scope, last_run["run_id"] if last_run else uuid.uuid4().hex
        )
        self._resumed = last_run is not None
        self.reused: set[Table] = set()

    def bronze(self, sources: Sources, rules: StopRules = DEFAULT_STOP_RULES) -> None:
        """Ingest the three sources. Nothing is overwritten if no admissions are in scope."""
        lake, admissions = self.lake, None
        if not self._is_finished(bronze.ADMISSIONS):
            admissions = bronze.select_admissions(
                sources.admissions(lake.scope), lake.scope
            )
        self._write(
            {
                bronze.ADMISSIONS: lambda: bronze.ingest_admissions(lake, admissions),
                bronze.FACILITIES: lambda: bronze.ingest_facilities(
                    lake, sources.facility_pages(lake.scope), rules
                ),
                bronze.BEDS: lambda: bronze.ingest_beds(
                    lake, sources.bed_reports(lake.scope)
                ),
            }
        )

    def silver(self, strict_dates: bool = False) -> None:
        """Build the silver layer using only the stored bronze tables."""
        self.lake.require(*BRONZE_TABLES)
        type_admissions = partial(silver.type_admissions, strict_dates=strict_dates)
        self._derive(
            (silver.ADMISSIONS, type_admissions, [bronze.ADMISSIONS]),
            (silver.CAPACITY, silver.average_capacity, [bronze.BEDS]),
            (silver.FACILITIES, silver.describe_facilities, [bronze.FACILITIES]),
        )
        self._derive((silver.CROSSWALK, silver.locate_facilities, [silver.ADMISSIONS]))

    def gold(self) -> None:
        """Build the gold layer using only the stored silver tables."""
        self.lake.require(silver.ADMISSIONS, silver.CAPACITY, silver.CROSSWALK)
        self._derive(
            (gold.SEASONALITY, gold.total_by_month, [silver.ADMISSIONS]),
            (gold.VOLUME, gold.total_by_municipality, [silver.ADMISSIONS]),
            (gold.CAPACITY, gold.roll_up_capacity, [silver.CAPACITY, silver.CROSSWALK]),
        )
        self._derive(
            (gold.PRESSURE, gold.pressure_from_totals, [gold.VOLUME, gold.CAPACITY])
        )

    def all_layers(self, sources: Sources) -> None:
        """Run bronze, silver and gold."""
        self.bronze(sources)
        self.silver()
        self.gold()

    def report(self) -> DataFrame:
        """Return each completed table's row count and whether it was reused on resume."""
        rows = [
            (table.layer, table.name, metadata["rows"], table in self.reused)
            for table in ALL_TABLES
            if (metadata := self.lake.receipt(table))
        ]
        schema = "layer string, table_name string, row_count bigint, reused boolean"
        return create_literal_df(self.lake.spark, rows, schema)

    def _derive(
        self, *steps: tuple[Table, Callable[..., DataFrame], Sequence[Table]]
    ) -> None:
        def write_table(
            table: Table, transform: Callable[..., DataFrame], inputs: Sequence[Table]
        ) -> None:
            self.lake.write(table, transform(*map(self.lake.read, inputs)))

        self._write({step[0]: partial(write_table, *step) for step in steps})

    def _write(self, writers: dict[Table, Callable[[], object]]) -> None:
        lake = self.lake
        if not self._resumed and not self._is_recorded:
            run_metadata = {"run_id": lake.run_id, "scope": str(lake.scope)}
            storage.write_json_file(lake.spark, self._note_path, run_metadata)
            self._is_recorded = True
        for table in writers:
            if self._is_finished(table):
                log.info("%s: finished before the restart, kept", table)
                self.reused.add(table)
        pending_writers = [
            writer for table, writer in writers.items() if table not in self.reused
        ]
        run_concurrently(lake.spark, *pending_writers)

    def _is_finished(self, table: Table) -> bool:
        """Return whether this run wrote the table before it was interrupted."""
        return (
            self._resumed
            and (self.lake.receipt(table) or {}).get("run_id") == self.lake.run_id
        )


def register_gold_tables(lake: Lake) -> None:
    """Register each stored gold table as an external table of the same name."""
    lake.require(*GOLD_TABLES)
    for table in GOLD_TABLES:
        register_external_table(lake.spark, table.name, lake.path(table))


def _describe(
    lake: Lake,
    tables: Sequence[Table],
    build_measures: Callable[[DataFrame], list[Column]],
) -> DataFrame:
    """Return one summary row per table with its name, row count and additional measures."""

    def summarize_table(table: Table) -> DataFrame:
        df = lake.read(table)
        table_name = F.lit(table.name).alias("table_name")
        return df.agg(table_name, F.count("*").alias("row_count"), *build_measures(df))

    return reduce(DataFrame.unionByName, map(summarize_table, tables))


def medallion_full_run(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Overwrite all eleven tables across the three layers and return the care pressure table."""
    run = MedallionRun(spark, base, scope)
    run.all_layers(Sources.landed(spark, data_dir))
    return gold.sort_by_pressure(run.lake.read(gold.PRESSURE))


def medallion_monthly_files_run(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    downloads: bool = False,
) -> DataFrame:
    """Run all layers from one admission file per month to avoid double-counting duplicate files.

    With ``downloads``, ``data_dir`` contains raw source files instead of the landing tables.
    """
    run = MedallionRun(spark, base, scope)
    create_readers = Sources.downloaded if downloads else Sources.landed
    run.all_layers(create_readers(spark, data_dir, monthly_files=True))
    return gold.sort_by_pressure(run.lake.read(gold.PRESSURE))


def medallion_resume(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Resume the interrupted run in ``base`` and report which tables were reused."""
    run = MedallionRun(spark, base, scope, resume=True)
    run.all_layers(Sources.landed(spark, data_dir))
    return run.report()


def silver_layer_rerun(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write bronze, build silver in a separate run, and return row and facility counts."""
    bronze_run = MedallionRun(spark, base, scope)
    bronze_run.bronze(Sources.landed(spark, data_dir))
    MedallionRun(spark, bronze_run.lake.base, scope).silver()
    measures = [
        F.count_distinct("cnes").alias("facilities"),
        F.count_if(F.col("cnes").isNull()).alias("null_cnes_rows"),
    ]
    return _describe(bronze_run.lake, SILVER_TABLES, lambda _: measures)


def build_gold(
    spark: SparkSession, data_dir: str, base: str | None, scope: Scope
) -> Lake:
    """Write silver from the admission and bed landing tables, then build gold in a separate run."""
    lake = Lake(spark, base, scope)
    admissions, _ = run_concurrently(
        spark,
        partial(silver.silver_admissions, spark, data_dir, lake.base, scope),
        partial(silver.facility_capacity, spark, data_dir, lake.base, scope),
    )
    lake.write(silver.CROSSWALK, silver.locate_facilities(admissions))
    MedallionRun(spark, lake.base, scope).gold()
    return lake


def gold_layer_rerun(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write silver, build gold in a separate run, and return admission and bed control totals."""

    def build_control_totals(df: DataFrame) -> list[Column]:
        column_types = {
            "total_internacoes": "bigint",
            "leitos_existentes_total": "double",
        }
        return [
            (F.sum(name) if name in df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in column_types.items()
        ]

    return _describe(
        build_gold(spark, data_dir, base, scope), GOLD_TABLES, build_control_totals
    )
