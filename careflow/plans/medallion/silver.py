"""Silver layer: typed tables with consistent join keys across the three sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.functions.numeric import round_to
from careflow.functions.parsing import require_date
from careflow.operators.nested import select_declared_fields, parse_json_records
from careflow.operators.paging import DEFAULT_STOP_RULES, StopRules, consolidate_pages
from careflow.plans.inputs import (
    VALIDATION_FIELDS,
    admission_field,
    bed_reports,
    is_of_requested_state,
    select_facility_attributes,
    filter_valid_admissions,
)
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.sources import landing
from careflow.sources.lake import Lake, Table

ADMISSIONS = Table("silver", "internacoes")
CAPACITY = Table("silver", "capacidade_estabelecimento")
FACILITIES = Table("silver", "estabelecimentos_enriquecido")
CROSSWALK = Table("silver", "crosswalk_cnes_municipio")

ADMISSION_COLUMNS = (
    "cnes",
    "municipio_residencia",
    "municipio_estabelecimento",
    "data_internacao",
    "data_saida",
    "dias_permanencia",
    "valor_total",
    "idade",
    "sexo",
    "diagnostico_principal",
    "ano_competencia",
    "mes_competencia",
)

_MEAN_BED_COLUMNS = (
    "leitos_existentes_media",
    "leitos_sus_media",
    "uti_existentes_media",
    "uti_sus_media",
)


def type_admissions(
    raw: DataFrame, *keep: str | Column, strict_dates: bool = False
) -> DataFrame:
    """Return valid admissions with the ``keep`` columns followed by the typed silver columns.

    Unparseable IDs, ages and dates become null. With ``strict_dates``, a malformed date raises an
    error instead.
    """
    strict_date_sources = (
        {"data_internacao": "dt_inter", "data_saida": "dt_saida"}
        if strict_dates
        else {}
    )

    def build_column(name: str) -> str | Column:
        if name in VALIDATION_FIELDS:
            return name
        # Use an expression so that column pruning skips reading and parsing unused columns.
        parsed = (
            require_date(F.col(strict_date_sources[name]))
            if name in strict_date_sources
            else admission_field(name)
        )
        return parsed.alias(name)

    return filter_valid_admissions(raw, *keep, *map(build_column, ADMISSION_COLUMNS))


def average_capacity(beds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate bed reports by facility into names, rounded mean bed counts and a report count."""
    mean_cols = [
        round_to(F.avg(count_col)).alias(mean_col)
        for count_col, mean_col in zip(schemas.BED_COUNT_COLUMNS, _MEAN_BED_COLUMNS)
    ]
    return (
        bed_reports(beds)
        .groupBy(*by, "cnes")
        .agg(
            F.min("nome_estabelecimento").alias("nome_estabelecimento"),
            F.min("municipio").alias("municipio_nome"),
            *mean_cols,
            F.count("*").alias("meses_com_dado"),
        )
    )


def describe_facilities(flat: DataFrame) -> DataFrame:
    """Map bronze registry records to the silver schema. Values of the wrong type become null."""
    return select_facility_attributes(
        select_declared_fields(flat, (), schemas.FACILITY_RECORD)
    )


def locate_facilities(admissions: DataFrame) -> DataFrame:
    """Return the distinct non-null (facility, treating municipality) pairs in ``admissions``."""
    municipality = F.col("municipio_estabelecimento").alias("municipio_codigo")
    return admissions.select("cnes", municipality).dropna().distinct()


def read_admissions_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    """Build silver admissions directly from the landing table, without writing to the lake."""
    return type_admissions(
        landing.admissions(spark, data_dir).filter(scope.covers_admission())
    )


def read_capacity_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    """Build silver capacity directly from the bed landing table, without writing to the lake."""
    return average_capacity(
        landing.beds(spark, data_dir).filter(scope.covers_bed_report())
    )


def silver_admissions(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write typed admissions, dropping rows with an invalid length of stay or amount."""
    return Lake(spark, base, scope).store(
        ADMISSIONS, read_admissions_in_scope(spark, data_dir, scope)
    )


def facility_capacity(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write each facility's bed counts, averaged over its monthly reports."""
    return Lake(spark, base, scope).store(
        CAPACITY, read_capacity_in_scope(spark, data_dir, scope)
    )


def facility_attributes(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    rules: StopRules = DEFAULT_STOP_RULES,
) -> DataFrame:
    """Write the name, location, services and coordinates of each accepted registry record."""
    pages = landing.facility_pages(spark, data_dir).filter(scope.covers_page())
    records = consolidate_pages(pages, is_of_requested_state, rules)
    parsed = parse_json_records(records, (), schemas.FACILITY_RECORD)
    return Lake(spark, base, scope).store(
        FACILITIES, select_facility_attributes(parsed)
    )


def facility_crosswalk(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the facility-to-municipality crosswalk.

    It is derived from admissions because bed reports have only the municipality name, not its code.
    """
    crosswalk = locate_facilities(read_admissions_in_scope(spark, data_dir, scope))
    return Lake(spark, base, scope).store(CROSSWALK, crosswalk)
