"""Parsing and validation rules for landed records, shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.functions.json_values import json_field
from careflow.functions.parsing import parse_date, parse_int, parse_number
from careflow.functions.periods import reporting_period, reporting_year
from careflow.functions.text import (
    age_band,
    diagnosis_code,
    diagnosis_group,
    sex_label,
    state_code,
)
from careflow.operators.layout import evaluate_once
from careflow.operators.nested import parse_json_records
from careflow.sources import landing
from careflow.sources.csv_files import parse_accepted_records, explode_csv_lines
from careflow.sources.json_pages import RECORD_KEY, unnest_pages

LONG_STAY_DAYS = 90

# Only length of stay and amount are validated. The first failed check is the rejection reason.
VALIDATION_FIELDS = ("dias_permanencia", "valor_total")
_REJECTION_REASON = """CASE
    WHEN _dias_permanencia IS NULL THEN 'stay_unreadable'
    WHEN _dias_permanencia < 0 THEN 'stay_negative'
    WHEN _valor_total IS NULL THEN 'amount_unreadable'
    WHEN _valor_total < 0 THEN 'amount_negative'
END AS reason"""


def _identity(text: Column) -> Column:
    return text


# Maps each typed admission field to its parser and raw source columns.
_ADMISSION_FIELDS: dict[str, tuple[Callable[..., Column], list[str]]] = {
    "cnes": (parse_int, ["cnes"]),
    "municipio_residencia": (parse_int, ["munic_res"]),
    "municipio_estabelecimento": (parse_int, ["munic_mov"]),
    "municipio_codigo": (parse_int, ["munic_mov"]),
    "data_internacao": (parse_date, ["dt_inter"]),
    "data_saida": (parse_date, ["dt_saida"]),
    "dias_permanencia": (parse_int, ["dias_perm"]),
    "valor_total": (parse_number, ["val_tot"]),
    "idade": (parse_int, ["idade"]),
    "age_band": (lambda age: age_band(parse_int(age)), ["idade"]),
    "sexo": (sex_label, ["sexo"]),
    "diagnostico_principal": (_identity, ["diag_princ"]),
    "diagnostico": (diagnosis_code, ["diag_princ"]),
    "grupo": (diagnosis_group, ["diag_princ"]),
    "ano_competencia": (_identity, ["ano_cmpt"]),
    "mes_competencia": (_identity, ["mes_cmpt"]),
    "ano": (reporting_year, ["ano_cmpt"]),
    "competencia": (reporting_period, ["ano_cmpt", "mes_cmpt"]),
    "codigo_uf": (state_code, ["uf_zi"]),
}

# Maps each silver facility column to its source field in the registry.
FACILITY_ATTRIBUTES = {
    "cnes": "codigo_cnes",
    "nome_fantasia": "nome_fantasia",
    "municipio_codigo": "codigo_municipio",
    "bairro": "bairro_estabelecimento",
    "possui_hospitalar": "estabelecimento_possui_atendimento_hospitalar",
    "possui_centro_cirurgico": "estabelecimento_possui_centro_cirurgico",
    "latitude": "latitude_estabelecimento_decimo_grau",
    "longitude": "longitude_estabelecimento_decimo_grau",
}

# Sort key that orders registry records by when they were observed.
OBSERVATION_ORDER = ["fetched_at", *RECORD_KEY]


@cache
def admission_field(name: str) -> Column:
    """Return the expression for a typed admission field, or the raw column for any other name."""
    parser, source_columns = _ADMISSION_FIELDS.get(name, (_identity, [name]))
    return parser(*map(F.col, source_columns))


def validate_admissions(raw_df: DataFrame, *fields: str | Column) -> DataFrame:
    """Select ``fields`` from all admissions and add a rejection ``reason``, null for valid rows.

    A field is a typed field name, a raw column name or an expression over raw columns. Each
    named field is parsed once per row, regardless of how many downstream filters use it.
    """
    typed_fields = [
        field
        for field in fields
        if isinstance(field, str) and field in _ADMISSION_FIELDS
    ]
    parsed_columns = {
        f"_{name}": admission_field(name)
        for name in (*VALIDATION_FIELDS, *typed_fields)
    }
    columns = [
        F.expr(f"_{f} AS {f}") if isinstance(f, str) and f in typed_fields else f
        for f in fields
    ]
    return evaluate_once(raw_df, **parsed_columns).select(
        *columns, F.expr(_REJECTION_REASON)
    )


def filter_valid_admissions(raw_df: DataFrame, *fields: str | Column) -> DataFrame:
    """Return admissions whose stay and amount both parse as non-negative, keeping duplicates."""
    return validate_admissions(raw_df, *fields).filter("reason IS NULL").drop("reason")


def filter_rejected_admissions(raw_df: DataFrame) -> DataFrame:
    """Return invalid admissions with all their raw columns and the rejection ``reason``."""
    return validate_admissions(raw_df, *map(F.col, raw_df.columns)).filter(
        "reason IS NOT NULL"
    )


def read_valid_admissions(
    spark: SparkSession, data_dir: str, *fields: str | Column
) -> DataFrame:
    """Read all landed states and periods and apply :func:`filter_valid_admissions`."""
    return filter_valid_admissions(landing.admissions(spark, data_dir), *fields)


def bed_reports(beds: DataFrame) -> DataFrame:
    """Parse the facility id of bed reports as an integer, so ``0000012`` and ``12`` match."""
    parsed_df = evaluate_once(beds, _cnes=admission_field("cnes"))
    return parsed_df.withColumn("cnes", F.col("_cnes")).drop("_cnes")


def aggregate_monthly_beds(beds: DataFrame) -> DataFrame:
    """Return the maximum reported bed count, as ``leitos``, per ``cnes`` and ``competencia``."""
    return (
        bed_reports(beds)
        .groupBy("cnes", F.col("comp").alias("competencia"))
        .agg(F.max("leitos_existentes").alias("leitos"))
    )


def parse_bed_file_lines(files: DataFrame) -> DataFrame:
    """Explode raw bed files into one row per data line, including rejected lines."""
    return explode_csv_lines(files, "csv_bytes", schemas.BEDS)


def bed_file_reports(files: DataFrame, *keep: str, having: str = "") -> DataFrame:
    """Parse bed reports from lines containing ``having``, with the ``keep`` file columns first."""
    lines = explode_csv_lines(files, "csv_bytes", schemas.BEDS, having=having)
    return parse_accepted_records(lines, schemas.BEDS, *keep)


def is_of_requested_state(record: Column) -> Column:
    """Check that a record's state code is a JSON number matching its page's requested state."""
    return json_field(record, "codigo_uf", schemas.DOUBLE) == F.col("codigo_uf")


def registry_records(pages: DataFrame) -> DataFrame:
    """Parse all page records into the declared schema, with their fetch time and record key."""
    return parse_json_records(
        unnest_pages(pages), OBSERVATION_ORDER, schemas.FACILITY_RECORD
    )


def select_facility_attributes(records: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, then the registry fields aliased to their silver names."""
    renamed_columns = [
        F.col(field).alias(name) for name, field in FACILITY_ATTRIBUTES.items()
    ]
    return records.select(*keep, *renamed_columns)


def extract_facility_observations(pages: DataFrame) -> DataFrame:
    """Return one row of facility attributes per registry record with a non-null ``cnes``."""
    return select_facility_attributes(
        registry_records(pages), *OBSERVATION_ORDER
    ).dropna(subset="cnes")
