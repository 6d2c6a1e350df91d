"""Current and historical (SCD Type 2) facility attributes, built from overlapping registry feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.periods import utc_date
from careflow.operators.joins import lookup_join
from careflow.operators.layout import repartition_small_scan
from careflow.plans.inputs import (
    FACILITY_ATTRIBUTES,
    OBSERVATION_ORDER,
    extract_facility_observations,
)
from careflow.plans.medallion.silver import type_admissions
from careflow.sources import landing
from careflow.sources.json_pages import deduplicate_pages
from careflow.sources.lake import Lake, Table

REGISTRY = Table("silver", "estabelecimentos_vigentes")
REGISTRY_HISTORY = Table("silver", "estabelecimentos_historico")
ENRICHED_ADMISSIONS = Table("silver", "internacoes_enriquecidas")

INITIAL_LOAD_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)
TRACKED_COLUMNS = (
    "nome_fantasia",
    "municipio_codigo",
    "bairro",
    "possui_centro_cirurgico",
)

_ATTRIBUTE_COLUMNS = tuple(name for name in FACILITY_ATTRIBUTES if name != "cnes")


def with_facility_version(admissions: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each admission to its facility's version as of 00:00 UTC on the admission date.

    Adds ``match_kind``: ``in_force`` for a point-in-time match, or ``earliest`` if the admission
    predates the first version, which is used as a fallback. The version columns are null for an
    ``unregistered`` facility or an ``undated`` admission.
    """

    def ceil_to_utc_date(timestamp_col: str) -> Column:
        return F.date_add(
            utc_date(F.col(timestamp_col) - F.expr("INTERVAL 1 MICROSECOND")), 1
        )

    admission_date = F.col("data_internacao")
    start_date = F.col("since")
    end_date = F.col("until")
    is_first = F.col("version_no") == 1
    # A version whose interval contains no midnight is never in force, so at most one applies per day.
    intervals = (
        versions.withColumns(
            {
                "since": ceil_to_utc_date("valid_from"),
                "until": ceil_to_utc_date("valid_to"),
            }
        )
        .filter(is_first | ~start_date.eqNullSafe(end_date))
        .select(
            F.col("cnes").try_cast("int"),
            "version_no",
            *TRACKED_COLUMNS,
            start_date,
            end_date,
        )
    )
    in_range = (is_first | (admission_date >= start_date)) & (
        end_date.isNull() | (admission_date < end_date)
    )
    match_kind = (
        F.when(start_date.isNull(), "unregistered")
        .when(admission_date.isNull(), "undated")
        .when(admission_date < start_date, "earliest")
        .otherwise("in_force")
    )
    version_columns = [
        F.when(admission_date.isNotNull(), F.col(name)).alias(name)
        for name in ("version_no", *TRACKED_COLUMNS)
    ]
    return (
        lookup_join(admissions, intervals, ["cnes"], "left")
        .filter(
            start_date.isNull()
            | F.when(admission_date.isNull(), is_first).otherwise(in_range)
        )
        .select(*admissions.columns, match_kind.alias("match_kind"), *version_columns)
    )
