"""Read landing tables, each a ``NAME.parquet`` file or directory under the data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careflow import schemas
from careflow.errors import DataQualityError
from careflow.scope import Scope
from careflow.sources import storage

SCHEMAS = {
    "admissions": schemas.ADMISSIONS,
    "beds": schemas.BEDS,
    "bed_files": schemas.BED_FILES,
    "facility_pages": schemas.FACILITY_PAGES,
    "municipalities": schemas.MUNICIPALITIES,
    "municipality_locations": schemas.MUNICIPALITY_LOCATIONS,
    "states": schemas.STATES,
    "questions": schemas.QUESTIONS,
}

_MAX_STATES = 100


def path(data_dir: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path(data_dir, name))


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw admission records as strings, with their source file and landing time."""
    return read(spark, data_dir, "admissions")


def beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the national bed report, which has roughly one row per facility and month."""
    return read(spark, data_dir, "beds")


def bed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a release of the bed report, with one row per raw Latin-1 CSV file."""
    return read(spark, data_dir, "bed_files")


def facility_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON pages fetched from the facility registry."""
    return read(spark, data_dir, "facility_pages")


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name, state and population of each municipality."""
    return read(spark, data_dir, "municipalities")


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the abbreviation and code of each state."""
    return read(spark, data_dir, "states")


def collect_state_codes(states_df: DataFrame) -> dict[str, str]:
    """Map state abbreviations to codes, for use as literals instead of a low-cardinality join."""
    rows = states_df.take(_MAX_STATES + 1)
    if len(rows) > _MAX_STATES:
        raise DataQualityError(
            "the state list has more rows than there are two-digit codes"
        )
    return {row.uf: row.codigo_uf for row in rows}


def resolve_scope(
    spark: SparkSession, data_dir: str, state: str, year: int, months: Sequence[int]
) -> Scope:
    """Build a scope, preferring state codes from the landing table over the official ones."""
    state_codes = {}
    if storage.exists(spark, path(data_dir, "states")):
        state_codes = collect_state_codes(states(spark, data_dir))
    return Scope(state, year, tuple(months), state_codes.get(state, ""))
