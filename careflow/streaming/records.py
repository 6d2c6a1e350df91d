"""Streaming jobs that cast, validate and deduplicate admission records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careflow.functions.hashing import FINGERPRINT_COLUMNS, fingerprint_columns
from careflow.operators.ordering import top_k_per_group
from careflow.plans.inputs import admission_field, filter_rejected_admissions
from careflow.plans.medallion.silver import type_admissions
from careflow.schemas import ADMISSION_RECORD
from careflow.session import checkpoint, run_with_metrics
from careflow.sources.lake import Lake, Table
from careflow.sources.versioned import VersionedTable, read_versioned
from careflow.streaming.runtime import catch_up, start

SILVER = Table("silver", "internacoes_continuo")
QUARANTINE = Table("quarantine", "internacoes_continuo")
VERSIONS = Table("bronze", "sih_versoes")


def _to_typed_admissions(admissions: DataFrame) -> DataFrame:
    return type_admissions(admissions, "n_aih", "file_path")


def keep_silver(
    admissions: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid admissions to silver and rejected ones to quarantine, exactly once."""
    outputs = {
        SILVER: _to_typed_admissions(admissions),
        QUARANTINE: filter_rejected_admissions(admissions),
    }
    queries = []
    for table, df in outputs.items():
        writer = df.writeStream.format("parquet").option("path", lake.path(table))
        queries.append(start(writer, lake, table, interval))
    return queries


def keep_distinct_versions(
    admissions: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate admissions, appending only the first occurrence of each record version.

    Duplicates can arrive at any time, so a state store would grow without bound. Each batch is
    anti-joined against the target table instead. A duplicate has the same period as its original,
    so only the fingerprints stored for the batch's periods are read.
    """
    fingerprints = fingerprint_columns([F.col(name) for name in ADMISSION_RECORD.names])
    period = admission_field("competencia")

    def append_new_versions(batch: DataFrame, _batch_id: int) -> None:
        schema = batch.withColumns(fingerprints).schema
        periods = []
        table = VersionedTable(batch.sparkSession, lake.path(VERSIONS), schema, period)
        if not table.is_new:
            # Checkpoint because every action on a batch rereads its files without column pruning.
            batch, (periods,) = run_with_metrics(
                checkpoint, batch, table.partition_set()
            )
        deduplicated = top_k_per_group(
            batch.withColumns(fingerprints), FINGERPRINT_COLUMNS, 1, FINGERPRINT_COLUMNS
        )
        table.append(
            deduplicated.join(table.read(periods), FINGERPRINT_COLUMNS, "left_anti")
        )

    writer = admissions.select(*ADMISSION_RECORD.names).writeStream.foreachBatch(
        append_new_versions
    )
    return [start(writer, lake, VERSIONS, interval)]


def stream_silver_admissions(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Cast and validate admissions as they arrive, and return the silver table."""
    lake = Lake(spark, base)
    catch_up(keep_silver, lake, data_dir, "admissions", inbox)
    return spark.read.parquet(lake.path(SILVER))


def stream_admission_dedup(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate admissions as they arrive, and return the distinct record versions."""
    lake = Lake(spark, base)
    catch_up(keep_distinct_versions, lake, data_dir, "admissions", inbox)
    return read_versioned(spark, lake.path(VERSIONS)).drop(*FINGERPRINT_COLUMNS)
