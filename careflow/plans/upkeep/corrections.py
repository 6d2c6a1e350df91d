"""Merge corrected and late-arriving admissions into stored tables."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.functions.numeric import amount_sum
from careflow.operators.versions import greatest_per_key
from careflow.plans.inputs import admission_field, filter_valid_admissions
from careflow.session import checkpoint, get_fixed_partition_count, run_concurrently
from careflow.sources import landing
from careflow.sources.lake import Lake, Table
from careflow.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

CURRENT_ADMISSIONS = Table("silver", "internacoes_vigentes")
MISSING_KEY_QUARANTINE = Table("quarantine", "internacoes_sem_numero")
MONTHLY_TOTALS = Table("gold", "volume_mensal_por_municipio")

INITIAL_LOAD_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The current version of a record is the first when sorted by these columns in descending order.
VERSION_ORDER = [
    "landed_at",
    "file_path",
    "val_tot",
    "dias_perm",
    "dt_saida",
    "munic_mov",
    "cnes",
]

# Record numbers are issued in consecutive ranges. With 2**16 consecutive keys in the same bucket, a
# batch touches few buckets, while a year of data for a large state still spreads over many.
_RUN_BITS = 16
_DELIVERY_KEYS = ["file_path", "landed_at"]


class CurrentAdmissions:
    """The current version of every admission record. Merges are idempotent and order-independent.

    Each version stores the columns that corrections change, plus the source columns in ``carry``.
    """

    def __init__(
        self, lake: Lake, carry: Sequence[str] = (), num_buckets: int | None = None
    ) -> None:
        spark = lake.spark
        num_buckets = num_buckets or get_fixed_partition_count(lake.spark)
        self._columns = [*VERSION_ORDER, *carry]
        fields = {
            name: schemas.ADMISSIONS[name].dataType
            for name in ["n_aih", *self._columns]
        }
        self.records = VersionedTable(
            spark,
            lake.path(CURRENT_ADMISSIONS),
            schemas.struct(**fields, first_landed_at=schemas.TIMESTAMP),
            F.shiftright("n_aih", _RUN_BITS),
            num_buckets,
        )
        self.unnumbered = VersionedTable(
            spark,
            lake.path(MISSING_KEY_QUARANTINE),
            schemas.ADMISSIONS,
            F.col("file_path"),
            num_buckets,
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of complete landed files. Rows with a null ``n_aih`` are quarantined."""
        has_key = F.col("n_aih").isNotNull()
        updates = batch.filter(has_key).select(
            "n_aih", *self._columns, F.col("landed_at").alias("first_landed_at")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.records.upsert(updates, ["n_aih"], self._keep_current),
            lambda: self.unnumbered.upsert(batch.filter(~has_key), _DELIVERY_KEYS),
        )

    def _keep_current(self, versions: DataFrame) -> DataFrame:
        first_landed_at = F.min("first_landed_at")
        return greatest_per_key(
            versions, ["n_aih"], self._columns, first_landed_at=first_landed_at
        )


class MonthlyTotals:
    """Totals per municipality and month, partitioned by period, with ingestion progress as metadata."""

    SCHEMA = schemas.struct(
        municipio_codigo=schemas.INT,
        competencia=schemas.INT,
        total_internacoes=schemas.LONG,
        permanencia_media_dias=schemas.DOUBLE,
        valor_total=schemas.DOUBLE,
        estabelecimentos_distintos=schemas.LONG,
    )
    KEYS = ["municipio_codigo", "competencia"]

    def __init__(self, lake: Lake) -> None:
        path = lake.path(MONTHLY_TOTALS)
        self.table = VersionedTable(lake.spark, path, self.SCHEMA, F.col("competencia"))

    def refresh(self, raw_admissions: DataFrame) -> list[int]:
        """Recompute periods with new rows from all landed admissions; return the periods rewritten.

        Changes are detected by comparing landed row counts per period, so a new file is picked up
        regardless of its landing time. Distinct counts are not additive, so each affected period
        is reprocessed in full.
        """
        period = admission_field("competencia")
        by_period = raw_admissions.filter(period.isNotNull()).groupBy(
            period.cast("string")
        )
        period_stats = by_period.agg(
            F.count("*"), F.unix_micros(F.max("landed_at"))
        ).collect()
        processed_counts = self.table.notes.get("landed_rows", {})
        updated_counts = {
            key: count
            for key, count, _ in period_stats
            if count > processed_counts.get(key, 0)
        }
        if not updated_counts:
            return []
        candidate_periods = sorted(map(int, updated_counts))
        totals = checkpoint(
            self._totals(raw_admissions.filter(_period_filter(candidate_periods)))
        )
        join_keys = ["competencia", "municipio_codigo", "total_internacoes"]
        changed_totals = totals.join(
            self.table.read(candidate_periods), join_keys, "left_anti"
        )
        periods = sorted(changed_totals.agg(self.table.partition_set()).first()[0])
        self.table.replace(
            periods,
            totals.filter(F.col("competencia").isin(periods)),
            landed_rows=processed_counts | updated_counts,
            landed_through_micros=max(
                landed_micros for _, _, landed_micros in period_stats
            ),
        )
        log.info("%s: %d periods refreshed", MONTHLY_TOTALS, len(periods))
        return periods

    def _totals(self, raw_admissions: DataFrame) -> DataFrame:
        return (
            filter_valid_admissions(
                raw_admissions, *self.KEYS, "cnes", "dias_permanencia", "valor_total"
            )
            .dropna(subset=self.KEYS)
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("total_internacoes"),
                F.avg("dias_permanencia").alias("permanencia_media_dias"),
                amount_sum(F.col("valor_total")).alias("valor_total"),
                F.count_distinct("cnes").alias("estabelecimentos_distintos"),
            )
        )


def _period_filter(periods: Sequence[int]) -> Column:
    """Build a period filter on the raw string columns, which allows Parquet predicate pushdown."""
    year_predicates = [
        (F.col("ano_cmpt") == f"{year:04d}")
        & F.col("mes_cmpt").isin([f"{period % 100:02d}" for period in year_periods])
        for year, year_periods in groupby(sorted(periods), lambda period: period // 100)
    ]
    return reduce(operator.or_, year_predicates)


def admission_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    cutoff: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the records landed before ``cutoff``, upsert the rest, and return the current versions."""
    raw_admissions = landing.admissions(spark, data_dir)
    is_before_cutoff = F.col("landed_at") < cutoff
    current = CurrentAdmissions(Lake(spark, base))
    current.merge(raw_admissions.filter(is_before_cutoff))
    current.merge(raw_admissions.filter(~is_before_cutoff))
    return current.records.read()


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    cutoff: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load monthly totals as of ``cutoff``, refresh with later files, and return each row's outcome."""
    raw_admissions = landing.admissions(spark, data_dir)
    totals = MonthlyTotals(Lake(spark, base))
    totals.refresh(raw_admissions.filter(F.col("landed_at") < cutoff))
    count = F.col("total_internacoes")
    previous_count = F.col("previous_total")
    previous_totals = totals.table.read().select(
        *totals.KEYS, count.alias("previous_total")
    )
    totals.refresh(raw_admissions)
    outcome = (
        F.when(previous_count == 0, "inserted")
        .when(previous_count == count, "kept")
        .otherwise("updated")
    )
    joined = totals.table.read().join(previous_totals, totals.KEYS, "left")
    return joined.fillna({"previous_total": 0}).withColumn("outcome", outcome)
