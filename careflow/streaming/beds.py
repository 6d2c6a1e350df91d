"""Streaming jobs for current bed counts and for alerts when admissions exceed capacity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careflow import schemas
from careflow.functions.periods import is_valid_period, utc_date
from careflow.operators.distributions import count_values
from careflow.operators.ordering import add_running_total
from careflow.operators.versions import greatest_per_key
from careflow.plans.inputs import (
    bed_reports,
    aggregate_monthly_beds,
    filter_valid_admissions,
)
from careflow.session import checkpoint, materialize, run_with_metrics
from careflow.sources import landing
from careflow.sources.lake import Lake, Table
from careflow.sources.versioned import VersionedTable, read_versioned
from careflow.streaming.runtime import catch_up, start, start_upserts

CURRENT_BEDS = Table("silver", "capacidade_atual")
ALERTS = Table("gold", "alertas_de_capacidade")
ALERT_COUNTS = Table("silver", "internacoes_acumuladas")

_KEY_COLUMNS = ["cnes", "competencia"]
_FACILITY_MONTH_SCHEMA = schemas.struct(cnes=schemas.INT, competencia=schemas.INT)
_COUNTS_SCHEMA = schemas.extend(
    _FACILITY_MONTH_SCHEMA, landed=schemas.LONG, alerted=schemas.BOOLEAN
)
_ALERTS_SCHEMA = schemas.extend(
    _FACILITY_MONTH_SCHEMA,
    leitos=schemas.INT,
    alert_at=schemas.TIMESTAMP,
    internacoes_at_alert=schemas.LONG,
)


def keep_current_beds(
    reports: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each facility's latest bed counts. Late reports for older months never override."""
    valid_reports = bed_reports(reports).filter(
        F.col("cnes").isNotNull() & is_valid_period(F.col("comp"))
    )
    latest = greatest_per_key(
        valid_reports,
        ["cnes"],
        ["comp", *schemas.BED_COUNT_COLUMNS],
        months_reported=F.size(F.collect_set("comp")),
    )
    return [start_upserts(latest, lake, CURRENT_BEDS, ["cnes"], interval)]


def _update_running_counts(
    batch_counts: DataFrame, stored_counts: DataFrame, beds: DataFrame
) -> DataFrame:
    """Add a batch to the stored counts, recording when each total first exceeds bed capacity."""
    landed_at = F.col("landed_at")
    running_total = F.col("running") + F.col("landed")
    should_alert = (
        ~F.col("alerted") & (F.col("leitos") > 0) & (running_total > F.col("leitos"))
    )
    return (
        add_running_total(
            batch_counts,
            _KEY_COLUMNS,
            [landed_at],
            F.col("copies"),
            band=utc_date(landed_at),
        )
        .join(stored_counts, _KEY_COLUMNS, "left")
        .join(beds, _KEY_COLUMNS, "left")
        .fillna({"landed": 0, "alerted": False, "leitos": 0})
        .groupBy(*_KEY_COLUMNS, "leitos")
        .agg(
            F.min(F.when(should_alert, landed_at)).alias("alert_at"),
            F.min(F.when(should_alert, running_total)).alias("internacoes_at_alert"),
            F.max(running_total).alias("landed"),
            F.bool_or(F.col("alerted") | should_alert).alias("alerted"),
        )
    )


def raise_alerts(lake: Lake, beds: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Idempotently process one micro-batch of ``cnes``, ``competencia`` and ``landed_at``.

    Both tables record their last committed batch ID. Alerts are committed first, so a retry after a
    crash between the two commits starts from the same counts as the original attempt.
    """
    period = F.col("competencia")
    counts_table = VersionedTable(
        lake.spark, lake.path(ALERT_COUNTS), _COUNTS_SCHEMA, period
    )
    alerts_table = VersionedTable(lake.spark, lake.path(ALERTS), _ALERTS_SCHEMA)
    if counts_table.notes.get("batch_id", -1) >= batch_id:
        return
    batch_counts = count_values(batch, *_KEY_COLUMNS, "landed_at")
    batch_counts, (periods,) = run_with_metrics(
        checkpoint, batch_counts, counts_table.partition_set()
    )
    beds = beds.filter(period.isin(periods))
    updated_counts = checkpoint(
        _update_running_counts(batch_counts, counts_table.read(periods), beds)
    )
    if alerts_table.notes.get("batch_id", -1) < batch_id:
        alerts_table.append(updated_counts.dropna(subset="alert_at"), batch_id=batch_id)
    counts_table.upsert(updated_counts, _KEY_COLUMNS, batch_id=batch_id)


def keep_capacity_alerts(
    admissions: DataFrame, lake: Lake, interval: str | None = None, *, beds: DataFrame
) -> list[StreamingQuery]:
    """Append one alert per facility and month when its admission count first exceeds its beds.

    ``beds`` is the output of :func:`careflow.plans.inputs.aggregate_monthly_beds`. Alert times are
    exact only if batches arrive in ``landed_at`` order, with equal timestamps in the same batch.
    """
    valid_admissions = filter_valid_admissions(
        admissions, *_KEY_COLUMNS, "landed_at"
    ).dropna(subset=_KEY_COLUMNS)
    writer = valid_admissions.writeStream.foreachBatch(
        partial(raise_alerts, lake, beds)
    )
    return [start(writer, lake, ALERTS, interval)]


def stream_current_capacity(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each facility's latest bed counts from new monthly reports and return them."""
    lake = Lake(spark, base)
    catch_up(keep_current_beds, lake, data_dir, "beds", inbox)
    return read_versioned(spark, lake.path(CURRENT_BEDS))


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Alert when a facility's monthly admissions exceed its beds, and return the alerts table."""
    lake = Lake(spark, base)
    beds = materialize(aggregate_monthly_beds(landing.beds(spark, data_dir)))
    job = partial(keep_capacity_alerts, beds=beds)
    # Pending files may be out of order, so process them as one batch, which sorts by landing time.
    catch_up(job, lake, data_dir, "admissions", inbox, files_per_batch=None)
    return read_versioned(spark, lake.path(ALERTS))
