"""Consolidate registry feeds, handling duplicate, late and out-of-order pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careflow import schemas
from careflow.functions.json_values import json_fields
from careflow.operators.ordering import top_k_per_group
from careflow.operators.paging import (
    DEFAULT_STOP_RULES,
    StopRules,
    apply_stop_rules,
    summarise_pages,
)
from careflow.plans.inputs import is_of_requested_state
from careflow.session import checkpoint
from careflow.sources.json_pages import PAGE_KEY, RECORD_KEY
from careflow.sources.lake import Lake, Table
from careflow.sources.versioned import ChangeLog, read_versioned
from careflow.streaming.runtime import catch_up, start

PROGRESS = Table("bronze", "cnes_paginas")
RECORDS = Table("bronze", "cnes_continuo")

_RECORD_SCHEMA = schemas.struct(
    codigo_cnes=schemas.LONG, codigo_municipio=schemas.LONG, nome_fantasia=schemas.TEXT
)


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once into its summary and the ``records`` for the requested state."""

    def extract_fields(record: Column, position: Column) -> Column:
        fields = F.struct(
            position.alias("record_no"), *json_fields(record, _RECORD_SCHEMA)
        )
        return F.when(is_of_requested_state(record), fields)

    summaries = summarise_pages(pages.drop("fetched_at"), is_of_requested_state)
    return summaries.withColumn(
        "records", F.array_compact(F.transform("records", extract_fields))
    )


def take_in_pages(
    lake: Lake, rules: StopRules, batch: DataFrame, _batch_id: int
) -> None:
    """Reapply the stop rules to the batch's feeds and idempotently write only the changes.

    Records are committed first, so a retry after a crash between the two commits starts from the
    same stored pages as the original attempt.
    """
    is_read = F.col("is_read")
    was_read = F.col("was_read")
    new_pages = checkpoint(_parse_pages(batch))
    schema = schemas.extend(new_pages.schema, is_read=schemas.BOOLEAN)
    progress_log = ChangeLog(lake.spark, lake.path(PROGRESS), schema, PAGE_KEY)
    stored_pages = progress_log.read(
        among=new_pages.select("feed_id")
    ).withColumnRenamed("is_read", "was_read")
    all_pages = stored_pages.unionByName(new_pages, allowMissingColumns=True)
    pages = top_k_per_group(all_pages, PAGE_KEY, 1, [was_read.asc_nulls_last()])
    # Pages beyond the page limit get a null ``is_read`` after the join and are not retained.
    read_flags = apply_stop_rules(pages.drop("records"), rules).select(
        *PAGE_KEY, is_read
    )
    flagged_pages = pages.join(read_flags, PAGE_KEY, "left")
    changed_pages = checkpoint(flagged_pages.filter(~is_read.eqNullSafe(was_read)))

    changed_records = (
        changed_pages.filter(is_read | was_read)
        .fillna(False)
        .select("*", F.inline("records"))
    )
    schema = changed_records.select(
        *RECORD_KEY, "codigo_uf", *_RECORD_SCHEMA.names
    ).schema
    ChangeLog(lake.spark, lake.path(RECORDS), schema, RECORD_KEY).put(
        changed_records, removed=~is_read
    )
    progress_log.put(changed_pages, removed=is_read.isNull())


def keep_facility_records(
    pages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    rules: StopRules = DEFAULT_STOP_RULES,
) -> list[StreamingQuery]:
    """Maintain the records accepted by the stop rules, given the pages received so far.

    A late page can stop a feed earlier, retracting records, or fall between two pages that looked
    like consecutive duplicates. All pages within the page limit are therefore retained, whether
    read or not. Pages beyond the limit can never move back within it, so they are dropped.
    """
    writer = pages.writeStream.foreachBatch(partial(take_in_pages, lake, rules))
    return [start(writer, lake, RECORDS, interval)]


def stream_facility_feeds(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Consolidate every registry feed as its pages arrive, and return the accepted records."""
    lake = Lake(spark, base)
    catch_up(keep_facility_records, lake, data_dir, "facility_pages", inbox)
    return read_versioned(spark, lake.path(RECORDS))
