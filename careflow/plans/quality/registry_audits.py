"""Data quality audits for the facility registry's feeds and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.numeric import sum_where
from careflow.operators.joins import lookup_join
from careflow.operators.nested import (
    flatten_records,
    group_by_record_schema,
    extract_schema_fields,
    parse_json_records,
)
from careflow.operators.paging import (
    DEFAULT_STOP_RULES,
    StopRules,
    apply_stop_rules,
    summarise_pages,
)
from careflow.plans.inputs import is_of_requested_state, registry_records
from careflow.plans.medallion import bronze
from careflow.schemas import FACILITY_RECORD
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import materialize, run_with_metrics
from careflow.sources import landing
from careflow.sources.json_pages import RECORD_KEY, deduplicate_pages, unnest_pages
from careflow.sources.lake import Lake


def _flatten_registry_records(records: DataFrame) -> DataFrame:
    fields = ("codigo_cnes", "codigo_uf", "nome_fantasia", "endereco", "servicos")
    return flatten_records(records.select(*RECORD_KEY, *fields), separator="_")


def facility_records_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten registry records, expanding the address struct and keeping services as an array."""
    return _flatten_registry_records(
        registry_records(deduplicate_pages(landing.facility_pages(spark, data_dir)))
    )


def facility_archive_restore(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Archive the state's registry records, then rebuild flattened rows using only the archive."""
    lake = Lake(spark, base, scope)
    pages = landing.facility_pages(spark, data_dir)
    bronze.archive_facilities(lake, bronze.select_facilities(pages, scope))
    archived = bronze.read_facility_archive(lake)
    return _flatten_registry_records(
        parse_json_records(archived, RECORD_KEY, FACILITY_RECORD)
    )


def facility_feed_audit(
    spark: SparkSession, data_dir: str, rules: StopRules = DEFAULT_STOP_RULES
) -> DataFrame:
    """Report page counts, record counts and the pagination stop reason for each registry feed."""
    pages = landing.facility_pages(spark, data_dir)
    is_read = F.col("is_read")
    landed_counts = pages.groupBy("feed_id").agg(
        F.count_distinct("page_no").alias("pages_landed")
    )
    read_stats = (
        apply_stop_rules(
            summarise_pages(deduplicate_pages(pages), is_of_requested_state), rules
        )
        .groupBy("feed_id")
        .agg(
            F.count_if(is_read).alias("pages_read"),
            sum_where(is_read, F.col("scanned")).alias("records_scanned"),
            sum_where(is_read, F.col("matched")).alias("records_kept"),
            F.max("stop_reason").alias("stop_reason"),
        )
    )
    return landed_counts.join(read_stats, "feed_id")


def facility_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registry records by field path and JSON type to detect schema drift."""
    records = unnest_pages(deduplicate_pages(landing.facility_pages(spark, data_dir)))
    record_schemas, (total_records,) = run_with_metrics(
        materialize, group_by_record_schema(records, "feed_id"), F.sum("copies")
    )
    fields = (
        extract_schema_fields(record_schemas)
        .select("shape", F.array_join("keys", ".").alias("field_path"), "json_type")
        .replace("integer", "number", subset="json_type")
        .distinct()
    )
    return (
        lookup_join(record_schemas.drop("example"), fields, ["shape"])
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("copies").alias("record_count"),
            F.count_distinct("feed_id").alias("feed_count"),
        )
        .withColumn("share", F.col("record_count") / F.lit(total_records))
    )
