"""Data quality audits for the facility ID, the join key shared by the three sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.parsing import parse_int
from careflow.plans.inputs import extract_facility_observations, read_valid_admissions
from careflow.sources import landing
from careflow.sources.json_pages import deduplicate_pages

_COUNT_COLUMN_BY_SOURCE = {
    "admissions": "admission_rows",
    "beds": "bed_rows",
    "registry": "registry_records",
}


def facility_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each facility's admissions, bed reports and registry records to find unmatched IDs."""
    facility_id = parse_int(F.col("cnes")).cast("bigint").alias("cnes")
    pages = deduplicate_pages(landing.facility_pages(spark, data_dir))
    ids_by_source = {
        "admissions": landing.admissions(spark, data_dir).select(facility_id),
        "beds": landing.beds(spark, data_dir).select(facility_id),
        "registry": extract_facility_observations(pages).select("cnes"),
    }
    labelled_dfs = [
        df.withColumn("source", F.lit(name)) for name, df in ids_by_source.items()
    ]
    all_ids = reduce(DataFrame.unionByName, labelled_dfs)
    counts = [
        F.count_if(F.col("source") == source).alias(column)
        for source, column in _COUNT_COLUMN_BY_SOURCE.items()
    ]
    present_sources = [
        F.when(F.col(column) > 0, source)
        for source, column in _COUNT_COLUMN_BY_SOURCE.items()
    ]
    facilities = all_ids.dropna(subset="cnes").groupBy("cnes").agg(*counts)
    return facilities.withColumn("sources", F.concat_ws("+", *present_sources))


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facilities that map to multiple municipalities and so have their beds double-counted."""
    keys = ["cnes", "municipio_codigo"]
    admission_count = F.col("total_internacoes")
    crosswalk = (
        read_valid_admissions(spark, data_dir, *keys, "data_saida")
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_internacoes"),
            F.min("data_saida").alias("first_discharge"),
            F.max("data_saida").alias("last_discharge"),
        )
    )
    facility_window = Window.partitionBy("cnes")
    rank = F.row_number().over(
        facility_window.orderBy(admission_count.desc(), "municipio_codigo")
    )
    return (
        crosswalk.withColumns(
            {
                "all_rows": F.sum(admission_count).over(facility_window),
                "is_main": rank == 1,
            }
        )
        .filter(admission_count < F.col("all_rows"))
        .withColumn("share", admission_count / F.col("all_rows"))
        .select(
            *keys,
            admission_count,
            "share",
            "first_discharge",
            "last_discharge",
            "is_main",
        )
    )
