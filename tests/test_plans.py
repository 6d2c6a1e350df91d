"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from careflow.catalog import JOBS
from careflow.plans.inputs import bed_file_reports, registry_records
from careflow.plans.medallion import bronze, gold, silver
from careflow.plans.medallion.national import (
    type_partitioned_admissions,
    with_partition_columns,
)
from careflow.plans.upkeep.bed_releases import deduplicate_bed_reports
from careflow.scope import DEFAULT_SCOPE
from careflow.sources import landing
from tests.builders import make_bed_release, make_bed_report

# The JVM does not JIT-compile methods above this bytecode size, making their stage several times slower.
HUGE_METHOD_LIMIT = 8000

# Jobs that materialize no intermediate results, so a single plan covers the whole job.
SINGLE_PLAN_JOBS = [
    "admission_date_gate",
    "apportioned_care_pressure",
    "approx_amount_quantiles",
    "bed_occupancy",
    "crosswalk_conflicts",
    "facility_pressure",
    "monthly_pressure_trend",
    "patient_flows",
    "pressure_ranking",
    "state_seasonality",
    "stay_histogram_by_state",
]


@pytest.fixture
def explain(capsys, settings):
    """Return a function that captures a query plan with AQE and automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(gold.compute_pressure_in_scope(spark, small_dir, DEFAULT_SCOPE))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for predicate in (
        "StartsWith(uf_zi,35)",
        "EqualTo(ano_cmpt,2024)",
        "In(mes_cmpt",
        "In(comp",
    ):
        assert predicate in pushed_filters
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search(
        "dt_inter|diag_princ|idade|file_path|nome_estabelecimento|uti_", read_schemas
    )


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_admissions_are_scanned_and_parsed_once_in_the_jvm(
    spark, small_dir, explain, name
):
    plan = explain(JOBS[name](spark, small_dir))
    assert plan.count("admissions.parquet") == 1
    assert plan.count("RLIKE(val_tot") == 1
    assert "partial_" in plan
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_occupancy_shuffles_each_table_once_after_partial_aggregation(
    spark, small_dir, explain
):
    plan = explain(JOBS["bed_occupancy"](spark, small_dir), "simple")
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert all("partial_" in node for node in shuffle_inputs)


def test_bed_merge_joins_once_and_shuffles_only_affected_years(
    spark, land, explain, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    existing = [make_bed_report(202302), make_bed_report(202402)]
    release = make_bed_release(1, ["202402;1;4;3;2;1"])
    merged_df = JOBS["bed_revision_merge"](
        spark, land(beds=existing, bed_files=[release])
    )
    plan = explain(merged_df, "simple")
    assert plan.count("Join ") == 1
    shuffled_scans = re.findall(r"Exchange (?s:.*?)Scan (.*)", plan)
    assert re.findall(r"part=(\d+)", " ".join(shuffled_scans)) == ["2024"]


def test_page_bodies_are_shuffled_once(spark, small_dir, explain):
    pages_df = landing.facility_pages(spark, small_dir)
    plan = explain(bronze.select_facilities(pages_df, DEFAULT_SCOPE))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("body#" in columns for columns in shuffle_inputs) == 1
    assert not any("records#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "source, step",
    [
        ("admissions", silver.type_admissions),
        (
            "admissions",
            lambda raw_df: silver.type_admissions(raw_df, strict_dates=True),
        ),
        (
            "admissions",
            lambda raw_df: type_partitioned_admissions(
                with_partition_columns(raw_df, {"SP": "35"})
            ),
        ),
        ("bed_files", bed_file_reports),
        (
            "bed_files",
            lambda files_df: deduplicate_bed_reports(bed_file_reports(files_df)),
        ),
        ("facility_pages", registry_records),
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_dir, explain, source, step
):
    generated_code = explain(step(landing.read(spark, small_dir, source)), "codegen")
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    ]
    assert 0 < max(method_sizes) < HUGE_METHOD_LIMIT
