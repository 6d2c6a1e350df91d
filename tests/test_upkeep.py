"""Test that merges are order-independent and idempotent, and rewrite only the affected data."""

from pyspark.sql import functions as F

from careflow.plans.upkeep import bed_releases, corrections, sql
from careflow.sources import landing
from tests.builders import (
    make_admission,
    make_bed_release,
    make_bed_report,
    day_timestamp,
)
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows


def test_corrections_upsert_handles_out_of_order_and_replayed_batches(
    spark, rough_dir, lake
):
    admissions_df = landing.admissions(spark, rough_dir)
    is_early = F.col("landed_at") < day_timestamp(300)
    for batch_filter in (~is_early, is_early, ~is_early):
        corrections.CurrentAdmissions(lake).merge(admissions_df.filter(batch_filter))
    current = corrections.CurrentAdmissions(lake)
    versions_df = current.records.read().select(
        "n_aih", *corrections.VERSION_ORDER, "first_landed_at"
    )
    assert_matches_sql(versions_df, rough_dir, sql.ADMISSION_CORRECTIONS_UPSERT)
    assert_matches_sql(
        current.unnumbered.read(), rough_dir, "FROM admissions WHERE n_aih IS NULL"
    )


def test_upsert_keeps_extra_columns_from_latest_version(spark, land, lake):
    current = corrections.CurrentAdmissions(lake, carry=["idade"])
    for version in (
        make_admission(idade="31", landed_at=day_timestamp(200)),
        make_admission(idade="99"),
    ):
        current.merge(landing.admissions(spark, land(admissions=[version])))
    assert_rows_equal(
        current.records.read().select("idade", "first_landed_at"),
        [("31", day_timestamp(90))],
    )


def test_bed_merge_is_idempotent(spark, rough_dir, lake):
    first_df, second_df = (
        bed_releases.bed_revision_merge(spark, rough_dir, lake.base) for _ in range(2)
    )
    assert to_sorted_rows(first_df.select(first_df.columns[:6])) == to_sorted_rows(
        second_df.select(first_df.columns[:6])
    )
    assert_rows_equal(
        second_df.select("outcome").distinct(), [("kept",), ("unchanged",)]
    )


def test_bed_merge_handles_nulls_duplicates_and_invalid_periods(spark, land, lake):
    counts, null_counts = (10, 8, 2, 1), (None,) * 4
    existing = [
        *[
            make_bed_report(period)
            for period in (202302, 202302, 202401, 202402, 202413, 7, None)
        ],
        *[
            make_bed_report(period, counts=null_counts)
            for period in (202403, 202404, 202405)
        ],
        make_bed_report(cnes=None),
    ]
    lines = [
        "202402;1;;;;",
        "202403;1;;;;",
        "202404;1;1;;;",
        "202404;01;2;;;",
        "202501;1;;;;",
    ]
    lines += ["202413;1;10;8;2;1", "202402;;1;1;1;1", ";1;1;1;1;1"]
    data_dir = land(
        beds=existing,
        bed_files=[make_bed_release(1, lines), make_bed_release(2, lines)],
    )
    expected = [
        (1, 7, *counts, 10, "kept"),
        (1, 202302, *counts, 10, "kept"),
        (1, 202401, *counts, 10, "kept"),
        (1, 202402, *null_counts, 10, "updated"),
        (1, 202403, *null_counts, None, "unchanged"),
        (1, 202404, 2, None, None, None, None, "updated"),
        (1, 202405, *null_counts, None, "kept"),
        (1, 202413, *counts, 10, "unchanged"),
        (1, 202501, *null_counts, None, "inserted"),
    ]
    assert_rows_equal(
        bed_releases.bed_revision_merge(spark, data_dir, lake.base), expected
    )
    assert_rows_equal(
        bed_releases.get_bed_report_table(lake).read(), [row[:6] for row in expected]
    )


def test_bed_merge_handles_empty_source_or_target(spark, land):
    target_only_df = bed_releases.bed_revision_merge(
        spark, land(beds=[make_bed_report()])
    )
    assert_rows_equal(target_only_df, [(1, 202402, 10, 8, 2, 1, 10, "kept")])
    release = make_bed_release(1, ["202402;1;4;3;2;1"])
    source_only_df = bed_releases.bed_revision_merge(spark, land(bed_files=[release]))
    assert_rows_equal(source_only_df, [(1, 202402, 4, 3, 2, 1, None, "inserted")])


def test_refresh_rewrites_only_periods_with_new_rows(spark, land, lake):
    initial_rows = [
        make_admission(),
        make_admission(mes_cmpt="03"),
        make_admission(ano_cmpt="2023"),
    ]
    late_rows = [
        make_admission(landed_at=day_timestamp(400), dias_perm="4"),
        make_admission(landed_at=day_timestamp(400), mes_cmpt="03", dias_perm="x"),
    ]

    def refresh(rows):
        totals = corrections.MonthlyTotals(lake)
        periods = totals.refresh(landing.admissions(spark, land(admissions=rows)))
        return periods, totals.table

    periods, first_snapshot = refresh(initial_rows)
    assert periods == [202302, 202402, 202403]
    periods, second_snapshot = refresh(initial_rows + late_rows)
    assert periods == [202402]
    assert (
        second_snapshot.read([202403]).inputFiles()
        == first_snapshot.read([202403]).inputFiles()
    )
    assert_rows_equal(
        second_snapshot.read(periods), [(350010, 202402, 2, 3.0, 200.0, 1)]
    )
    periods, third_snapshot = refresh(initial_rows + late_rows)
    assert periods == []
    assert sorted(third_snapshot.read().inputFiles()) == sorted(
        second_snapshot.read().inputFiles()
    )


def test_refresh_detects_new_rows_with_same_or_earlier_landing_time(spark, land, lake):
    rows = []
    for day in (90, 90, 10):
        rows.append(make_admission(landed_at=day_timestamp(day)))
        totals = corrections.MonthlyTotals(lake)
        assert totals.refresh(landing.admissions(spark, land(admissions=rows))) == [
            202402
        ]
        assert_rows_equal(
            totals.table.read().select("total_internacoes"), [(len(rows),)]
        )
