"""Test reports on small synthetic datasets with hand-computed expected results."""

from careflow.plans.reports.capacity import bed_occupancy
from tests.builders import make_admission, make_bed_report
from tests.compare import assert_rows_equal


def make_stay_record(admission_date, discharge_date, nights, **overrides):
    return make_admission(
        dt_inter=admission_date,
        dt_saida=discharge_date,
        dias_perm=str(nights),
        **overrides
    )


def test_occupancy_counts_each_night_in_its_calendar_month(spark, land):
    stays = [
        make_stay_record("20231231", "20240301", 61),
        *[make_stay_record("20240130", "20240202", 3)] * 2,
        make_stay_record("20240229", "20240301", 1),
        make_stay_record("20240531", "20240601", 1),
    ]
    bed_counts = [
        (202312, 0),
        (202401, 1),
        (202401, 2),
        (202402, 1),
        (202403, 5),
        (202405, None),
    ]
    beds = [
        make_bed_report(period, counts=(count, 0, 0, 0)) for period, count in bed_counts
    ]
    expected = [
        (1, 202312, 1, 1, 0, None, None),
        (1, 202401, 35, 3, 2, 35 / 62, 2),
        (1, 202402, 32, 3, 1, 32 / 29, 2),
        (1, 202405, 1, 1, None, None, None),
    ]
    assert_rows_equal(bed_occupancy(spark, land(admissions=stays, beds=beds)), expected)


def test_occupancy_excludes_same_day_and_invalid_stays(spark, land):
    stays = [
        make_stay_record("20240201", "20240203", 2),
        make_stay_record("20240401", "20240401", 0),
        make_stay_record("20240515", "20240515", 0),
        make_stay_record("20240201", "20240203", 2, cnes=None),
        make_stay_record("20240201", "20240203", 2, val_tot=None),
        make_stay_record("20240201", "99991231", 2),
        make_stay_record("20240203", "20240201", -2),
        make_stay_record(None, "", 2),
    ]
    beds = [make_bed_report(cnes=None), make_bed_report(comp=None)]
    actual_df = bed_occupancy(spark, land(admissions=stays, beds=beds))
    assert_rows_equal(actual_df, [(1, 202402, 2, 1, None, None, None)])
