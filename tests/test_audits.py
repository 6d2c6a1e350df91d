"""Tests for data quality audit outputs, warnings and errors. The invalid rows are synthetic."""

import pytest

from careflow import schemas
from careflow.errors import DataQualityError
from careflow.plans.quality import admission_audits, bed_audits, registry_audits
from tests.builders import make_admission, make_bed_file, make_page
from tests.compare import assert_rows_equal


def test_invalid_admissions_are_quarantined_with_all_columns_and_first_reason(
    spark, land, lake
):
    cases = [(None, "-1"), ("-1", "x"), ("0", "1,5"), ("1", "-0.01"), ("-0.4", "-0.00")]
    rows = [
        make_admission(n_aih=n, dias_perm=days, val_tot=amount)
        for n, (days, amount) in enumerate(cases)
    ]
    admission_audits.admission_quarantine(spark, land(admissions=rows), lake.base)
    quarantine_df = lake.read(admission_audits.QUARANTINE)
    assert quarantine_df.columns == [*schemas.ADMISSIONS.names, "reason"]
    reasons = [
        "stay_unreadable",
        "stay_negative",
        "amount_unreadable",
        "amount_negative",
    ]
    assert_rows_equal(quarantine_df.select("n_aih", "reason"), list(enumerate(reasons)))


def test_strict_date_validation_reports_source_file(spark, land):
    passing_rows = [
        make_admission(),
        make_admission(dt_saida=None),
        make_admission(dias_perm="x", dt_saida=""),
    ]
    assert admission_audits.admission_date_gate(
        spark, land(admissions=passing_rows), strict=True
    ).count()
    invalid_dir = land(
        admissions=[
            *passing_rows,
            make_admission(dt_inter="20240230", file_path="late/one.parquet"),
        ]
    )
    with pytest.raises(DataQualityError, match="late/one.parquet"):
        admission_audits.admission_date_gate(spark, invalid_dir, strict=True)


def test_coverage_distinguishes_missing_file_from_missing_rows(spark, land, caplog):
    data_dir = land(admissions=[make_admission(mes_cmpt="03")])
    coverage_df = admission_audits.period_coverage(spark, data_dir)
    assert_rows_equal(
        coverage_df.filter("file_landed OR NOT is_missing"),
        [
            ("SP", 202402, 0, 0, True, "RDSP2402.parquet", True),
            ("SP", 202403, 1, 1, False, "RDSP2403.parquet", False),
        ],
    )
    assert "23 of 24 months" in caplog.text and "SP 202402" in caplog.text


def test_malformed_bed_lines_are_quarantined_with_file_and_line_number(
    spark, land, lake
):
    csv_text = 'COMP;UF;CNES;MUNICIPIO\r\n1;SP;1;"A;B"\r\n\r\nshort;line\r\nN/D;SP;1;A'
    audit_df = bed_audits.bed_file_audit(
        spark, land(bed_files=[make_bed_file(4, csv_text)]), lake.base
    )
    missing_columns = "LEITOS_EXISTENTES,LEITOS_SUS,NOME_ESTABELECIMENTO,UTI_TOTAL_EXIST,UTI_TOTAL_SUS"
    assert_rows_equal(audit_df, [(4, "_leitos_4.csv", ";", missing_columns, 2, 1, 1)])
    assert_rows_equal(
        lake.read(bed_audits.QUARANTINE), [(4, "_leitos_4.csv", 4, "short;line")]
    )


def test_field_profile_flattens_deep_nesting_and_counts_each_record_once(spark, land):
    nested = True
    for _ in range(12):
        nested = {"k": nested}
    records = [
        {"a.b": 1, "a": {"b": 2.5}, "A": None},
        {"a": {}, "list": [{"x": 1}]},
        nested,
        {},
    ]
    profile_df = registry_audits.facility_field_census(
        spark, land(facility_pages=[make_page(0, records)])
    )
    expected_types = {
        "a.b": "number",
        "A": "null",
        "list": "array",
        ".".join("k" * 12): "boolean",
    }
    assert_rows_equal(
        profile_df,
        [(path, field_type, 1, 1, 0.25) for path, field_type in expected_types.items()],
    )
