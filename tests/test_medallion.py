"""Tests for the medallion layers: hand-computed results, storage, failures, reruns and resume."""

import json
import logging
from pathlib import Path

import pytest

from careflow.errors import ConfigurationError, MissingDataError
from careflow.plans.analysis.indicators import rank_by_pressure
from careflow.plans.analysis.profiles import filter_known_capacity
from careflow.plans.analysis.stays import summarise_stays_exactly
from careflow.plans.medallion import bronze, gold, national, silver
from careflow.plans.medallion.run import (
    ALL_TABLES,
    BRONZE_TABLES,
    MedallionRun,
    Sources,
    medallion_full_run,
    medallion_resume,
)
from careflow.plans.medallion.sql import STORED_TABLES
from careflow.scope import Scope
from careflow.sources import landing
from careflow.sources.lake import Lake
from tests.builders import (
    make_admission,
    make_bed_file,
    make_facility,
    get_file_mtimes,
    make_page,
    write_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows

SCOPE = Scope(months=(2, 6))

FIELDS = ("mes_cmpt", "munic_mov", "cnes", "dias_perm", "val_tot", "idade", "sexo")
ADMISSIONS = [
    make_admission(**dict(zip(FIELDS, values)))
    for values in [
        ("02", "350010", "0000001", "2", "100.00", "30", "1"),
        ("06", "350010", "0000001", "91", "300.50", "", "3"),
        ("06", "350010", "N/A", "0", "0", "41", "2"),
        ("02", "350020", "0000001", "90", "50.00", "20", None),
        ("02", "350030", "0000002", "4", "10.00", "60", "1"),
        ("06", "350040", "0000003", "5", "20.00", "70", "3"),
        ("02", "", "0000001", "1", "40.00", "10", "1"),
        ("02", "350010", "0000001", "-1", "10.00", "10", "1"),
        ("02", "350010", "0000001", "1", "1,5", "10", "1"),
    ]
] + [
    make_admission(uf_zi="330455"),
    make_admission(mes_cmpt="2"),
    make_admission(ano_cmpt="2023"),
]

BED_CSV = """COMP;UF;CNES;LEITOS_EXISTENTES;LEITOS_SUS;UTI_TOTAL_EXIST;UTI_TOTAL_SUS
202402;SP;0000001;10;8;2;1
202406;SP;0000001;11;8;3;1
202403;SP;0000001;99;99;9;9
202402;SP;0000002;0;0;0;0
202402;SP;0000009;50;50;5;5
202402;RJ;0000003;7;7;0;0
"""

FACILITY_RECORD = make_facility(
    1, nome_fantasia="Jaú", bairro_estabelecimento=None, contato={"fone": "0"}
)

LANDING_TABLES = {
    "admissions": ADMISSIONS,
    "bed_files": [make_bed_file(1, BED_CSV)],
    "facility_pages": [make_page(0, [FACILITY_RECORD, {"codigo_uf": 33}])],
}
EXPECTED_INDICATOR_ROWS = [
    (350010, 3, 31.0, 1, 11.0, 8.0, 0.27),
    (350020, 1, 90.0, 1, 11.0, 8.0, 0.09),
    (350030, 1, 4.0, 1, 0.0, 0.0, None),
    (350040, 1, 5.0, 1, None, None, None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory, **LANDING_TABLES)


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")), SCOPE)
    medallion_full_run(spark, data_dir, lake.base, SCOPE)
    return lake


class TestHandWorkedCase:
    def test_bronze(self, built):
        assert [built.read(table).count() for table in BRONZE_TABLES] == [9, 1, 4]
        assert [built.receipt(table)["rows"] for table in BRONZE_TABLES] == [9, 1, 4]

    def test_facility_records_are_archived_raw_and_stored_flattened(self, built):
        files = Path(built.path(bronze.FACILITY_ARCHIVE)).glob("part-*")
        (line,) = [
            line for file in files for line in file.read_text("utf-8").splitlines()
        ]
        assert json.loads(line)["record"] == FACILITY_RECORD
        assert built.read(bronze.FACILITIES).first()["contato.fone"] == "0"

    def test_silver(self, built):
        sex_counts_df = built.read(silver.ADMISSIONS).groupBy("sexo").count()
        assert_rows_equal(
            sex_counts_df, [("Masculino", 3), ("Feminino", 2), ("Ignorado", 2)]
        )
        assert_rows_equal(
            built.read(silver.CAPACITY).drop("nome_estabelecimento", "municipio_nome"),
            [
                (1, 11.0, 8.0, 3.0, 1.0, 2),
                (2, 0.0, 0.0, 0.0, 0.0, 1),
                (9, 50.0, 50.0, 5.0, 5.0, 1),
            ],
        )
        expected_pairs = [(1, 350010), (1, 350020), (2, 350030), (3, 350040)]
        assert_rows_equal(built.read(silver.CROSSWALK), expected_pairs)
        assert_rows_equal(built.read(silver.FACILITIES), [(1, "Jaú", *[None] * 6)])

    def test_gold(self, built):
        expected_seasonality = [
            ("02", 4, 24.3, 50.0, 200.0),
            ("06", 3, 32.0, 106.83, 320.5),
        ]
        assert_rows_equal(built.read(gold.SEASONALITY), expected_seasonality)
        assert_rows_equal(
            built.read(gold.VOLUME),
            [
                (350010, 3, 31.0, 35.5, 133.5, 1),
                (350020, 1, 90.0, 20.0, 50.0, 1),
                (350030, 1, 4.0, 60.0, 10.0, 1),
                (350040, 1, 5.0, 70.0, 20.0, 1),
            ],
        )
        assert_rows_equal(
            built.read(gold.CAPACITY),
            [
                (350010, 11.0, 8.0, 3.0, 1),
                (350020, 11.0, 8.0, 3.0, 1),
                (350030, 0.0, 0.0, 0.0, 1),
            ],
        )
        sorted_rows = gold.sort_by_pressure(built.read(gold.PRESSURE)).collect()
        assert [tuple(row) for row in sorted_rows] == EXPECTED_INDICATOR_ROWS

    def test_analysis_inputs(self, built):
        indicator_df = built.read(gold.PRESSURE)
        assert_rows_equal(
            rank_by_pressure(indicator_df), [(1, 350010, 0.27, 3), (2, 350020, 0.09, 1)]
        )
        assert_rows_equal(
            filter_known_capacity(indicator_df), EXPECTED_INDICATOR_ROWS[:3]
        )
        summary_df = summarise_stays_exactly(built.read(silver.ADMISSIONS))
        assert_rows_equal(summary_df, [(7, 0, 4, 91, 91, 91, 1)])

    @pytest.mark.parametrize("monthly_files", [False, True])
    def test_runs_from_downloaded_source_files(
        self, spark, tmp_path, lake, monthly_files
    ):
        download_dir = tmp_path / "downloads"
        for subdir in ["_sih", "stray"] if monthly_files else ["sih"]:
            write_rows(
                download_dir / subdir / "RDSP2402.parquet", "admissions", ADMISSIONS
            )
        (download_dir / "_leitos.csv").write_bytes(BED_CSV.encode("latin-1"))
        (download_dir / "cnes.json").write_text(json.dumps([FACILITY_RECORD], indent=2))
        run = MedallionRun(spark, lake.base, SCOPE)
        run.all_layers(Sources.downloaded(spark, str(download_dir), monthly_files))
        assert_rows_equal(lake.read(gold.PRESSURE), EXPECTED_INDICATOR_ROWS)
        assert lake.read(silver.FACILITIES).count() == 1


def test_stored_tables_match_reference_sql_after_second_run(
    spark, small_dir, rough_dir, lake
):
    for input_dir in (small_dir, rough_dir):
        medallion_full_run(spark, input_dir, lake.base)
    for table in set(ALL_TABLES) - {bronze.FACILITIES}:
        assert_matches_sql(
            lake.read(table), rough_dir, STORED_TABLES[table.layer, table.name]
        )


def test_gold_outputs_are_sorted(spark, medium_dir):
    ratios = [
        row[gold.PRESSURE_RATIO]
        for row in gold.care_pressure(spark, medium_dir).collect()
    ]
    non_null_ratios = sorted(
        (ratio for ratio in ratios if ratio is not None), reverse=True
    )
    assert None in ratios and ratios[: len(non_null_ratios)] == non_null_ratios
    monthly_rows = gold.monthly_seasonality(spark, medium_dir).collect()
    assert [row.mes_competencia for row in monthly_rows] == ["02", "06", "08", "12"]


class TestIngestion:
    def test_logs_missing_month_warnings_and_row_count(self, spark, data_dir, caplog):
        with caplog.at_level(logging.INFO, "careflow"):
            bronze.bronze_admissions(spark, data_dir)
        warnings = [
            record.message for record in caplog.records if record.levelname == "WARNING"
        ]
        assert warnings == [
            "no admissions for SP 2024-08",
            "no admissions for SP 2024-12",
        ]
        assert "bronze/sih: 9 rows written" in caplog.text

    def test_empty_scope_raises_and_preserves_existing_table(
        self, spark, data_dir, lake
    ):
        bronze.bronze_admissions(spark, data_dir, lake.base)
        with pytest.raises(MissingDataError):
            bronze.bronze_admissions(spark, data_dir, lake.base, Scope(months=(1,)))
        assert lake.read(bronze.ADMISSIONS).count() == 9

    def test_bronze_preserves_mixed_types_and_silver_casts_them(
        self, spark, land, lake
    ):
        latitude_col = "latitude_estabelecimento_decimo_grau"
        records = [
            make_facility(1, servicos=["a", 2], **{latitude_col: "-23,5"}),
            make_facility("2"),
        ]
        records.append(
            make_facility(3.0, nome_fantasia={"curto": "A"}, **{latitude_col: -23})
        )
        result_df = bronze.bronze_facilities(
            spark, land(facility_pages=[make_page(0, records)]), lake.base
        )
        assert_rows_equal(
            result_df.select("record_no", "codigo_cnes"), [(0, 1), (1, None), (2, None)]
        )
        stored_df = lake.read(bronze.FACILITIES)
        raw_values_df = stored_df.filter("record_no = 0").selectExpr(
            "to_json(servicos)", f"to_json({latitude_col})"
        )
        assert_rows_equal(raw_values_df, [('["a",2]', '"-23,5"')])
        typed_df = silver.describe_facilities(stored_df).select(
            "cnes", "nome_fantasia", "latitude"
        )
        assert_rows_equal(
            typed_df, [(1, None, None), (None, None, None), (None, None, -23.0)]
        )

    def test_writes_separate_table_per_state_and_year(self, spark, data_dir, lake):
        expected_counts = {Scope(): 9, Scope("RJ"): 1, Scope(year=2023): 1}
        for scope in expected_counts:
            bronze.bronze_admissions(spark, data_dir, lake.base, scope)
        for scope, row_count in expected_counts.items():
            assert (
                Lake(spark, lake.base, scope).read(bronze.ADMISSIONS).count()
                == row_count
            )


class TestSingleLayers:
    @pytest.mark.parametrize(
        "layer, source", [("silver", "bronze"), ("gold", "silver")]
    )
    def test_raises_when_upstream_layer_is_missing(self, spark, lake, layer, source):
        with pytest.raises(MissingDataError, match=f"{source}/"):
            getattr(MedallionRun(spark, lake.base), layer)()

    @pytest.mark.parametrize(
        "layer, source", [("silver", "bronze"), ("gold", "silver")]
    )
    def test_rerun_overwrites_only_target_layer(self, spark, built, layer, source):
        mtimes_before = {
            name: get_file_mtimes(f"{built.base}/{name}") for name in (layer, source)
        }
        rows_before = [to_sorted_rows(built.read(table)) for table in ALL_TABLES]
        getattr(MedallionRun(spark, built.base, SCOPE), layer)()
        assert get_file_mtimes(f"{built.base}/{source}") == mtimes_before[source]
        assert (
            not get_file_mtimes(f"{built.base}/{layer}").items()
            & mtimes_before[layer].items()
        )
        assert [
            to_sorted_rows(built.read(table)) for table in ALL_TABLES
        ] == rows_before


class TestResume:
    def test_resumes_after_silver_failure_without_source_files(self, spark, land, lake):
        bad_date_rows = [ADMISSIONS[0] | {"dt_saida": "20240230"}, *ADMISSIONS[1:]]
        run = MedallionRun(spark, lake.base, SCOPE)
        run.bronze(
            Sources.landed(
                spark, land(**LANDING_TABLES | {"admissions": bad_date_rows})
            )
        )
        with pytest.raises(Exception, match="malformed date '20240230'"):
            run.silver(strict_dates=True)
        spark.range(5).write.mode("append").parquet(lake.path(silver.ADMISSIONS))
        bronze_mtimes = get_file_mtimes(f"{lake.base}/bronze")

        report = medallion_resume(spark, "/no/such/folder", lake.base, SCOPE).collect()
        assert [row.row_count for row in report] == [9, 1, 4, 7, 3, 1, 4, 2, 4, 3, 4]
        completed_tables = {*BRONZE_TABLES, silver.CAPACITY, silver.FACILITIES}
        assert {row.table_name for row in report if row.reused} == {
            t.name for t in completed_tables
        }
        assert get_file_mtimes(f"{lake.base}/bronze") == bronze_mtimes
        assert_rows_equal(lake.read(gold.PRESSURE), EXPECTED_INDICATOR_ROWS)

    def test_does_not_reuse_stale_tables_from_earlier_run(
        self, spark, land, data_dir, lake
    ):
        medallion_full_run(
            spark,
            land(**LANDING_TABLES | {"admissions": [make_admission()]}),
            lake.base,
            SCOPE,
        )
        MedallionRun(spark, lake.base, SCOPE).bronze(Sources.landed(spark, data_dir))
        report_df = medallion_resume(spark, data_dir, lake.base, SCOPE)
        assert {row.layer for row in report_df.filter("reused").collect()} == {"bronze"}
        assert_rows_equal(lake.read(gold.PRESSURE), EXPECTED_INDICATOR_ROWS)

    def test_rejects_changed_scope(self, spark, data_dir, built):
        with pytest.raises(ConfigurationError):
            medallion_resume(spark, data_dir, built.base, Scope(months=(2,)))


class TestNational:
    def test_month_reload_overwrites_only_its_partition(
        self, spark, land, data_dir, lake
    ):
        national.national_silver_backfill(spark, data_dir, lake.base, reload=None)
        mtimes_before = get_file_mtimes(lake.path(national.ADMISSIONS))
        updated_df = landing.admissions(
            spark, land(admissions=[make_admission(), make_admission(mes_cmpt="06")])
        )
        national.reload_months(
            lake, updated_df, landing.states(spark, data_dir), Scope(months=(2,))
        )

        changed_files = (
            mtimes_before.items()
            ^ get_file_mtimes(lake.path(national.ADMISSIONS)).items()
        )
        assert all("/uf=SP/competencia=202402/" in path for path, _ in changed_files)
        grouped = lake.read(national.ADMISSIONS).groupBy(
            "uf", "competencia", "mes_competencia"
        )
        assert_rows_equal(
            grouped.count(),
            [
                ("SP", 202302, "02", 1),
                ("SP", 202402, "02", 1),
                ("SP", 202406, "06", 3),
                ("RJ", 202402, "02", 1),
            ],
        )

    def test_indicator_is_partitioned_by_state_and_year(self, spark, data_dir, lake):
        national.national_care_pressure(spark, data_dir, lake.base)
        root = Path(lake.path(national.PRESSURE))
        partitions = {
            str(partition_dir.relative_to(root)) for partition_dir in root.glob("*/*")
        }
        assert partitions == {"uf=SP/ano=2023", "uf=SP/ano=2024", "uf=RJ/ano=2024"}
