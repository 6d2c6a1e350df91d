"""Test readers, writers and lake tables. The malformed files and pages are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from careflow import schemas
from careflow.errors import ConfigurationError, MissingDataError
from careflow.operators.paging import StopRules, consolidate_pages
from careflow.plans.inputs import bed_file_reports, is_of_requested_state
from careflow.plans.medallion.bronze import scan_period_files
from careflow.plans.quality.registry_audits import facility_feed_audit
from careflow.scope import Scope
from careflow.sources import landing, listing, sinks
from careflow.sources.csv_files import scan_csv
from careflow.sources.json_pages import scan_page_files, unnest_pages
from careflow.sources.lake import Table
from careflow.sources.parquet_files import scan_parquet
from tests.builders import (
    make_admission,
    make_bed_file,
    make_facility,
    get_file_mtimes,
    make_page,
    write_rows,
)
from tests.compare import assert_rows_equal, to_sorted_rows

CSV_SCHEMA = schemas.struct(comp=schemas.INT, cnes=schemas.TEXT, municipio=schemas.TEXT)
CSV_TEXTS = [
    'COMP,MUNICIPIO,CNES\n202402,"SÃO JOSÉ, ""A""",0012345\n\n202403,,""\n1,2\nN/D, x ,a"b',
    '"CNES";"OUTRA";"COMP"\r\n"7";"a;b";"+202404"\r\n"8";"";"1";"2"\r\n',
    "COMP,CNES",
    "\r\n\nCNES;COMP\n9;202405\n",
]
EXPECTED_CSV_ROWS = [
    (202402, "0012345", 'SÃO JOSÉ, "A"'),
    (202403, None, None),
    (None, 'a"b', " x "),
    (202404, "7", None),
    (202405, "9", None),
]


class TestParquetFiles:
    def test_resolves_columns_by_name_across_differing_schemas(self, spark, tmp_path):
        columns_by_file = {
            "a.parquet": {"comp": [1], "cnes": ["007"], "municipio": ["A"]},
            "deep/er/b.parquet": {"CNES": ["008"], "COMP": [2]},
            "odd name [1]%20/c.parquet": {"cnes": [9], "extra": [0.5], "comp": ["3"]},
            "odd name [1]%20/d.parquet": {"comp": [4]},
            "table.parquet/part.parquet": {"comp": [5]},
            "_in/.cache/e.parquet": {"comp": [6]},
            "odd name [1]%20/_F 1.parquet": {"comp": [7]},
            "deep/_temporary/0/unfinished.parquet": {"comp": [-1]},
        }
        for name, columns in columns_by_file.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.table(columns), tmp_path / name)
        (tmp_path / "notes.txt").write_text("not data")
        actual_df = scan_parquet(spark, str(tmp_path), CSV_SCHEMA)
        assert actual_df.schema == CSV_SCHEMA
        comp_only_rows = [(i, None, None) for i in range(4, 8)]
        assert_rows_equal(
            actual_df,
            [(1, "007", "A"), (2, "008", None), (3, "9", None), *comp_only_rows],
        )

    def test_reads_directory_with_uniform_schema_as_single_path(
        self, spark, tmp_path, monkeypatch
    ):
        for i in range(5):
            pq.write_table(pa.table({"comp": [i]}), tmp_path / f"{i}.parquet")
        original_parquet = DataFrameReader.parquet
        requested_paths = []

        def spy_parquet(reader, *paths, **options):
            requested_paths.extend(paths)
            return original_parquet(reader, *paths, **options)

        monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
        assert scan_parquet(spark, str(tmp_path), CSV_SCHEMA).count() == 5
        assert len(requested_paths) == 1

    def test_raises_when_no_files_exist(self, spark, tmp_path):
        with pytest.raises(MissingDataError):
            scan_parquet(spark, str(tmp_path), CSV_SCHEMA)

    def test_reads_one_file_per_month(self, spark, tmp_path, caplog):
        paths = [
            "b/RDSP2402",
            "_in/x/RDSP2402",
            "RDSP2406",
            "RJSP2408",
            "rdsp2408",
            "RDSP2302",
        ]
        for i, path in enumerate(paths):
            write_rows(
                tmp_path / f"{path}.parquet", "admissions", [make_admission(n_aih=i)]
            )
        actual_df = scan_period_files(spark, str(tmp_path), Scope(months=(2, 6, 8)))
        assert_rows_equal(actual_df.select("n_aih"), [(1,), (2,)])
        assert "RDSP2408.parquet has not landed" in caplog.text
        with pytest.raises(MissingDataError):
            scan_period_files(spark, str(tmp_path), Scope(months=(1,)))


class TestCsvFiles:
    def test_parses_file_contents_from_column(self, spark, land):
        data_dir = land(
            bed_files=[
                make_bed_file(*indexed_text) for indexed_text in enumerate(CSV_TEXTS)
            ]
        )
        reports_df = bed_file_reports(landing.bed_files(spark, data_dir))
        assert_rows_equal(reports_df.select(*CSV_SCHEMA.names), EXPECTED_CSV_ROWS)

    def test_reads_files_from_storage(self, spark, tmp_path):
        for i, text in enumerate(CSV_TEXTS):
            (tmp_path / f"{i}.csv").write_bytes(text.encode("latin-1"))
        assert_rows_equal(scan_csv(spark, str(tmp_path), CSV_SCHEMA), EXPECTED_CSV_ROWS)

    def test_splits_large_file_across_partitions(self, spark, tmp_path, settings):
        settings({"spark.sql.files.maxPartitionBytes": "4096"})
        lines = ["MUNICIPIO;COMP", *(f"JAÚ;{i}" for i in range(5000))]
        (tmp_path / "national.csv").write_bytes("\n".join(lines).encode("latin-1"))
        actual_df = scan_csv(spark, str(tmp_path), CSV_SCHEMA)
        assert actual_df.rdd.getNumPartitions() > 5
        assert_rows_equal(actual_df, [(i, None, "JAÚ") for i in range(5000)])

    def test_reads_hidden_files(self, spark, tmp_path):
        names = ["a.csv", "_b.csv", "_B.CSV", ".c.csv", "_in/d.csv", "_in/deep/_e.csv"]
        for i, name in enumerate([*names, "_SUCCESS", "_temporary/unfinished.csv"]):
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_text(f"COMP\n{i}\n")
        actual_df = scan_csv(spark, str(tmp_path), CSV_SCHEMA).select("comp")
        assert_rows_equal(actual_df, [(i,) for i in range(len(names))])
        assert_rows_equal(
            scan_csv(spark, str(tmp_path / "_b.csv"), CSV_SCHEMA), [(1, None, None)]
        )

    def test_raises_when_no_files_exist(self, spark, tmp_path):
        with pytest.raises(MissingDataError):
            scan_csv(spark, str(tmp_path), CSV_SCHEMA)


class TestManyHiddenFiles:
    @pytest.fixture(autouse=True)
    def small_views(self, monkeypatch):
        monkeypatch.setattr(listing, "LINKS_PER_VIEW", 2)

    def test_links_are_batched_across_readers(self, spark, tmp_path):
        for i, name in enumerate(["a", "_b", "_c d", "_e%20", ".f#?", "_g[1]"]):
            (tmp_path / f"{name}.csv").write_text(f"COMP\n{i}\n")
        files = listing.FileListing.under(spark, str(tmp_path), "*.csv")
        assert [len(links) for links in files.views.values()] == [2, 2, 1]
        assert [len(group) for _, group in files.readers(files.paths)] == [1, 2, 2, 1]
        actual_df = scan_csv(spark, str(tmp_path), CSV_SCHEMA).select("comp")
        assert_rows_equal(actual_df, [(i,) for i in range(6)])

    def test_pages_share_feed_id_across_views(self, spark, tmp_path):
        for i in range(5):
            (tmp_path / f"_feed{i}.json").write_text("[]")
        pages = scan_page_files(spark, str(tmp_path)).collect()
        assert sorted(row.page_no for row in pages) == list(range(5))
        assert len({row.feed_id for row in pages}) == 1

    def test_reads_each_parquet_file_once(self, spark, tmp_path):
        for i, name in enumerate(["a", "_b", "_c", "_d"]):
            pq.write_table(pa.table({"comp": [i]}), tmp_path / f"{name}.parquet")
        actual_df = scan_parquet(spark, str(tmp_path), CSV_SCHEMA).select("comp")
        assert_rows_equal(actual_df, [(i,) for i in range(4)])


class TestPages:
    @staticmethod
    def three(start):
        return [make_facility(start + offset) for offset in range(3)]

    @staticmethod
    def kept(spark, data_dir, **stop_rules):
        pages_df = landing.facility_pages(spark, data_dir)
        records_df = consolidate_pages(
            pages_df, is_of_requested_state, StopRules(**stop_rules)
        )
        return sorted(to_sorted_rows(records_df.select("page_no", "record_no")))

    def test_extracts_only_objects_from_valid_json_arrays(self, spark, land):
        bodies = [[{"a": 1}, 2, "{}", [{}], {}], {"estabelecimentos": [{"b": None}]}]
        bodies += [
            None,
            "",
            '[{"a": 1}',
            "<html>",
            {"erro": [{}]},
            {"estabelecimentos": {"a": 1}},
        ]
        bodies += [
            '[{"a": 1}] <br>',
            '[{"a": 1}]]',
            '{"estabelecimentos": [{}]}}',
            "[{'a': 1}]",
        ]
        data_dir = land(
            facility_pages=[
                make_page(*indexed_body) for indexed_body in enumerate(bodies)
            ]
        )
        records_df = unnest_pages(landing.facility_pages(spark, data_dir))
        expected = [(0, 0, '{"a":1}'), (0, 1, "{}"), (1, 0, '{"b":null}')]
        assert_rows_equal(
            records_df.select("page_no", "record_no", F.to_json("record")), expected
        )

    def test_keeps_entire_page_that_reaches_target_count(self, spark, land):
        data_dir = land(
            facility_pages=[make_page(n, self.three(3 * n)) for n in (2, 0, 1, 1, 3)]
        )
        assert self.kept(spark, data_dir, target=4) == [
            (p, r) for p in (0, 1) for r in range(3)
        ]
        assert len(self.kept(spark, data_dir, target=None)) == 12
        assert len(self.kept(spark, data_dir, target=None, max_pages=3)) == 9

    @pytest.mark.parametrize(
        "second, reason",
        [
            ([], "no_records"),
            ('[{"codigo_uf": 35, "codigo_cnes": 0}, {}]', "repeated_page"),
        ],
    )
    def test_pagination_stops_at_empty_or_repeated_page(
        self, spark, land, second, reason
    ):
        pages = [
            make_page(0, self.three(0)),
            make_page(1, second),
            make_page(2, self.three(9)),
        ]
        data_dir = land(facility_pages=pages)
        assert self.kept(spark, data_dir) == [(0, 0), (0, 1), (0, 2)]
        assert_rows_equal(
            facility_feed_audit(spark, data_dir), [("feed", 3, 1, 3, 3, reason)]
        )

    def test_duplicate_json_key_uses_last_value_and_pagination_continues(
        self, spark, land
    ):
        duplicate_key_body = (
            '[{"codigo_uf": 33, "a": {"b": 1, "b": 2}, "codigo_uf": 35}]'
        )
        pages = [
            make_page(0, [make_facility(1)]),
            make_page(1, duplicate_key_body),
            make_page(2, [make_facility(2)]),
        ]
        assert self.kept(spark, land(facility_pages=pages)) == [(0, 0), (1, 0), (2, 0)]

    def test_state_code_must_be_json_number(self, spark, land):
        records = [{"codigo_uf": code} for code in ("35", 35, 33, None, 35.0)]
        assert self.kept(spark, land(facility_pages=[make_page(0, records)])) == [
            (0, 1),
            (0, 4),
        ]

    def test_derives_feed_id_and_page_number_from_file_name(self, spark, tmp_path):
        for name in ("walk-9.json", "walk-10.json", "archive.json"):
            (tmp_path / name).write_text(json.dumps([make_facility(1)], indent=2))
        pages_df = scan_page_files(spark, str(tmp_path))
        actual_df = unnest_pages(pages_df).select(
            F.substring_index("feed_id", "/", -1), "page_no"
        )
        assert_rows_equal(actual_df, [("walk-", 9), ("walk-", 10), ("archive", 0)])


class TestSinks:
    def test_csv_round_trip(self, spark, tmp_path):
        rows = [(1, ' Alta pressão, "x" '), (None, None), (3, "")]
        df = spark.createDataFrame(rows, "n int, perfil string")
        sinks.sink_csv(df.coalesce(1), str(tmp_path))
        assert_rows_equal(sinks.read_csv_export(spark, str(tmp_path), df.schema), rows)
        (output_file,) = tmp_path.glob("*.csv")
        assert output_file.read_text("utf-8").startswith(
            'n,perfil\n1," Alta pressão, ""x"" "\n'
        )

    def test_json_keeps_null_fields(self, spark, tmp_path):
        sinks.sink_json(
            spark.sql("SELECT 'Jaú' AS nome, CAST(NULL AS INT) AS n"), str(tmp_path)
        )
        (output_file,) = tmp_path.glob("*.json")
        assert output_file.read_text("utf-8") == '{"nome":"Jaú","n":null}\n'

    def test_external_table_can_be_reregistered_and_dropped_without_data_loss(
        self, spark, tmp_path
    ):
        path = str(tmp_path / "table")
        for size in (3, 5):
            df = spark.range(size).withColumn("folder", F.col("id") % 2)
            assert sinks.sink_parquet(df, path, ["folder"]) == size
            sinks.register_external_table(spark, "outside", path)
            assert spark.table("outside").count() == size
        mtimes_before = get_file_mtimes(path)
        spark.sql("DROP TABLE outside")
        assert get_file_mtimes(path) == mtimes_before

    def test_refuses_to_replace_managed_table(self, spark, tmp_path):
        spark.range(2).write.saveAsTable("managed")
        with pytest.raises(ConfigurationError):
            sinks.register_external_table(spark, "managed", str(tmp_path))
        assert spark.table("managed").count() == 2


class TestLake:
    TABLE = Table("gold", "months", partition_by=("month",))

    def test_partitioned_write_preserves_types_and_column_order(self, spark, lake):
        lake.write(self.TABLE, spark.sql("SELECT '02' AS month, 1 AS n"))
        assert to_sorted_rows(lake.read(self.TABLE)) == [("02", 1)]

    def test_read_raises_without_commit_metadata(self, spark, lake):
        spark.range(1).write.parquet(lake.path(self.TABLE))
        with pytest.raises(MissingDataError, match="gold/months"):
            lake.read(self.TABLE)

    def test_overwrite_with_no_matching_rows_clears_partition(self, spark, lake):
        df = spark.createDataFrame([("02", 1), ("03", 2)], "month string, n int")
        lake.write(self.TABLE, df)
        lake.write_partition(self.TABLE, {"month": "02"}, df.filter("n = 2"))
        assert to_sorted_rows(lake.read(self.TABLE)) == [("03", 2)]

    def test_failed_overwrite_preserves_existing_rows(self, spark, lake):
        df = spark.createDataFrame([("02", 1), ("03", 2)], "month string, n int")
        lake.write(self.TABLE, df)
        failing_df = df.withColumn("n", F.raise_error("lost").cast("int"))
        with pytest.raises(Exception, match="lost"):
            lake.write_partition(self.TABLE, {"month": "02"}, failing_df)
        with pytest.raises(Exception, match="lost"):
            lake.write(self.TABLE, failing_df)
        assert to_sorted_rows(lake.read(self.TABLE)) == to_sorted_rows(df)
