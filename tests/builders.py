"""Builders for small landing tables. All records are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from careflow import schemas
from careflow.sources.landing import SCHEMAS

STATES = [{"uf": "SP", "codigo_uf": "35"}, {"uf": "RJ", "codigo_uf": "33"}]


def day_timestamp(day: float) -> datetime:
    """Return the UTC timestamp ``day`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)


def make_admission(**overrides) -> dict:
    """Build a valid admission record in the default scope."""
    return {
        "n_aih": 1,
        "uf_zi": "350000",
        "ano_cmpt": "2024",
        "mes_cmpt": "02",
        "munic_res": "350010",
        "munic_mov": "350010",
        "dt_inter": "20240201",
        "dt_saida": "20240203",
        "dias_perm": "2",
        "val_tot": "100.00",
        "idade": "30",
        "sexo": "1",
        "diag_princ": "A01",
        "cnes": "0000001",
        "file_path": "landing/RDSP2402.parquet",
        "landed_at": day_timestamp(90),
    } | overrides


def make_bed_report(
    comp=202402, cnes="0000001", counts=(10, 8, 2, 1), **overrides
) -> dict:
    """Build a bed report in the default scope."""
    defaults = {
        "uf": "SP",
        "municipio": "VILA ALTA",
        "nome_estabelecimento": "HOSPITAL UM",
    }
    return (
        {"comp": comp, "cnes": cnes}
        | defaults
        | dict(zip(schemas.BED_COUNT_COLUMNS, counts))
        | overrides
    )


def make_bed_file(file_id: int, text: str, day: int = 370) -> dict:
    """Build a raw bed file record from CSV text."""
    content = {"fetched_at": day_timestamp(day), "csv_bytes": text.encode("latin-1")}
    return {"file_id": file_id, "file_name": f"_leitos_{file_id}.csv"} | content


def make_bed_release(file_id: int, lines: list[str]) -> dict:
    """Build a raw bed file record from CSV lines with a period, a facility and four bed counts."""
    header = ";".join(["comp", "cnes", *schemas.BED_COUNT_COLUMNS])
    return make_bed_file(file_id, "\n".join([header, *lines]))


def make_facility(cnes: int, **fields) -> dict:
    """Build a facility registry record in the default state."""
    return {"codigo_cnes": cnes, "codigo_uf": 35} | fields


def make_page(page_no: int, body, feed_id="feed", day=0, codigo_uf=35) -> dict:
    """Build a registry page, serializing the body as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    metadata = {"feed_id": feed_id, "page_no": page_no, "codigo_uf": codigo_uf}
    return metadata | {"fetched_at": day_timestamp(day), "body": text}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using a landing table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(tmp_path_factory, **tables: list[dict]) -> str:
    """Write all landing tables to a new directory. Omitted tables are empty, except ``states``."""
    data_dir = tmp_path_factory.mktemp("landed")
    for name in SCHEMAS:
        write_rows(
            data_dir / f"{name}.parquet",
            name,
            ({"states": STATES} | tables).get(name, []),
        )
    return str(data_dir)


def evaluate_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    result: Column = function(F.col("value"))
    return [row[0] for row in df.select(result).collect()]


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        str(f): f.stat().st_mtime_ns for f in Path(directory).rglob("*") if f.is_file()
    }
