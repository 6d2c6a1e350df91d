"""Overwrite-mode dataset writers and external table registration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careflow.errors import ConfigurationError
from careflow.session import run_with_metrics
from careflow.sources import storage

# CSV dialect for spreadsheets and dashboards: embedded quotes are doubled, whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a Parquet table and return the row count observed during the write."""

    def write(output_df: DataFrame) -> None:
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).parquet(path)

    _, (row_count,) = run_with_metrics(write, df, F.count("*"))
    return row_count


def sink_json(df: DataFrame, path: str) -> None:
    """Overwrite a UTF-8 JSON Lines dataset, preserving null fields."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)


def sink_json_text(df: DataFrame, path: str, json_column: str) -> None:
    """Write like :func:`sink_json`, embedding the JSON string in ``json_column`` verbatim.

    This uses Spark's text writer, so the output files have a ``.txt`` extension.
    """
    other_fields = F.to_json(
        F.struct(*df.drop(json_column).columns), {"ignoreNullFields": "false"}
    )
    prefix = F.concat(F.lit(f'{{"{json_column}":'), json_column, F.lit(","))
    df.select(F.overlay(other_fields, prefix, 1, 1)).write.mode("overwrite").text(path)


def sink_csv(df: DataFrame, path: str) -> None:
    """Overwrite a UTF-8 CSV export, with a header row in each file."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export written by :func:`sink_csv`."""
    # Use a null marker that never occurs so that quoted empty fields remain empty strings.
    reader = spark.read.schema(schema).options(
        multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
    return reader.csv(path)


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet directory as an external table. Dropping the table keeps the files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ConfigurationError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    # The catalog would resolve a relative path against the warehouse directory.
    spark.catalog.createTable(
        name, path=storage.qualify_path(spark, path), source="parquet"
    )
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
