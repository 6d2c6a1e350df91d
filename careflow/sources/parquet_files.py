"""Read Parquet files with schema drift: reordered, missing or differently typed columns.

Spark resolves Parquet columns by name, but fails when a column is a string in one file and numeric
in another. Tasks therefore read the footers first, files with the same column types are scanned
together, and each scan is cast to the declared schema. Files on storage that only Spark can access
are read in one ``mergeSchema`` scan, which handles reordered or missing columns but not type drift.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careflow.errors import MissingDataError
from careflow.session import checkpoint
from careflow.sources import storage
from careflow.sources.listing import FileListing

PARQUET_GLOB = "*.parquet"


def list_file_paths(listing: FileListing) -> DataFrame:
    """Return the ``file_path`` of every listed file without opening any of them."""
    return listing.load("binaryFile").select(F.col("path").alias("file_path"))


def _schema_fingerprint(path: Column, schema: StructType) -> Column:
    """Fingerprint the names and types under which a file stores the columns of ``schema``."""
    expected_columns = {name.lower() for name in schema.names}

    def fingerprint_file(file_path: str) -> str:
        scheme, rest = file_path.split(":", 1)
        try:
            # Hadoop and Arrow have different names for the same S3 scheme.
            fs, fs_path = FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}:{quote(rest)}"
            )
            fields = pq.read_schema(fs_path, filesystem=fs)
        except (OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError):
            return "unknown"
        return repr(
            sorted(
                (f.name, str(f.type))
                for f in fields
                if f.name.lower() in expected_columns
            )
        )

    @F.pandas_udf("string")
    def fingerprint_udf(file_paths: pd.Series) -> pd.Series:
        return file_paths.map(fingerprint_file)

    return fingerprint_udf(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, ignoring case. Missing columns become null."""
    columns_by_name = {name.lower(): F.col(name) for name in df.columns}
    return df.select(
        [
            columns_by_name.get(f.name.lower(), F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def _collapse_uniform_folders(files: DataFrame) -> DataFrame:
    """Replace file paths with their directory (ending in ``/``) if all its files share a schema."""
    parts = F.split("file_path", "/")
    fingerprint = F.col("layout")
    entries = checkpoint(files).select("*", F.posexplode(parts).alias("depth", "name"))
    # A subdirectory named ``*.parquet`` would match the same glob as its sibling files.
    entries = entries.where(F.col("name").endswith(".parquet")).select(
        F.concat(F.array_join(F.slice(parts, 1, "depth"), "/"), F.lit("/")).alias(
            "folder"
        ),
        F.when(F.col("depth") == F.size(parts) - 1, fingerprint)
        .otherwise("folder")
        .alias("layout"),
        "file_path",
    )
    folders = entries.groupBy("folder").agg(
        (F.count_distinct(fingerprint) == 1).alias("is_uniform")
    )
    scan_path = F.when(F.col("is_uniform"), F.col("folder")).otherwise(
        F.col("file_path")
    )
    file_entries = entries.where(fingerprint != "folder").join(folders, "folder")
    return file_entries.select(scan_path.alias("file_path"), fingerprint)


def _scan_schema_groups(
    listing: FileListing, files: DataFrame, schema: StructType
) -> DataFrame:
    scans = []
    for fingerprint, paths in (
        files.groupBy("layout").agg(F.collect_set("file_path")).collect()
    ):
        for reader, group in listing.readers(paths):
            patterns = [
                storage.literal(path) + PARQUET_GLOB * path.endswith("/")
                for path in group
            ]
            df = reader.parquet(*patterns, mergeSchema=fingerprint == "unknown")
            scans.append(conform_to_schema(df, schema))
    if not scans:
        raise MissingDataError("no Parquet file has landed")
    return reduce(DataFrame.unionByName, scans)


def read_parquet_files(
    listing: FileListing, selected_files: DataFrame, schema: StructType
) -> DataFrame:
    """Read a small subset of the listed files, given by ``file_path``, with the declared schema."""
    fingerprinted = selected_files.withColumn(
        "layout", _schema_fingerprint(F.col("file_path"), schema)
    )
    return _scan_schema_groups(listing, fingerprinted, schema)


def scan_parquet(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read all Parquet files under ``root`` as one table with the declared schema."""
    listing = FileListing.under(spark, root, PARQUET_GLOB)
    fingerprinted = list_file_paths(listing).withColumn(
        "layout", _schema_fingerprint(F.col("file_path"), schema)
    )
    return _scan_schema_groups(
        listing, _collapse_uniform_folders(fingerprinted), schema
    )
