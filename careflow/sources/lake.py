"""Data lake storage: Parquet tables in one directory per layer, under a common base path."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careflow.errors import MissingDataError
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.session import new_temp_path
from careflow.sources import storage
from careflow.sources.sinks import sink_parquet

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_receipt.json"
_PENDING_MARKER = "_pending"


@dataclass(frozen=True)
class Table:
    """A lake table definition. A ``per_scope`` table has one directory per state and year."""

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()
    per_scope: bool = False

    def __str__(self) -> str:
        return f"{self.layer}/{self.name}"


class Lake:
    """Read and overwrite tables under ``base``, by default a new directory on shared storage.

    Each write is committed with a manifest recording the schema, row count, scope and run ID.
    A table without a manifest is incomplete and cannot be read. An existing table is left intact
    until its replacement is fully written, and is then moved to the ``superseded`` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str | None = None,
        scope: Scope = DEFAULT_SCOPE,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.base = str(base) if base else new_temp_path(spark, "lake")
        self.scope = scope
        self.run_id = run_id

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        table_dir = f"{self.base}/{table}"
        return (
            f"{table_dir}/{self.scope.state}_{self.scope.year}"
            if table.per_scope
            else table_dir
        )

    def receipt(self, table: Table) -> dict | None:
        """Return the last full write's manifest, or None if the table is missing or incomplete."""
        path = self.path(table)
        names = storage.list_names(self.spark, path) if table.partition_by else ()
        if any(name.startswith(_PENDING_MARKER) for name in names):
            return None
        return storage.read_json_file(self.spark, f"{path}/{_MANIFEST_FILE}")

    def require(self, *tables: Table) -> None:
        """Raise ``MissingDataError`` if any of the tables is missing or incomplete."""
        missing = [str(table) for table in tables if self.receipt(table) is None]
        if missing:
            raise MissingDataError(
                f"missing or unfinished in {self.base}: {', '.join(missing)}"
            )

    def read(self, table: Table) -> DataFrame:
        """Read a committed table with the types and column order it was written with."""
        manifest = self.receipt(table)
        if manifest is None:
            raise MissingDataError(f"missing or unfinished in {self.base}: {table}")
        return self._scan(table, StructType.fromJson(manifest["schema"]))

    @contextmanager
    def replacing(self, target_dir: str) -> Iterator[str]:
        """Yield a staging directory that replaces ``target_dir`` if the block succeeds.

        If ``target_dir`` does not exist yet, it is yielded directly.
        """
        if not storage.exists(self.spark, target_dir):
            yield target_dir
            return
        staging_dir = self._set_aside("drafts", target_dir)
        yield staging_dir
        self._switch(staging_dir, target_dir)

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table and log its row count."""
        path = self.path(table)
        with self.replacing(path) as staging_dir:
            row_count = sink_parquet(df, staging_dir, table.partition_by)
            manifest = {
                "rows": row_count,
                "run_id": self.run_id,
                "schema": df.schema.jsonValue(),
            }
            manifest["scope"] = asdict(self.scope)
            storage.write_json_file(
                self.spark, f"{staging_dir}/{_MANIFEST_FILE}", manifest
            )
        log.info("%s: %d rows written to %s", table, row_count, path)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.write(table, df)
        return self._scan(table, df.schema)

    def write_partition(
        self, table: Table, partition_spec: Mapping[str, object], df: DataFrame
    ) -> None:
        """Overwrite one partition with the rows of ``df`` that match ``partition_spec``.

        Unlike dynamic partition overwrite, this also clears a partition that no longer has rows. If
        the directory swap is interrupted, the table is incomplete until the partition is rewritten.
        """
        target_dir = self.path(table)
        if not storage.exists(self.spark, f"{target_dir}/{_MANIFEST_FILE}"):
            raise MissingDataError(f"missing or unfinished in {self.base}: {table}")
        marker = f"{target_dir}/{_PENDING_MARKER}"
        for name in table.partition_by:
            target_dir = f"{target_dir}/{name}={partition_spec[name]}"
            marker = f"{marker}-{partition_spec[name]}"
            df = df.filter(F.col(name) == partition_spec[name]).drop(name)
        staging_dir = self._set_aside("drafts", target_dir)
        row_count = sink_parquet(df, staging_dir)
        with storage.work_marker(self.spark, marker):
            self._switch(staging_dir, target_dir)
        log.info("%s: %d rows written to %s", table, row_count, target_dir)

    def _set_aside(self, subdir: str, path: str) -> str:
        return f"{self.base}/{subdir}{path.removeprefix(self.base)}-{uuid.uuid4().hex[:12]}"

    def _switch(self, staging_dir: str, target_dir: str) -> None:
        if storage.exists(self.spark, target_dir):
            storage.move(
                self.spark, target_dir, self._set_aside("superseded", target_dir)
            )
        storage.move(self.spark, staging_dir, target_dir)
        self.spark.catalog.refreshByPath(target_dir)

    def _scan(self, table: Table, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*schema.names) if table.partition_by else df
