"""Helpers for running vectorized NumPy and Arrow code in Spark tasks on size-bounded text batches."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careflow.llm.arrays import slice_by_budget
from careflow.session import new_temp_path
from careflow.sources import storage

# Bytes of text processed per call. A single text larger than this is never split.
SLICE_BYTES = 3 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"
_LIBRARY_ARCHIVE_NAME = "careflow-library.zip"
_UPLOAD_LOCK = threading.Lock()

Columns = Sequence[pa.Array | np.ndarray | list]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and configure the session to limit off-heap memory use.

    The Arrow batch size is capped because several copies of each batch are held off-heap. Parquet
    vectored I/O is disabled because each reader thread also holds a whole text column chunk
    off-heap. Neither setting is overridden if the session already defines it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 15 // 16)
    if spark.conf.get(_VECTORED_IO_KEY, None) is None:
        spark.conf.set(_VECTORED_IO_KEY, "false")
    with _UPLOAD_LOCK:
        _upload_library(spark)


def _upload_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent.parent
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = f"{new_temp_path(spark, 'library')}/{_LIBRARY_ARCHIVE_NAME}"
    storage.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def text_or_empty(column: str | Column = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling about ``SLICE_BYTES`` each."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text_col: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func(texts, *extra_cols)`` on each text slice.

    Existing columns with the same names are replaced. All other columns stay in the JVM unchanged.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_text_slices(arrays[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    batch_udf = F.arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    new_columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, batch_udf(text_col, *extra_cols))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches; it yields columns matching ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Python workers are reused across tasks, so return unused Arrow memory to the OS.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_partitions`, but split batches by the byte size of their ``text`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )

    return map_partitions(
        df.withColumn("text", text_or_empty()), process_partition, schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)
