"""Helpers for small control files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers would resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI, percent-encoding special characters."""
    return _get_fs_and_path(spark, path)[1].toUri().toString()


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    return len(_glob(spark, pattern))


def list_glob_matches(spark: SparkSession, pattern: str, folders: bool) -> list[str]:
    """List paths matching a glob pattern: directories if ``folders`` is true, otherwise files."""
    matches = (
        status for status in _glob(spark, pattern) if status.isDirectory() == folders
    )
    return [status.getPath().toString() for status in matches]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning None if it is missing or only partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_file(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file, overwriting any existing one."""
    write_bytes(spark, path, json.dumps(note, sort_keys=True).encode())


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was published by another writer")


def publish_note(spark: SparkSession, path: str, note: dict) -> None:
    """Create a JSON file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json_file(spark, temp_path, note)
    move(spark, temp_path, path)


@contextmanager
def work_marker(spark: SparkSession, path: str) -> Iterator[None]:
    """Create an in-progress marker file and delete it only if the block succeeds."""
    write_json_file(spark, path, {})
    yield
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, False)
