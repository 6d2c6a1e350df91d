"""List all input files under a directory, including hidden files that Spark would skip.

Spark treats names starting with ``_`` or ``.`` as metadata and silently ignores them, but
downloaders use such names for real data. Each hidden directory is therefore passed to the reader as
a separate root path, and each hidden file is linked under a visible name in a Hadoop ViewFs mount
table that exists only in the reader's options. Nothing is copied or renamed.

Spark copies the reader options for every file it opens, so the links are split across views of
bounded size, each with its own reader. Visible files are read without any ViewFs options.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from careflow.sources import storage

LINKS_PER_VIEW = 500

# Staging and log directories used by Hadoop, Spark and table formats.
_WORK_FOLDERS = (
    "_temporary",
    "_spark_metadata",
    "_delta_log",
    ".spark-staging",
    ".hive-staging",
)
_VIEW = "^(viewfs://[0-9a-f]{32})-[0-9]+"


@dataclass(frozen=True)
class FileListing:
    """The files under ``paths`` matching ``pattern``, with reader options for each ViewFs view."""

    spark: SparkSession
    pattern: str
    paths: list[str]
    views: dict[str, dict[str, str]]

    @classmethod
    def under(cls, spark: SparkSession, root: str, pattern: str) -> FileListing:
        """List ``root`` if it is a file, or the files under it recursively."""
        root = storage.qualify_path(spark, root)
        level_glob = storage.literal(root)
        is_hidden = root.rpartition("/")[2].startswith(("_", "."))
        is_file = bool(storage.list_glob_matches(spark, level_glob, folders=False))
        hidden_files, paths = ([root], []) if is_file and is_hidden else ([], [root])
        while not is_file and storage.count_glob_matches(spark, f"{level_glob}/*"):
            paths += storage.list_glob_matches(
                spark, f"{level_glob}/[_.]*", folders=True
            )
            hidden_files += storage.list_glob_matches(
                spark, f"{level_glob}/[_.]{pattern}", folders=False
            )
            level_glob += "/*"

        def is_data_path(path: str) -> bool:
            return not any(
                part.startswith(_WORK_FOLDERS) for part in path[len(root) :].split("/")
            )

        paths = list(filter(is_data_path, paths))
        views = defaultdict(dict)
        view_prefix = uuid.uuid4().hex
        root_uri = storage.to_uri(spark, root)
        for index, path in enumerate(filter(is_data_path, hidden_files)):
            view = f"{view_prefix}-{index // LINKS_PER_VIEW}"
            link_name = _hashed_file_name(path)
            target = root_uri + quote(path[len(root) :])
            views[f"viewfs://{view}"][
                f"fs.viewfs.mounttable.{view}.link./{link_name}"
            ] = target
            paths.append(f"viewfs://{view}/{link_name}")
        return cls(spark, pattern, paths, dict(views))

    def readers(
        self, paths: Iterable[str]
    ) -> Iterator[tuple[DataFrameReader, list[str]]]:
        """Group listed paths by view and yield each group with a reader configured for it."""
        paths_by_view = defaultdict(list)
        for path in paths:
            view = re.match(_VIEW, path)
            paths_by_view[view[0] if view else ""].append(path)
        for view, view_paths in paths_by_view.items():
            yield self.spark.read.options(**self.views.get(view, {})), view_paths

    def load(self, source: str, **options: object) -> DataFrame:
        """Read all listed files in the ``source`` format, including the ``_metadata`` column."""
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": self.pattern,
            **options,
        }
        scans = (
            reader.load(list(map(storage.literal, paths)), source, **options)
            for reader, paths in self.readers(self.paths)
        )
        return reduce(
            DataFrame.unionByName, (scan.select("*", "_metadata") for scan in scans)
        )


def normalise_view_path(path: Column) -> Column:
    """Strip the view index from a ViewFs path so that paths are comparable across views."""
    return F.regexp_replace(path, _VIEW, "$1")


def _hashed_file_name(path: str) -> str:
    """Hash a path, preserving the numeric suffix and extension that readers may rely on."""
    suffix = re.search(r"[0-9]*(\.[0-9A-Za-z]*)?\Z", path)
    return f"{hashlib.sha256(path[: suffix.start()].encode()).hexdigest()}-{suffix[0].lower()}"
