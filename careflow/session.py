"""Spark session setup, checkpointing on shared storage, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from careflow.errors import ConfigurationError
from careflow.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 10

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. No job requires these settings."""
    builder = SparkSession.builder.appName("careflow")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, otherwise the default parallelism.

    Used where Spark cannot coalesce partitions at run time: streaming state, buckets and write tasks.
    """
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="careflow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Unlike :func:`checkpoint`, this gives downstream plans accurate size statistics and pruning.
    The table is deleted when the application exits.
    """
    path = new_temp_path(df.sparkSession, "step")
    df.write.parquet(path)
    storage.remove_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_with_metrics(
    action: Callable[[DataFrame], Result], df: DataFrame, *metrics: Column
) -> tuple[Result, list]:
    """Run ``action(df)``, e.g. a checkpoint or write; return its result and ``metrics`` from that pass."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    result = action(
        df.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        )
    )
    metric_values = observation.get
    return result, [metric_values[name] for name in named_metrics]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Iterable[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, it needs no Python worker."""
    records = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark job per item concurrently, and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
