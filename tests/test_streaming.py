"""Test that streaming output is independent of batching, batch order, restarts and crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from careflow.plans.medallion import silver
from careflow.plans.quality.sql import ADMISSION_QUARANTINE
from careflow.schemas import ADMISSION_RECORD
from careflow.sources import landing, storage
from careflow.streaming import beds, records, sql
from tests.compare import assert_matches_sql, to_sorted_rows


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job and fails it after a commit, before the batch is checkpointed."""

    def run_until_crash(stream, after_commits=1):
        original_publish = storage.publish_note
        commits = []

        def publish_then_fail(*args):
            commits.append(original_publish(*args))
            if len(commits) == after_commits:
                raise OSError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(storage, "publish_note", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                stream.run()

    return run_until_crash


def test_admissions_are_written_to_silver_or_quarantine_exactly_once(
    spark, rough_dir, lake
):
    valid_df = records.stream_silver_admissions(spark, rough_dir, lake.base)
    first_run_rows = to_sorted_rows(valid_df)
    quarantined_df = spark.read.parquet(lake.path(records.QUARANTINE))
    actual_df = quarantined_df.select(
        "n_aih", "file_path", "cnes", "dias_perm", "val_tot", "reason"
    )
    assert_matches_sql(actual_df, rough_dir, ADMISSION_QUARANTINE)
    assert (
        valid_df.count() + quarantined_df.count()
        == landing.admissions(spark, rough_dir).count()
    )
    assert (
        to_sorted_rows(records.stream_silver_admissions(spark, rough_dir, lake.base))
        == first_run_rows
    )
