"""Check that corpus jobs with exact results match their reference SQL."""

import pytest

from careflow.llm import queries, sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.texts_without_boilerplate, sql.TEXTS_WITHOUT_BOILERPLATE),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    assert_matches_sql(job(spark, medium_dir), medium_dir, statement)
