"""Check that jobs with exact results match their reference SQL and all jobs handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from careflow.catalog import JOBS
from careflow.errors import MissingDataError, ModelError
from tests.compare import assert_matches_sql, get_reference_sql

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]
CASES = [
    (folder, name) for folder in ("medium_dir", "rough_dir") for name in EXACT_JOBS
]
CASES += [("empty_dir", name) for name in JOBS]

# Expected errors and row counts on empty input. Jobs in neither mapping return no rows.
EMPTY_INPUT_ERRORS = {
    MissingDataError: {
        "bronze_admissions",
        "bronze_admissions_monthly_files",
        "medallion_full_run",
        "medallion_monthly_files_run",
        "medallion_resume",
        "period_coverage",
        "silver_layer_rerun",
    },
    ModelError: {
        "admission_amount_model",
        "analysis_full_run",
        "facility_profile_transitions",
        "long_stay_risk",
        "municipal_profiles",
        "profile_summary",
        "volume_drivers",
        "volume_predictions",
    },
}
EMPTY_INPUT_ROW_COUNTS = {
    "admission_column_profile": 13,
    "gold_layer_rerun": 4,
    "indicator_correlations": 15,
    "stay_summary": 1,
    "stay_summary_exact": 1,
}


def check_against_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_reference_sql(name))


def check_without_data(spark, data_dir, name):
    expected_error = next(
        (
            error_type
            for error_type, names in EMPTY_INPUT_ERRORS.items()
            if name in names
        ),
        None,
    )
    if expected_error:
        with pytest.raises(expected_error):
            JOBS[name](spark, data_dir)
    else:
        assert len(JOBS[name](spark, data_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently and yield their futures, keyed by case.

    On tables this small, running one job at a time leaves cores idle.
    """
    selected_cases = [
        item.callspec
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        folder = case.params["folder"]
        name = case.params["name"]
        check = check_without_data if folder == "empty_dir" else check_against_sql
        futures[folder, name] = pool.submit(
            check, spark, request.getfixturevalue(folder), name
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, name", CASES)
def test_job(outcomes, folder, name):
    outcomes[folder, name].result()
